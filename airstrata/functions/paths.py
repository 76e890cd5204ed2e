"""Lineage of a landing object, derived from its key.

Keys look like ``<root>/date=<yyyy-MM-dd>/region=<sido>/<prefix>_<sido>_<yyyyMMdd_HHmmss>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_PATTERN = r"^[0-9]{8}_[0-9]{6}$"
STAMP_FORMAT = "yyyyMMdd_HHmmss"


def file_name_of(key: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(key, r"[^/]*$", 0)


def region_of(key: Column) -> Column:
    """Text after 'region=' up to the next '/', kept exactly."""
    return F.regexp_extract(key, r"region=([^/]*)", 1)


def date_of(key: Column) -> Column:
    """Text of the 'date=' path segment ('' when absent)."""
    return F.regexp_extract(key, r"(^|/)date=([^/]*)(/|$)", 2)


def request_of(key: Column) -> Column:
    """Number of the request whose reply an object holds, from a 'request=' folder or an '_r<number>_' in its name; else NULL."""
    number = r"(?:^|/)request=([0-9]+)/|_r([0-9]+)_[0-9]{8}_[0-9]{6}\.csv$"
    return F.concat(F.regexp_extract(key, number, 1), F.regexp_extract(key, number, 2)).try_cast("bigint")


def stamp_text(file_name: Column) -> Column:
    """The last two '_'-separated parts of the name once '.csv' is removed."""
    bare = F.replace(file_name, F.lit(".csv"), F.lit(""))
    return F.regexp_extract(bare, r"([^_]*_[^_]*)$", 1)


def stamp_of_key(key: Column) -> Column:
    """The collection stamp of an object: a ``collected=<stamp>`` folder, else the file name's."""
    folder = F.regexp_extract(key, r"(^|/)collected=([^/]*)/", 2)
    return F.when(folder != "", folder).otherwise(stamp_text(file_name_of(key)))


def collected_at_from_name(file_name: Column, stamp: Column | None = None, strict: bool = True) -> Column:
    """Collection time from the name's yyyyMMdd_HHmmss stamp; a malformed stamp raises, or is NULL if not ``strict``.

    ``stamp`` overrides the text taken from the name (see :func:`stamp_of_key`).
    """
    stamp = stamp_text(file_name) if stamp is None else stamp
    parsed = F.when(stamp.rlike(STAMP_PATTERN), F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT)))
    ntz = F.when(
        stamp.rlike(STAMP_PATTERN),
        F.make_timestamp_ntz(
            F.substring(stamp, 1, 4).cast("int"),
            F.substring(stamp, 5, 2).cast("int"),
            F.substring(stamp, 7, 2).cast("int"),
            F.substring(stamp, 10, 2).cast("int"),
            F.substring(stamp, 12, 2).cast("int"),
            F.substring(stamp, 14, 2).cast("int"),
        ),
    )
    if not strict:
        return F.when(parsed.isNotNull(), ntz)
    return (
        F.when(parsed.isNotNull(), ntz)
        .otherwise(F.raise_error(F.concat(F.lit("no collection stamp in file name: "), file_name)))
        .cast("timestamp_ntz")
    )
