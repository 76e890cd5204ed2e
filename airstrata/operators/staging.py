"""Raw payloads into typed staging readings.

Staging keeps one row per complete reading key (station_name, sido_name,
data_time with no NULL part): the stored row wins over later corrections and,
within a batch, the lowest raw id wins. A key with a NULL part never conflicts,
so such rows always enter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.timestamps import ntz_literal
from airstrata.functions import payload_fields, strict_decimal, strict_time
from airstrata.spec import FIELD_TO_COLUMN, KEY, MEASURE_FIELDS, READING_COLUMNS

CANDIDATE_COLUMNS = ("raw_id", *READING_COLUMNS)


def extract_payload(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed reading per raw row, ``raw_id`` being the raw id; ``keep`` names raw columns to carry.

    Names keep their exact text; times and measures are cast strictly: an
    unreadable value (such as '-', or '' as a time) fails the query.
    """
    p = payload_fields(F.col("data"))
    parsed = raw.select(F.col("id").alias("raw_id"), *keep, p.alias("_p"))
    return parsed.select(
        "raw_id",
        F.col("_p.stationName").alias("station_name"),
        F.col("_p.sidoName").alias("sido_name"),
        strict_time(F.col("_p.dataTime")).alias("data_time"),
        *[
            strict_decimal(F.col(f"_p.{f}"), f).alias(FIELD_TO_COLUMN[f])
            for f in MEASURE_FIELDS
        ],
        *keep,
    )


def complete_key(prefix: str = "") -> Column:
    """True when no part of the reading key is NULL."""
    out = F.lit(True)
    for k in KEY:
        out = out & F.col(prefix + k).isNotNull()
    return out


def insert_if_absent(candidates: DataFrame, staged: DataFrame) -> DataFrame:
    """Candidates that staging accepts.

    A candidate with a complete key enters only if no staged row has the key
    and no candidate with a lower ``raw_id`` has it. A candidate whose key has
    a NULL part always enters.

    One shuffle: stored keys join the candidates as rows that come first in
    their key's window, and the planner keeps only the first row of each key on
    both sides of the exchange. The window also carries a salt that is the
    candidate's own ``raw_id`` when a key part is NULL, so such rows are groups of
    one (kept, and spread evenly instead of piling into one NULL-key task).
    """
    stored = staged.where(complete_key()).select(*KEY, F.lit(True).alias("_stored"))
    rows = candidates.select(*CANDIDATE_COLUMNS, F.lit(False).alias("_stored"))
    salt = F.when(~complete_key(), F.col("raw_id"))
    first = Window.partitionBy(*KEY, salt).orderBy(F.desc("_stored"), "raw_id")
    return (
        rows.unionByName(stored, allowMissingColumns=True)
        .withColumn("_rn", F.row_number().over(first))
        .where((F.col("_rn") == 1) & ~F.col("_stored"))
        .select(*CANDIDATE_COLUMNS)
    )


def stored_keys_near(staged: DataFrame, candidates: DataFrame) -> DataFrame:
    """Staged rows whose reading time lies within the candidates' time range.

    Only these can conflict with the candidates; the range filter reaches the
    Parquet scan, so row groups of other periods are skipped. One scalar pair
    goes to the driver.
    """
    b = candidates.agg(F.min("data_time").alias("lo"), F.max("data_time").alias("hi")).first()
    if b is None or b["lo"] is None:
        return staged.limit(0)
    near = staged.where(F.col("data_time").between(ntz_literal(b["lo"]), ntz_literal(b["hi"])))
    if "reading_month" in staged.columns:
        lo = F.trunc(F.lit(b["lo"].date()), "month")
        hi = F.trunc(F.lit(b["hi"].date()), "month")
        near = near.where(F.col("reading_month").between(lo, hi))
    return near


def not_yet_staged(candidates: DataFrame, staged: DataFrame) -> DataFrame:
    """Candidates whose raw row has not been staged before (by raw id)."""
    done = staged.where(F.col("raw_id").isNotNull()).select("raw_id")
    return candidates.join(done, "raw_id", "left_anti")
