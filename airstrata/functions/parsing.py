"""Lenient and strict conversion of reading text to decimals and timestamps.

Lenient forms turn unreadable text into NULL and keep the row (the collector's
cleaning). Strict forms fail the whole query on unreadable text (the staging
load, where bad input must stop the write).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.spec import MEASURE_SQL

# A decimal number: optional sign, digits with an optional point, optional
# exponent; blanks around it are allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm' or 'yyyy-MM-dd HH:mm:ss'; blanks around it are allowed.
TIME_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\s*$"

# Each form matches the text once and casts it once (the casts themselves
# ignore surrounding blanks), so a payload costs one regex test and one cast
# per field.


def trimmed(c: Column) -> Column:
    """The text without surrounding whitespace."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def lenient_decimal(c: Column) -> Column:
    """Text -> decimal(18,6), rounded half up; NULL when not a finite number in range."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(MEASURE_SQL)).cast(MEASURE_SQL)


def lenient_time(c: Column) -> Column:
    """Text -> timestamp_ntz; NULL for other forms and invalid clocks such as hour 24."""
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz")).cast("timestamp_ntz")


def strict_decimal(c: Column, what: str) -> Column:
    """Text -> decimal(18,6); NULL or empty text gives NULL, anything unreadable raises."""
    error = F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c)).cast(MEASURE_SQL)
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast(MEASURE_SQL))
        .otherwise(F.coalesce(lenient_decimal(c), error))
        .cast(MEASURE_SQL)
    )


def strict_time(c: Column, what: str = "reading time") -> Column:
    """Text -> timestamp_ntz; NULL gives NULL, anything else unreadable (even '') raises."""
    error = F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), c, F.lit("'")))
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.coalesce(lenient_time(c), error.cast("timestamp_ntz")))
        .cast("timestamp_ntz")
    )
