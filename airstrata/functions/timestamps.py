"""Zone-free timestamp literals.

A Python ``datetime`` passed to ``lit`` becomes a zoned timestamp converted
through the session's time zone; readings carry no zone, so literals are built
from their text instead and mean the same wall-clock time in every session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal for a naive datetime (or a date at midnight)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
