"""Regional summary and the mart upsert.

The summary averages each measure over its non-NULL values and counts every
row, so ``record_count`` is not the averages' denominator. Grouping is by
region, a handful of keys: the aggregate is computed partially in every task
before the exchange, so even a region holding most rows costs no skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.timestamps import ntz_literal
from airstrata.functions import exact_avg
from airstrata.spec import AVG_COLUMNS, MART, MEASURES, REGION

MART_COLUMNS = tuple(f.name for f in MART.fields)
SUMMARY_COLUMNS = MART_COLUMNS[:-1]


def measure_averages() -> list[Column]:
    return [exact_avg(m).alias(a) for m, a in zip(MEASURES, AVG_COLUMNS)]


def region_summary(staged: DataFrame) -> DataFrame:
    """Six averages and a row count per region (NULL region is a group of its own)."""
    return staged.groupBy(REGION).agg(
        *measure_averages(), F.count(F.lit(1)).alias("record_count")
    )


def run_time_literal(run_time: dt.datetime) -> Column:
    return ntz_literal(run_time)


def upsert(summary: DataFrame, old_mart: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Merge a fresh summary into the mart.

    Regions in the summary take its values and ``last_updated`` = run time,
    changed or not; regions only in the old mart keep every old value. Nothing
    is deleted. Rows of the summary with a NULL region are left out.
    """
    fresh = summary.where(F.col(REGION).isNotNull()).select(
        *SUMMARY_COLUMNS, run_time_literal(run_time).alias("last_updated")
    )
    kept = old_mart.join(fresh.select(REGION), REGION, "left_anti").select(*MART_COLUMNS)
    return fresh.unionByName(kept)


def stamped(new_mart: DataFrame, run_time: dt.datetime, summary: DataFrame) -> DataFrame:
    """sido_name, last_updated and whether this run set the stamp."""
    touched = summary.where(F.col(REGION).isNotNull()).select(REGION, F.lit(True).alias("_t"))
    return (
        new_mart.join(touched, REGION, "left")
        .select(
            REGION,
            "last_updated",
            F.coalesce(F.col("_t"), F.lit(False)).alias("stamped"),
        )
    )


def mart_key_violations(mart: DataFrame) -> DataFrame:
    """Mart keys that are NULL or repeated: kind, sido_name, cnt."""
    counts = mart.groupBy(REGION).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.where(F.col(REGION).isNull() | (F.col("cnt") > 1)).select(
        F.when(F.col(REGION).isNull(), F.lit("null_key")).otherwise(F.lit("repeated_key")).alias(
            "kind"
        ),
        REGION,
        "cnt",
    )


class MartKeyError(ValueError):
    """The mart about to be written has a NULL or repeated region key."""
