"""Incremental mart refresh from kept per-region state.

The state keeps, per region and measure, the exact decimal sum and the
non-NULL count, plus the row count. Sums and counts add, so folding in the
readings staged since the last refresh gives exactly what a full
recomputation gives, while reading only the new readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.stats import avg_from_state
from airstrata.operators.mart import upsert
from airstrata.spec import AVG_COLUMNS, MEASURES, REGION

STATE_COLUMNS = (
    REGION,
    *[f"sum_{m}" for m in MEASURES],
    *[f"n_{m}" for m in MEASURES],
    "rows",
)


def state_of(staged: DataFrame) -> DataFrame:
    """Per-region state of a set of staged readings, those without a region left out."""
    return staged.where(F.col(REGION).isNotNull()).groupBy(REGION).agg(
        *[F.sum(m).alias(f"sum_{m}") for m in MEASURES],
        *[F.count(m).alias(f"n_{m}") for m in MEASURES],
        F.count(F.lit(1)).alias("rows"),
    )


def fold(state: DataFrame, increment: DataFrame) -> DataFrame:
    """State after adding the increment's state."""
    both = state.select(*STATE_COLUMNS).unionByName(state_of(increment).select(*STATE_COLUMNS))
    return both.groupBy(REGION).agg(
        *[F.sum(f"sum_{m}").alias(f"sum_{m}") for m in MEASURES],
        *[F.sum(f"n_{m}").alias(f"n_{m}") for m in MEASURES],
        F.sum("rows").alias("rows"),
    )


def summary_of(state: DataFrame) -> DataFrame:
    """Region summary (averages and record_count) from state."""
    return state.select(
        REGION,
        *[
            avg_from_state(F.col(f"sum_{m}"), F.col(f"n_{m}")).alias(a)
            for m, a in zip(MEASURES, AVG_COLUMNS)
        ],
        F.col("rows").cast("bigint").alias("record_count"),
    )


def refresh(
    state: DataFrame, increment: DataFrame, old_mart: DataFrame, run_time: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Fold the increment into the state and upsert the mart; returns (new state, new mart).

    Readings with a NULL region are not part of any state.
    """
    new_state = fold(state, increment).checkpoint()
    return new_state, upsert(summary_of(new_state), old_mart, run_time)
