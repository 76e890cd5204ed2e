"""Reports that no single SQL statement checks: their order, the union of snapshots, and refreshes from kept state."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from airstrata.jobs import analysis
from airstrata.operators.mart import region_summary, upsert
from airstrata.plans import incremental
from airstrata.sources.tables import read_table


@pytest.mark.parametrize(
    "job, column",
    [
        (analysis.region_particulates, "avg_pm10"),
        (analysis.station_pm10, "avg_pm10"),
        (analysis.region_gases, "avg_o3"),
        (analysis.station_gap_report, "missing_hours"),
    ],
)
def test_highest_values_come_first(spark, sf0001, job, column):
    values = [r[column] for r in job(spark, sf0001).collect()]
    assert values and values == sorted(values, key=lambda v: (v is not None, -(v or 0)))


@pytest.mark.parametrize("cutoff", [dt.datetime(2025, 3, 1), dt.datetime(2025, 12, 1)])
def test_refresh_from_state_equals_a_full_one(spark, sf0001, cutoff):
    staged, mart, now = read_table(spark, sf0001, "staged_readings"), read_table(spark, sf0001, "region_mart"), dt.datetime(2026, 1, 1)
    old = F.col("created_at") <= F.lit(cutoff).cast("timestamp_ntz")
    _, refreshed = incremental.refresh(incremental.state_of(staged.where(old)), staged.where(~old), mart, now)
    assert sorted(map(str, refreshed.collect())) == sorted(map(str, upsert(region_summary(staged), mart, now).collect()))
