"""The layered load on the nine edge readings: staging rules, the mart, reruns and replays."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from airstrata.operators import analysis, mart
from airstrata.plans import load
from airstrata.plans.store import LayerStore

R1 = dt.datetime(2026, 3, 27, 0, 0, 0)
R2 = dt.datetime(2026, 3, 28, 0, 0, 0)
DATE = "2026-03-26"


def _store(spark, tmp_path) -> LayerStore:
    return LayerStore(spark, str(tmp_path / "tables"), f"t{uuid.uuid4().hex[:8]}_").create()


def _mart(store) -> dict:
    return {r.sido_name: r for r in store.read_mart().collect()}


def test_upsert_keeps_absent_regions_and_ties_break_by_name(spark):
    old = spark.createDataFrame(
        [("옛골시", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 5, dt.datetime(2024, 1, 1))],
        "sido_name string, avg_pm10 double, avg_pm25 double, avg_o3 double, avg_no2 double, "
        "avg_co double, avg_so2 double, record_count bigint, last_updated timestamp_ntz",
    )
    staged = spark.createDataFrame(
        [("a", "나", 50.0), ("b", "가", 50.0), ("c", "다", 50.0), ("d", "라", 60.0)],
        "station_name string, sido_name string, pm10 double",
    ).select(
        "station_name", "sido_name",
        F.col("pm10").cast("decimal(18,6)").alias("pm10_value"),
        *[F.lit(None).cast("decimal(18,6)").alias(c)
          for c in ("pm25_value", "o3_value", "no2_value", "co_value", "so2_value")],
    )
    new = mart.upsert(mart.region_summary(staged), old, R1)
    rows = {r.sido_name: r for r in new.collect()}
    assert rows["옛골시"].last_updated == dt.datetime(2024, 1, 1)
    assert rows["가"].last_updated == R1
    top = [r.sido_name for r in analysis.top_regions(new).collect()]
    assert top == ["라", "가", "나"]


def test_store_definition_is_safe_to_repeat(spark, tmp_path):
    store = _store(spark, tmp_path)
    store.create()
    store.create()
    store.define_views()
    store.define_views()
    for name in ("raw", "staging", "mart"):
        assert spark.catalog.databaseExists(f"{store.prefix}{name}")
    assert store.counts() == {"raw": 0, "staging": 0, "mart": 0}


def test_reopened_store_keeps_its_adopted_history(spark, tmp_path, sf0001):
    prefix = f"r{uuid.uuid4().hex[:8]}_"
    root = str(tmp_path / "tables")
    first = LayerStore(spark, root, prefix).create().seed_from(sf0001)
    counts = first.counts()
    runs_before = first.read_run_log().count()
    again = LayerStore(spark, root, prefix).create().seed_from(sf0001)
    assert again.counts() == counts
    assert again.read_run_log().count() == runs_before
