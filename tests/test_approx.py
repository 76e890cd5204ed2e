"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from airstrata.jobs import analysis


def test_percentiles_within_one_percent_in_rank(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/staged_readings.parquet")
    got = analysis.approx_pm10_percentiles(spark, sf001).collect()
    values = (
        staged.where(F.col("pm10_value").isNotNull())
        .groupBy("sido_name")
        .agg(F.sort_array(F.collect_list(F.col("pm10_value").cast("double"))).alias("v"))
        .collect()
    )
    exact = {r.sido_name: r.v for r in values}
    assert {r.sido_name for r in got} == set(exact)
    for r in got:
        v = exact[r.sido_name]
        n = len(v)
        assert r.n_values == n
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for y in v if y < x)
            at_or_below = sum(1 for y in v if y <= x)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (r.sido_name, q)


def test_distinct_stations_within_five_percent(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/staged_readings.parquet")
    exact = {
        r.sido_name: r.n
        for r in staged.groupBy("sido_name")
        .agg(F.count_distinct("station_name").alias("n"))
        .collect()
    }
    got = {r.sido_name: r.est_stations for r in analysis.approx_distinct_stations(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)
