"""Estimated PM10 beside hidden true values, and readings that lack everything."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from airstrata.jobs.analysis import fill_missing_pm10
from airstrata.operators.estimates import estimate_error, missing_pm10
from airstrata.sources.tables import read_table


def test_hidden_values_are_estimated_better_than_by_the_mean(spark, sf001):
    readings = read_table(spark, sf001, "staged_readings")
    held, error, plain = estimate_error(readings).first()
    assert held > 500 and error < 0.65 * plain
    hide = "pm25_value is not null and id % 10 = 3"
    hidden = readings.withColumn("pm10_value", F.expr(f"if({hide}, null, pm10_value)"))
    truth = readings.where(hide).where("pm10_value is not null").select("id", "pm10_value")
    mean = hidden.agg(F.avg("pm10_value")).first()[0]
    off = missing_pm10(hidden).join(truth, "id").agg(F.avg(F.abs(F.col("est_pm10") - F.col("pm10_value"))), F.avg(F.abs(F.lit(mean) - F.col("pm10_value")))).first()
    assert off[0] < 0.65 * float(off[1])


def test_every_gap_gets_one_finite_estimate(spark, odd):
    want = read_table(spark, odd, "staged_readings").where("pm10_value is null")
    got = fill_missing_pm10(spark, odd)
    assert got.count() == want.count() == got.where("est_pm10 >= 0 and est_pm10 < 1e6").count()


def test_readings_without_anything_known(spark):
    # Made-up readings: no PM2.5, no names, an unknown station; then a table without any PM10.
    schema = "id long, station_name string, sido_name string, data_time timestamp_ntz, pm10_value decimal(18,6), pm25_value decimal(18,6)"
    rows = [(1, "a", "r", None, 10, 5), (2, "a", "r", None, None, None), (3, None, None, None, None, 0), (4, "b", "r", None, None, None)]
    got = missing_pm10(spark.createDataFrame([(*r[:4], *(None if v is None else Decimal(v) for v in r[4:])) for r in rows], schema))
    assert {r.id: r.est_pm10 for r in got.collect()} == {2: 10.0, 3: 10.0, 4: 10.0}
    none = missing_pm10(spark.createDataFrame([(1, "a", "r", None, None, None)], schema))
    assert [r.est_pm10 for r in none.collect()] == [None]
