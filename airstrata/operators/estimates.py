"""Estimates of PM10 values that readings lack.

Fine dust is a part of PM10, so a reading's PM2.5 says most about it. Readings are put into levels
of PM2.5, each a fifth higher than the one before, and the median ratio of the two values at each
level is learned from the readings that have both. Without PM2.5, or at a level never seen, the
median PM10 of the reading's station stands in, then its region's, then that of all readings.
Medians are approximate, so memory stays small however many readings there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.spec import REGION, STATION

#: One in so many known readings is held back to measure the error.
HELD_BACK = 10


def _value(name: str) -> Column:
    return F.col(name).cast("double")


def _level() -> Column:
    """Number of the reading's PM2.5 level; NULL without a valid PM2.5. Decimal(18,6) has 152 levels at most."""
    pm25 = _value("pm25_value")
    return F.when(pm25 >= 0, F.floor(F.log(pm25 + 1) / F.log(F.lit(1.2))))


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 1000)


def estimated_pm10(readings: DataFrame, known: DataFrame) -> DataFrame:
    """``readings`` with ``est_pm10``, learned from the rows of ``known`` that have PM10.

    Estimates are never negative, and NULL only if no row of ``known`` has a PM10 of 0 or more.
    """
    known, pm10, pm25 = known.where("pm10_value >= 0"), _value("pm10_value"), _value("pm25_value")
    ratios = known.where("pm25_value >= 0").groupBy(_level().alias("_level")).agg(_median(pm10 / (pm25 + 1)).alias("_ratio"))
    stations = known.groupBy(*STATION).agg(_median(pm10).alias("_station"))
    regions = known.groupBy(REGION).agg(_median(pm10).alias("_region"))
    overall = known.agg(_median(pm10).alias("_all")).first()["_all"]
    return (
        readings.withColumn("_level", _level())
        # One row for each of at most 152 levels.
        .join(F.broadcast(ratios), "_level", "left")
        .join(stations, list(STATION), "left")
        .join(regions, REGION, "left")
        .withColumn("est_pm10", F.coalesce(F.col("_ratio") * (pm25 + 1), "_station", "_region", F.lit(overall).cast("double")))
        .select(*readings.columns, "est_pm10")
    )


def missing_pm10(readings: DataFrame) -> DataFrame:
    """id, names, time and estimated PM10 of each reading that lacks it."""
    return estimated_pm10(readings.where("pm10_value IS NULL"), readings).select("id", *STATION, "data_time", "est_pm10")


def estimate_error(readings: DataFrame) -> DataFrame:
    """One row: how far estimates are off for a tenth of the known readings, kept out of learning.

    Columns: readings held back, mean absolute error, and the same error of the other readings' plain mean.
    """
    known = readings.where("pm10_value >= 0")
    held = F.pmod(F.xxhash64("id"), F.lit(HELD_BACK)) == 0
    rest = known.where(~held)
    pm10 = _value("pm10_value")
    mean = rest.agg(F.avg(pm10)).first()[0]
    tested = estimated_pm10(known.where(held), rest)
    plain = F.lit(mean).cast("double")
    return tested.agg(F.count("*").alias("held_back"), F.avg(F.abs(F.col("est_pm10") - pm10)).alias("error"), F.avg(F.abs(plain - pm10)).alias("plain_mean_error"))
