"""Analysis queries over staging, the mart and the run log.

Descending orders put NULL first: a region with no PM10 values leads the
ranking, as a database ordering ``DESC`` does. Where ties must be broken, the
region name breaks them in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions import exact_avg
from airstrata.operators.mart import MART_COLUMNS, measure_averages
from airstrata.spec import MEASURES, REGION, STATION, STAGING_COLUMNS, TOP_K


def region_particulates(staged: DataFrame) -> DataFrame:
    """Average PM10 and PM2.5 and the reading count per region, highest PM10 first."""
    return (
        staged.groupBy(REGION)
        .agg(
            exact_avg("pm10_value").alias("avg_pm10"),
            exact_avg("pm25_value").alias("avg_pm25"),
            F.count(F.lit(1)).alias("record_count"),
        )
        .orderBy(F.desc_nulls_first("avg_pm10"), F.asc(REGION))
    )


def station_pm10(staged: DataFrame) -> DataFrame:
    """Average PM10 per station (name and region together), highest first."""
    return (
        staged.groupBy(*STATION)
        .agg(exact_avg("pm10_value").alias("avg_pm10"))
        .orderBy(F.desc_nulls_first("avg_pm10"), *STATION)
    )


def region_gases(staged: DataFrame) -> DataFrame:
    """Average O3, NO2, CO and SO2 per region, highest ozone first."""
    return (
        staged.groupBy(REGION)
        .agg(
            exact_avg("o3_value").alias("avg_o3"),
            exact_avg("no2_value").alias("avg_no2"),
            exact_avg("co_value").alias("avg_co"),
            exact_avg("so2_value").alias("avg_so2"),
        )
        .orderBy(F.desc_nulls_first("avg_o3"), F.asc(REGION))
    )


def region_pm10(staged: DataFrame) -> DataFrame:
    """Average PM10 per region, unordered."""
    return staged.groupBy(REGION).agg(exact_avg("pm10_value").alias("avg_pm10"))


def station_summary(staged: DataFrame) -> DataFrame:
    """Six averages and a reading count per station (name and region together)."""
    return staged.groupBy(*STATION).agg(
        *measure_averages(), F.count(F.lit(1)).alias("record_count")
    )


def ranked(mart: DataFrame) -> DataFrame:
    """Mart rows by average PM10, highest (NULL) first, ties by region name."""
    return mart.orderBy(F.desc_nulls_first("avg_pm10"), F.asc_nulls_first(REGION))


def region_ranking(mart: DataFrame) -> DataFrame:
    return ranked(mart).select(*[c for c in mart.columns])


def top_regions(mart: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k regions with the highest average PM10, a missing average counting as highest."""
    return ranked(mart).limit(k)


def readings_newest_first(staged: DataFrame) -> DataFrame:
    """All readings, newest reading time first (NULL times lead), ties by id."""
    return staged.select(*STAGING_COLUMNS).orderBy(F.desc_nulls_first("data_time"), F.asc("id"))


def run_history(log: DataFrame) -> DataFrame:
    """Run-log rows, latest inserted first."""
    return log.orderBy(F.desc("id"))


def daily_region_pm10(staged: DataFrame) -> DataFrame:
    """Per region and reading day: average PM10 and the reading count (NULL times left out)."""
    return (
        staged.where(F.col("data_time").isNotNull())
        .groupBy(REGION, F.to_date("data_time").alias("reading_date"))
        .agg(exact_avg("pm10_value").alias("avg_pm10"), F.count(F.lit(1)).alias("readings"))
    )


def approx_pm10_percentiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of PM10 per region.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot region costs no more than any other.
    """
    pm10 = F.col("pm10_value").cast("double")
    q = F.percentile_approx(pm10, [0.5, 0.9], accuracy)
    return (
        staged.where(F.col("pm10_value").isNotNull())
        .groupBy(REGION)
        .agg(F.count(pm10).alias("n_values"), q.alias("_q"))
        .select(REGION, "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_stations(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct station names per region (HyperLogLog++)."""
    return staged.groupBy(REGION).agg(
        F.approx_count_distinct("station_name", rsd).cast("double").alias("est_stations")
    )


__all__ = [
    "MART_COLUMNS",
    "daily_region_pm10",
    "approx_distinct_stations",
    "approx_pm10_percentiles",
    "readings_newest_first",
    "region_gases",
    "region_particulates",
    "region_pm10",
    "region_ranking",
    "run_history",
    "station_pm10",
    "station_summary",
    "top_regions",
]


def dashboard_cube(staged: DataFrame) -> DataFrame:
    """Averages and readings per region, month and hour of day, with every subtotal.

    A dimension that a row sums over is NULL; readings without a region or time are left out. Sums are
    exact, so a subtotal weighs every reading the same.
    """
    known = staged.where("sido_name IS NOT NULL AND data_time IS NOT NULL")
    rows = known.select(
        REGION, F.trunc(F.to_date("data_time"), "month").alias("month"), F.hour("data_time").alias("hour_of_day"), *MEASURES
    )
    return rows.cube(REGION, "month", "hour_of_day").agg(*measure_averages(), F.count(F.lit(1)).alias("record_count"))
