"""Reports on stations and days over the long reading history.

A station is its region and its name; names that differ only in outer spaces or in
Unicode form are one station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions import exact_avg
from airstrata.functions.names import clean_name
from airstrata.functions.timestamps import ntz_literal
from airstrata.spec import PM10_THRESHOLD, REGION, STATION


def region_exceedance_days(readings: DataFrame, threshold: float = PM10_THRESHOLD) -> DataFrame:
    """Days whose exact mean PM10 in a region is above the threshold, every reading weighing the same."""
    days = readings.where("sido_name IS NOT NULL AND data_time IS NOT NULL AND pm10_value IS NOT NULL")
    return (
        days.groupBy(REGION, F.to_date("data_time").alias("day"))
        .agg(
            exact_avg("pm10_value").alias("avg_pm10"),
            F.count("pm10_value").alias("readings"),
            F.sum("pm10_value").alias("_sum"),
        )
        .where(F.col("_sum") > F.col("readings") * F.lit(threshold))
        .drop("_sum")
    )


def station_gaps(readings: DataFrame) -> DataFrame:
    """Runs of clock hours without any reading of a station, longest first.

    A station is watched from its first hour to the last hour that any station has; a gap
    that reaches that hour is ongoing. Rows lacking a name, region or time are left out.
    """
    within_hour = F.expr("make_dt_interval(0, 0, minute(data_time), extract(SECOND FROM data_time))")
    seen = (
        readings.where("station_name IS NOT NULL AND sido_name IS NOT NULL AND data_time IS NOT NULL")
        .select(*STATION, (F.col("data_time") - within_hour).alias("hour"))
        .distinct()
    )
    names = seen.select("station_name").distinct().select("station_name", clean_name(F.col("station_name")).alias("_name"))
    hours = seen.join(names, "station_name").select(F.col("_name").alias("station_name"), REGION, "hour").distinct()
    last = readings.where("station_name IS NOT NULL AND sido_name IS NOT NULL").agg(F.max(F.col("data_time") - within_hour)).first()[0]
    end = F.lit(None).cast("timestamp_ntz") if last is None else ntz_literal(last)
    one_hour = F.expr("INTERVAL '1' HOUR")
    following = F.lead("hour").over(Window.partitionBy(*STATION).orderBy("hour"))
    return (
        hours.withColumn("_next", following)
        .withColumn("gap_start", F.col("hour") + one_hour)
        .withColumn("gap_end", F.coalesce(F.col("_next") - one_hour, end))
        .where("gap_start <= gap_end")
        .select(
            *STATION,
            "gap_start",
            "gap_end",
            F.expr("CAST(CAST(gap_end - gap_start AS INTERVAL HOUR) AS BIGINT) + 1").alias("missing_hours"),
            F.col("_next").isNull().alias("ongoing"),
        )
        .orderBy(F.desc("missing_hours"))
    )


def _hour_totals(readings: DataFrame) -> DataFrame:
    """Per station, in one spelling, and clock hour with PM10 values: their exact sum and number."""
    within_hour = F.expr("make_dt_interval(0, 0, minute(data_time), extract(SECOND FROM data_time))")
    known = readings.where("station_name IS NOT NULL AND sido_name IS NOT NULL AND data_time IS NOT NULL AND pm10_value IS NOT NULL")
    hours = known.groupBy(*STATION, (F.col("data_time") - within_hour).alias("hour")).agg(F.sum("pm10_value").alias("total"), F.count("*").alias("n"))
    names = hours.select("station_name").distinct().select("station_name", clean_name(F.col("station_name")).alias("_name"))
    hours = hours.join(names, "station_name").select(F.col("_name").alias("station_name"), REGION, "hour", "total", "n")
    return hours.groupBy(*STATION, "hour").agg(F.sum("total").cast("decimal(28,6)").alias("total"), F.sum("n").alias("n"))


def pollution_episodes(readings: DataFrame, threshold: float = PM10_THRESHOLD) -> DataFrame:
    """Runs of clock hours in which a station's mean PM10 of the last 24 hours stayed above the threshold.

    Every reading weighs the same, and hours without readings count as long as the day before them has some,
    up to the station's last hour. An hour's readings enter the day's sum at once and leave it 24 hours later;
    between two such changes the mean stands still, so hours without a change need no row.
    """
    hours = _hour_totals(readings)
    last = hours.groupBy(*STATION).agg(F.max("hour").alias("last"))
    leaving = hours.select(*STATION, (F.col("hour") + F.expr("INTERVAL '24' HOUR")).alias("hour"), (-F.col("total")).alias("total"), (-F.col("n")).alias("n"))
    changes = hours.unionByName(leaving).groupBy(*STATION, "hour").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    order = Window.partitionBy(*STATION).orderBy("hour")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    one_hour = F.expr("INTERVAL '1' HOUR")
    means = (
        changes.withColumns({"_sum": F.sum("total").over(so_far), "_n": F.sum("n").over(so_far), "_next": F.lead("hour").over(order)})
        .join(last, list(STATION))
        .where("hour <= last")
        .withColumn("_above", F.coalesce((F.col("_n") > 0) & (F.col("_sum") > F.col("_n") * F.lit(threshold).cast("decimal(18,6)")), F.lit(False)))
        .withColumn("_episode", F.count(F.when(~F.col("_above"), 1)).over(so_far))
        .where("_above")
    )
    return (
        means.groupBy(*STATION, "_episode")
        .agg(
            F.min("hour").alias("start_hour"),
            F.max(F.least(F.col("_next") - one_hour, "last")).alias("end_hour"),
            F.max(F.col("_sum").cast("double") / F.col("_n")).alias("peak_pm10"),
        )
        .select(*STATION, "start_hour", "end_hour", F.expr("CAST(CAST(end_hour - start_hour AS INTERVAL HOUR) AS BIGINT) + 1").alias("episode_hours"), "peak_pm10")
    )


def station_calibration(readings: DataFrame) -> DataFrame:
    """Each station's PM10 beside that of its region's other stations at the same hours.

    An hour counts once, however many readings a station sent, and only if another station reported too.
    ``ratio`` is far from 1 for a sensor that reads too high or too low; NULL if the others read 0.
    """
    hours = _hour_totals(readings).select(*STATION, "hour", (F.col("total").cast("double") / F.col("n")).alias("value"))
    region = Window.partitionBy(REGION, "hour")
    hours = hours.withColumns({"_sum": F.sum("value").over(region), "_n": F.count("*").over(region)}).where("_n > 1")
    means = hours.groupBy(*STATION).agg(
        F.count("*").alias("compared_hours"),
        F.avg("value").alias("station_pm10"),
        F.avg((F.col("_sum") - F.col("value")) / (F.col("_n") - 1)).alias("others_pm10"),
    )
    return means.withColumn("ratio", F.try_divide("station_pm10", "others_pm10"))


def station_directory(typed: DataFrame) -> DataFrame:
    """Every station once, with its number of stored spellings and its first and last reading time."""
    spelled = (
        typed.where("station_name IS NOT NULL AND sido_name IS NOT NULL")
        .groupBy(*STATION)
        .agg(F.min("data_time").alias("first"), F.max("data_time").alias("last"))
    )
    return (
        spelled.select(clean_name(F.col("station_name")).alias("station_name"), REGION, "first", "last")
        .groupBy(*STATION)
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.min("first").alias("first_reading"),
            F.max("last").alias("last_reading"),
        )
    )


def merged_spellings(staged: DataFrame) -> DataFrame:
    """The staged readings to rename or remove so that every station has one spelling.

    Readings whose complete keys agree once names are clean are one reading: the one with the lowest
    id stays, under the clean name. Columns: id, raw_id, station_name (as staged), clean_name,
    sido_name, data_time, and the kept reading's kept_id and kept_raw_id.
    """
    names = staged.select("station_name").where("station_name IS NOT NULL").distinct()
    named = staged.join(names.withColumn("clean_name", clean_name(F.col("station_name"))), "station_name", "left")
    key = ["clean_name", REGION, "data_time"]
    whole = F.lit(True)
    for part in key:
        whole = whole & F.col(part).isNotNull()
    alike = Window.partitionBy(*key, F.when(~whole, F.col("id")))
    rows = named.withColumn("_kept", F.min(F.struct("id", "raw_id")).over(alike))
    changed = (F.col("id") != F.col("_kept.id")) | (F.col("station_name") != F.col("clean_name"))
    return rows.where(changed).select(
        "id", "raw_id", "station_name", *key, F.col("_kept.id").alias("kept_id"), F.col("_kept.raw_id").alias("kept_raw_id")
    )


def layer_reconciliation(typed: DataFrame, staged: DataFrame, mart: DataFrame) -> DataFrame:
    """Per region, how many readings reached raw, staging and the mart.

    ``unstaged_keys`` counts complete reading keys of raw that staging lacks. Both layers are
    counted per key in one shuffle, pre-aggregated in each task, then per region.
    """
    key = [REGION, "station_name", "data_time"]
    rows = typed.select(*key, F.lit(1).alias("_raw"), F.lit(0).alias("_staged")).unionByName(
        staged.select(*key, F.lit(0).alias("_raw"), F.lit(1).alias("_staged"))
    )
    keys = rows.groupBy(*key).agg(F.sum("_raw").alias("_raw"), F.sum("_staged").alias("_staged"))
    whole = F.col("_raw") > 0
    for part in key:
        whole = whole & F.col(part).isNotNull()
    counted = keys.select(
        REGION,
        F.col("_raw").alias("raw_rows"),
        whole.cast("long").alias("raw_keys"),
        (whole & (F.col("_staged") == 0)).cast("long").alias("unstaged_keys"),
        F.col("_staged").alias("staged_rows"),
        F.lit(None).cast("long").alias("mart_rows"),
    )
    none = F.lit(0).cast("long")
    in_mart = mart.select(
        REGION, none.alias("raw_rows"), none.alias("raw_keys"), none.alias("unstaged_keys"), none.alias("staged_rows"),
        F.col("record_count").alias("mart_rows"),
    )
    counts = counted.columns[1:]
    return counted.unionByName(in_mart).groupBy(REGION).agg(*[F.sum(c).alias(c) for c in counts])
