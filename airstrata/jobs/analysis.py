"""Analysis jobs over the stored staging, mart and run-log tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from airstrata.jobs.common import staged, table
from airstrata.operators import analysis, estimates, mart, staging, stations
from airstrata.spec import STAGING_COLUMNS

log = logging.getLogger(__name__)


def region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six measure averages and a row count per region over all staged readings."""
    return mart.region_summary(staged(spark, tables_dir))


def region_particulates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.region_particulates(staged(spark, tables_dir))


def station_pm10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.station_pm10(staged(spark, tables_dir))


def region_gases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.region_gases(staged(spark, tables_dir))


def region_pm10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.region_pm10(staged(spark, tables_dir))


def station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.station_summary(staged(spark, tables_dir))


def top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.top_regions(table(spark, tables_dir, "region_mart"))


def region_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.region_ranking(table(spark, tables_dir, "region_mart"))


def readings_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.readings_newest_first(staged(spark, tables_dir))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.run_history(table(spark, tables_dir, "run_log"))


def staging_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table with all its columns, unchanged."""
    return staged(spark, tables_dir).select(*STAGING_COLUMNS)


def region_exceedance_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region days with an average PM10 above 80, for alert summaries."""
    return stations.region_exceedance_days(table(spark, tables_dir, "station_history"))


def station_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours that stations missed in a row, longest first, to schedule maintenance."""
    return stations.station_gaps(table(spark, tables_dir, "station_history"))


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a station's 24-hour mean PM10 stayed above 80, for health alerts."""
    return stations.pollution_episodes(table(spark, tables_dir, "station_history"))


def fill_missing_pm10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged readings without PM10, each with an estimate; the error on known readings goes to the log."""
    readings = staged(spark, tables_dir)
    error = estimates.estimate_error(readings).first()
    log.info("PM10 estimates: %s known readings held back, mean error %s, with the plain mean %s", *error)
    return estimates.missing_pm10(readings)


def station_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations beside the others of their region, to find sensors that read too high or too low."""
    return stations.station_calibration(table(spark, tables_dir, "station_history"))


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averages per region, month and hour of day with every subtotal, for dashboards."""
    return analysis.dashboard_cube(staged(spark, tables_dir))


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station of the raw history once, whatever the spelling of its name."""
    return stations.station_directory(staging.extract_payload(table(spark, tables_dir, "raw_records")))


def daily_region_pm10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and reading day, average PM10 and reading count."""
    return analysis.daily_region_pm10(staged(spark, tables_dir))


def approx_pm10_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.approx_pm10_percentiles(staged(spark, tables_dir))


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.approx_distinct_stations(staged(spark, tables_dir))


# Check SQL (DuckDB) over the stored tables as views of the same names.
# Averages divide an exact decimal sum by the non-NULL count, as the jobs do.

REGION_SUMMARY_SQL = """
SELECT sido_name,
       CAST(SUM(pm10_value) AS DOUBLE) / NULLIF(COUNT(pm10_value), 0) AS avg_pm10,
       CAST(SUM(pm25_value) AS DOUBLE) / NULLIF(COUNT(pm25_value), 0) AS avg_pm25,
       CAST(SUM(o3_value) AS DOUBLE) / NULLIF(COUNT(o3_value), 0) AS avg_o3,
       CAST(SUM(no2_value) AS DOUBLE) / NULLIF(COUNT(no2_value), 0) AS avg_no2,
       CAST(SUM(co_value) AS DOUBLE) / NULLIF(COUNT(co_value), 0) AS avg_co,
       CAST(SUM(so2_value) AS DOUBLE) / NULLIF(COUNT(so2_value), 0) AS avg_so2,
       COUNT(*) AS record_count
FROM staged_readings
GROUP BY sido_name
"""

REGION_PARTICULATES_SQL = """
SELECT sido_name,
       CAST(SUM(pm10_value) AS DOUBLE) / NULLIF(COUNT(pm10_value), 0) AS avg_pm10,
       CAST(SUM(pm25_value) AS DOUBLE) / NULLIF(COUNT(pm25_value), 0) AS avg_pm25,
       COUNT(*) AS record_count
FROM staged_readings
GROUP BY sido_name
ORDER BY avg_pm10 DESC NULLS FIRST, sido_name
"""

STATION_PM10_SQL = """
SELECT station_name, sido_name,
       CAST(SUM(pm10_value) AS DOUBLE) / NULLIF(COUNT(pm10_value), 0) AS avg_pm10
FROM staged_readings
GROUP BY station_name, sido_name
ORDER BY avg_pm10 DESC NULLS FIRST, station_name, sido_name
"""

REGION_GASES_SQL = """
SELECT sido_name,
       CAST(SUM(o3_value) AS DOUBLE) / NULLIF(COUNT(o3_value), 0) AS avg_o3,
       CAST(SUM(no2_value) AS DOUBLE) / NULLIF(COUNT(no2_value), 0) AS avg_no2,
       CAST(SUM(co_value) AS DOUBLE) / NULLIF(COUNT(co_value), 0) AS avg_co,
       CAST(SUM(so2_value) AS DOUBLE) / NULLIF(COUNT(so2_value), 0) AS avg_so2
FROM staged_readings
GROUP BY sido_name
ORDER BY avg_o3 DESC NULLS FIRST, sido_name
"""

REGION_PM10_SQL = """
SELECT sido_name,
       CAST(SUM(pm10_value) AS DOUBLE) / NULLIF(COUNT(pm10_value), 0) AS avg_pm10
FROM staged_readings
GROUP BY sido_name
"""

STATION_SUMMARY_SQL = """
SELECT station_name, sido_name,
       CAST(SUM(pm10_value) AS DOUBLE) / NULLIF(COUNT(pm10_value), 0) AS avg_pm10,
       CAST(SUM(pm25_value) AS DOUBLE) / NULLIF(COUNT(pm25_value), 0) AS avg_pm25,
       CAST(SUM(o3_value) AS DOUBLE) / NULLIF(COUNT(o3_value), 0) AS avg_o3,
       CAST(SUM(no2_value) AS DOUBLE) / NULLIF(COUNT(no2_value), 0) AS avg_no2,
       CAST(SUM(co_value) AS DOUBLE) / NULLIF(COUNT(co_value), 0) AS avg_co,
       CAST(SUM(so2_value) AS DOUBLE) / NULLIF(COUNT(so2_value), 0) AS avg_so2,
       COUNT(*) AS record_count
FROM staged_readings
GROUP BY station_name, sido_name
"""

TOP_REGIONS_SQL = """
SELECT * FROM region_mart
ORDER BY avg_pm10 DESC NULLS FIRST, sido_name ASC NULLS FIRST
LIMIT 3
"""

REGION_RANKING_SQL = """
SELECT * FROM region_mart
ORDER BY avg_pm10 DESC NULLS FIRST, sido_name ASC NULLS FIRST
"""

READINGS_NEWEST_FIRST_SQL = """
SELECT id, station_name, sido_name, data_time, pm10_value, pm25_value, o3_value,
       no2_value, co_value, so2_value, created_at
FROM staged_readings
ORDER BY data_time DESC NULLS FIRST, id
"""

RUN_HISTORY_SQL = """
SELECT * FROM run_log ORDER BY id DESC
"""

STAGING_SCAN_SQL = """
SELECT id, station_name, sido_name, data_time, pm10_value, pm25_value, o3_value,
       no2_value, co_value, so2_value, created_at
FROM staged_readings
"""

DAILY_REGION_PM10_SQL = """
SELECT sido_name, CAST(data_time AS DATE) AS reading_date,
       CAST(SUM(pm10_value) AS DOUBLE) / NULLIF(COUNT(pm10_value), 0) AS avg_pm10,
       COUNT(*) AS readings
FROM staged_readings
WHERE data_time IS NOT NULL
GROUP BY sido_name, CAST(data_time AS DATE)
"""

REGION_EXCEEDANCE_DAYS_SQL = """
SELECT sido_name, CAST(data_time AS DATE) AS day,
       CAST(SUM(pm10_value) AS DOUBLE) / COUNT(pm10_value) AS avg_pm10, COUNT(pm10_value) AS readings
FROM station_history
WHERE sido_name IS NOT NULL AND data_time IS NOT NULL
GROUP BY ALL
HAVING SUM(pm10_value) > 80 * COUNT(pm10_value)
"""

STATION_GAP_REPORT_SQL = """
WITH hours AS (
    SELECT DISTINCT nfc_normalize(trim(station_name, ' ')) AS station_name, sido_name,
           date_trunc('hour', data_time) AS hour
    FROM station_history
    WHERE station_name IS NOT NULL AND sido_name IS NOT NULL AND data_time IS NOT NULL
),
following AS (
    SELECT *, lead(hour) OVER (PARTITION BY station_name, sido_name ORDER BY hour) AS next,
           (SELECT max(hour) FROM hours) AS last
    FROM hours
)
SELECT station_name, sido_name, hour + INTERVAL 1 HOUR AS gap_start,
       coalesce(next - INTERVAL 1 HOUR, last) AS gap_end,
       date_diff('hour', hour, coalesce(next - INTERVAL 1 HOUR, last)) AS missing_hours,
       next IS NULL AS ongoing
FROM following
WHERE hour < coalesce(next - INTERVAL 1 HOUR, last)
"""

STATION_DIRECTORY_SQL = """
WITH spelled AS (
    SELECT json_extract_string(data, '$.stationName') AS s, json_extract_string(data, '$.sidoName') AS sido_name,
           CAST(json_extract_string(data, '$.dataTime') AS TIMESTAMP) AS t
    FROM raw_records
)
SELECT nfc_normalize(trim(s, ' ')) AS station_name, sido_name, COUNT(DISTINCT s) AS spellings,
       MIN(t) AS first_reading, MAX(t) AS last_reading
FROM spelled
WHERE s IS NOT NULL AND sido_name IS NOT NULL
GROUP BY ALL
"""

_STATION_HOURS = """
hours AS (
    SELECT nfc_normalize(trim(station_name, ' ')) AS station_name, sido_name, date_trunc('hour', data_time) AS hour,
           SUM(pm10_value) AS total, COUNT(*) AS n
    FROM station_history
    WHERE station_name IS NOT NULL AND sido_name IS NOT NULL AND data_time IS NOT NULL AND pm10_value IS NOT NULL
    GROUP BY ALL
)"""

POLLUTION_EPISODES_SQL = f"""
WITH {_STATION_HOURS},
spans AS (SELECT station_name, sido_name, min(hour) AS first, max(hour) AS last FROM hours GROUP BY ALL),
every_hour AS (
    SELECT station_name, sido_name, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour FROM spans
),
days AS (
    SELECT station_name, sido_name, hour, SUM(total) OVER day AS total, SUM(n) OVER day AS n
    FROM every_hour LEFT JOIN hours USING (station_name, sido_name, hour)
    WINDOW day AS (PARTITION BY station_name, sido_name ORDER BY hour
                   RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
),
above AS (
    SELECT *, date_diff('hour', TIMESTAMP '2000-01-01', hour)
              - row_number() OVER (PARTITION BY station_name, sido_name ORDER BY hour) AS episode
    FROM days WHERE total > 80 * n
)
SELECT station_name, sido_name, min(hour) AS start_hour, max(hour) AS end_hour, COUNT(*) AS episode_hours,
       max(CAST(total AS DOUBLE) / n) AS peak_pm10
FROM above GROUP BY station_name, sido_name, episode
"""

STATION_CALIBRATION_SQL = f"""
WITH {_STATION_HOURS},
pairs AS (
    SELECT a.station_name, a.sido_name, a.hour, any_value(CAST(a.total AS DOUBLE) / a.n) AS own,
           AVG(CAST(b.total AS DOUBLE) / b.n) AS others
    FROM hours a JOIN hours b ON a.sido_name = b.sido_name AND a.hour = b.hour AND a.station_name <> b.station_name
    GROUP BY ALL
)
SELECT station_name, sido_name, COUNT(*) AS compared_hours, AVG(own) AS station_pm10, AVG(others) AS others_pm10,
       AVG(own) / NULLIF(AVG(others), 0) AS ratio
FROM pairs GROUP BY ALL
"""

DASHBOARD_CUBE_SQL = """
SELECT sido_name, CAST(date_trunc('month', data_time) AS DATE) AS month, CAST(hour(data_time) AS INTEGER) AS hour_of_day,
       CAST(SUM(pm10_value) AS DOUBLE) / NULLIF(COUNT(pm10_value), 0) AS avg_pm10,
       CAST(SUM(pm25_value) AS DOUBLE) / NULLIF(COUNT(pm25_value), 0) AS avg_pm25,
       CAST(SUM(o3_value) AS DOUBLE) / NULLIF(COUNT(o3_value), 0) AS avg_o3,
       CAST(SUM(no2_value) AS DOUBLE) / NULLIF(COUNT(no2_value), 0) AS avg_no2,
       CAST(SUM(co_value) AS DOUBLE) / NULLIF(COUNT(co_value), 0) AS avg_co,
       CAST(SUM(so2_value) AS DOUBLE) / NULLIF(COUNT(so2_value), 0) AS avg_so2,
       COUNT(*) AS record_count
FROM staged_readings
WHERE sido_name IS NOT NULL AND data_time IS NOT NULL
GROUP BY CUBE (sido_name, CAST(date_trunc('month', data_time) AS DATE), CAST(hour(data_time) AS INTEGER))
"""
