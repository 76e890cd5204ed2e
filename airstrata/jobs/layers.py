"""Jobs over the layer tables: typing raw payloads, staging, the mart and whole loads.

Jobs that write work on a fresh store seeded with the folder's raw, staging,
mart and run-log tables, and return what each job reports.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.timestamps import ntz_literal
from airstrata import spec
from airstrata.jobs.common import (
    DEFAULT_REPLAYS,
    DEFAULT_RUN_TIME,
    default_date,
    staged,
    table,
    work_store,
)
from airstrata.operators import analysis, mart, staging
from airstrata.operators.ids import assign_ids, max_id
from airstrata.plans import incremental, load, repairs, runs
from airstrata.session import new_work_dir
from airstrata.sources import feed
from airstrata.sources.landing import lines_with_lineage
from airstrata.spec import READING_COLUMNS

CANDIDATES = ["raw_id", *READING_COLUMNS]
# Cut-off between kept state and increment for the incremental refresh.
DEFAULT_CUTOFF = dt.datetime(2025, 12, 1, 0, 0, 0)
# Time of the earlier refresh that the mart is read as of.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)


def _raw(spark, tables_dir):
    return table(spark, tables_dir, "raw_records")


def _objects(spark, tables_dir):
    return table(spark, tables_dir, "landing_files")


# ------------------------------------------------------------------ pure


def payload_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.extract_payload(_raw(spark, tables_dir))


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    candidates = staging.extract_payload(_raw(spark, tables_dir))
    return staging.insert_if_absent(candidates, staged(spark, tables_dir))


def _rebuilt(spark, tables_dir) -> DataFrame:
    candidates = staging.extract_payload(_raw(spark, tables_dir))
    empty = candidates.limit(0).select(*spec.KEY)
    return staging.insert_if_absent(candidates, empty)


def rebuild_staging_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rebuilt from the whole raw history into an empty table, written with new ids."""
    store = work_store(spark, tables_dir, "rebuild", seed=False)
    accepted = _rebuilt(spark, tables_dir).checkpoint()
    rows = assign_ids(accepted, 0, ["raw_id"]).withColumn(
        "created_at", ntz_literal(DEFAULT_RUN_TIME)
    )
    store.append_staging(rows)
    return accepted


def top_regions_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 regions by average PM10, from raw payloads after staging deduplication."""
    summary = mart.region_summary(_rebuilt(spark, tables_dir))
    return analysis.ranked(summary).limit(spec.TOP_K)


def mart_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = mart.region_summary(staged(spark, tables_dir))
    return mart.upsert(summary, table(spark, tables_dir, "region_mart"), DEFAULT_RUN_TIME)


def audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = mart.region_summary(staged(spark, tables_dir))
    new = mart.upsert(summary, table(spark, tables_dir, "region_mart"), DEFAULT_RUN_TIME)
    return mart.stamped(new, DEFAULT_RUN_TIME, summary)


def surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ids the latest date's new landing lines would get."""
    raw = _raw(spark, tables_dir)
    files = load.new_landing_files(_objects(spark, tables_dir), raw, default_date(spark, tables_dir))
    lines = lines_with_lineage(files)
    return assign_ids(lines, max_id(raw), load.ARRIVAL_ORDER).select("object_key", "line_no", "id")


# ------------------------------------------------------------------ writing


def landing_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the latest collection date's landing files into raw; returns the typed lines."""
    store = work_store(spark, tables_dir, "landing_to_raw")
    rows = load.landing_to_raw(
        store, _objects(spark, tables_dir), default_date(spark, tables_dir), DEFAULT_RUN_TIME
    )
    return rows.drop("id", "data", "created_at")


def raw_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the latest date's landing lines to raw; returns the new raw rows."""
    store = work_store(spark, tables_dir, "raw_append")
    rows = load.landing_to_raw(
        store, _objects(spark, tables_dir), default_date(spark, tables_dir), DEFAULT_RUN_TIME
    )
    return rows.select(*[f.name for f in spec.RAW.fields])


def raw_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every raw payload staging accepts; returns the inserted candidates."""
    store = work_store(spark, tables_dir, "raw_to_staging")
    return load.raw_to_staging(store, DEFAULT_RUN_TIME).select(*CANDIDATES)


def staging_to_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the mart from all of staging; readings without a region are listed apart."""
    store = work_store(spark, tables_dir, "staging_to_mart")
    return load.staging_to_mart(store, DEFAULT_RUN_TIME)


def layered_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing -> raw -> staging -> mart for the latest collection date; returns the mart."""
    store = work_store(spark, tables_dir, "layered_load")
    return load.layered_load(
        store, _objects(spark, tables_dir), default_date(spark, tables_dir), DEFAULT_RUN_TIME
    )


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage all raw rows, then correct staged readings by later values; returns the changed readings."""
    store = work_store(spark, tables_dir, "corrections")
    load.raw_to_staging(store, DEFAULT_RUN_TIME)
    return repairs.apply_corrections(store, DEFAULT_RUN_TIME)


def withdraw_collection_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the latest collection date back out of staging rebuilt from raw; returns the readings it had supplied."""
    store = work_store(spark, tables_dir, "withdraw")
    repairs.rebuild_staging(store, DEFAULT_RUN_TIME)
    latest = _raw(spark, tables_dir).agg(F.to_date(F.max("collected_at")).alias("d")).first()["d"]
    return repairs.withdraw_collection_date(store, latest, DEFAULT_RUN_TIME)


def merge_station_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge readings of staging rebuilt from raw that differ only in spelling; returns those renamed or removed."""
    store = work_store(spark, tables_dir, "spellings")
    repairs.rebuild_staging(store, DEFAULT_RUN_TIME)
    return repairs.merge_station_spellings(store, DEFAULT_RUN_TIME)


def mart_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart as a refresh in the middle of the year left it, read after a later refresh."""
    store = work_store(spark, tables_dir, "as_of")
    load.staging_to_mart(store, DEFAULT_AS_OF, staged_until=DEFAULT_AS_OF)
    load.staging_to_mart(store, DEFAULT_RUN_TIME)
    return store.read_mart(DEFAULT_AS_OF)


def layered_load_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layered load twice on the same date; table row counts after each run."""
    store = work_store(spark, tables_dir, "rerun")
    times = (DEFAULT_RUN_TIME, DEFAULT_RUN_TIME + dt.timedelta(hours=1))
    return runs.rerun_counts(
        store, _objects(spark, tables_dir), default_date(spark, tables_dir), times
    )


def replay_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unguarded rerun behaviour over three loads; counts after each load."""
    store = work_store(spark, tables_dir, "replay")
    return runs.replay_counts(
        store,
        _objects(spark, tables_dir),
        default_date(spark, tables_dir),
        DEFAULT_REPLAYS,
        DEFAULT_RUN_TIME,
    )


def load_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load stopped at every point in turn and restarted; table row counts at the end."""
    store = work_store(spark, tables_dir, "resume")
    return runs.resume_counts(
        store, _objects(spark, tables_dir), default_date(spark, tables_dir), DEFAULT_RUN_TIME
    )


def backfill_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every collection date loaded, unreadable files set aside; returns the final mart."""
    store = work_store(spark, tables_dir, "backfill")
    return runs.backfill(store, _objects(spark, tables_dir), DEFAULT_RUN_TIME)


def incremental_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart refreshed from state kept up to a cut-off plus the readings staged after it.

    The state is a table of its own; each refresh reads the last one and writes the next.
    """
    store = work_store(spark, tables_dir, "incremental")
    s = store.read_staging()
    created = F.col("created_at")
    incremental.state_of(s.where(created <= ntz_literal(DEFAULT_CUTOFF))).write.parquet(f"{store.root}/state/0")
    state = spark.read.parquet(f"{store.root}/state/0")
    increment = s.where(created > ntz_literal(DEFAULT_CUTOFF))
    new_state, new_mart = incremental.refresh(state, increment, store.read_mart(), DEFAULT_RUN_TIME)
    new_state.write.parquet(f"{store.root}/state/1")
    store.report_without_region(s, DEFAULT_RUN_TIME)
    store.replace_mart(new_mart, DEFAULT_RUN_TIME)
    return store.read_mart()


def run_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one audit row to the run log; returns it."""
    store = work_store(spark, tables_dir, "run_log")
    return runs.append_run_log(
        store,
        "airquality_layered_load",
        spec.STATUS_SUCCESS,
        DEFAULT_RUN_TIME,
        DEFAULT_RUN_TIME + dt.timedelta(minutes=5),
        "appended by run_log_append",
    )


def audited_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect all stored replies, load every landed date, log the outcome; returns the log row.

    On failure the FAILED row is written and the error raised again.
    """
    store = work_store(spark, tables_dir, "audited")
    landing_root = os.path.join(new_work_dir(spark, "audited_landing"), "landing")
    ticks = iter(range(10**6))

    def clock() -> dt.datetime:
        return DEFAULT_RUN_TIME + dt.timedelta(seconds=next(ticks) + 1)

    return runs.audited_refresh(
        spark,
        store,
        table(spark, tables_dir, "feed_responses"),
        landing_root,
        "airquality_refresh",
        DEFAULT_RUN_TIME,
        clock,
    )


def live_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request every active region's pages, answered by stored replies, and load them; returns the mart."""
    store = work_store(spark, tables_dir, "live")
    replies = feed.stored_answers(table(spark, tables_dir, "feed_targets"), table(spark, tables_dir, "feed_responses"))
    landing_root = os.path.join(new_work_dir(spark, "live_landing"), "landing")
    return runs.live_refresh(store, replies, landing_root, "airquality_live_refresh", lambda: DEFAULT_RUN_TIME)


def view_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the mart through the summary view."""
    store = work_store(spark, tables_dir, "views")
    store.define_views()
    return spark.table(store.summary_view)


def view_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the mart through the top-3 view."""
    store = work_store(spark, tables_dir, "views")
    store.define_views()
    return spark.table(store.top3_view)




# Check SQL (DuckDB) over the stored tables as views of the same names.

PAYLOAD_EXTRACT_SQL = """
SELECT id AS raw_id,
       json_extract_string(data, '$.stationName') AS station_name,
       json_extract_string(data, '$.sidoName') AS sido_name,
       CAST(json_extract_string(data, '$.dataTime') AS TIMESTAMP) AS data_time,
       CAST(NULLIF(trim(json_extract_string(data, '$.pm10Value')), '') AS DECIMAL(18,6)) AS pm10_value,
       CAST(NULLIF(trim(json_extract_string(data, '$.pm25Value')), '') AS DECIMAL(18,6)) AS pm25_value,
       CAST(NULLIF(trim(json_extract_string(data, '$.o3Value')), '') AS DECIMAL(18,6)) AS o3_value,
       CAST(NULLIF(trim(json_extract_string(data, '$.no2Value')), '') AS DECIMAL(18,6)) AS no2_value,
       CAST(NULLIF(trim(json_extract_string(data, '$.coValue')), '') AS DECIMAL(18,6)) AS co_value,
       CAST(NULLIF(trim(json_extract_string(data, '$.so2Value')), '') AS DECIMAL(18,6)) AS so2_value
FROM raw_records
"""

_ACCEPTED = """
WITH c AS ({extract}),
w AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY station_name, sido_name, data_time ORDER BY raw_id) AS rn
    FROM c
    WHERE station_name IS NOT NULL AND sido_name IS NOT NULL AND data_time IS NOT NULL
)
SELECT raw_id, station_name, sido_name, data_time, pm10_value, pm25_value, o3_value,
       no2_value, co_value, so2_value
FROM w
WHERE rn = 1 {stored}
UNION ALL
SELECT * FROM c
WHERE station_name IS NULL OR sido_name IS NULL OR data_time IS NULL
"""

_NOT_STORED = """AND NOT EXISTS (
    SELECT 1 FROM staged_readings s
    WHERE s.station_name = w.station_name AND s.sido_name = w.sido_name
      AND s.data_time = w.data_time)"""

INSERT_IF_ABSENT_SQL = _ACCEPTED.format(extract=PAYLOAD_EXTRACT_SQL, stored=_NOT_STORED)

RAW_TO_STAGING_SQL = INSERT_IF_ABSENT_SQL

REBUILD_STAGING_FROM_RAW_SQL = _ACCEPTED.format(extract=PAYLOAD_EXTRACT_SQL, stored="")

TOP_REGIONS_FROM_RAW_SQL = f"""
WITH r AS ({REBUILD_STAGING_FROM_RAW_SQL})
SELECT sido_name,
       CAST(SUM(pm10_value) AS DOUBLE) / NULLIF(COUNT(pm10_value), 0) AS avg_pm10,
       CAST(SUM(pm25_value) AS DOUBLE) / NULLIF(COUNT(pm25_value), 0) AS avg_pm25,
       CAST(SUM(o3_value) AS DOUBLE) / NULLIF(COUNT(o3_value), 0) AS avg_o3,
       CAST(SUM(no2_value) AS DOUBLE) / NULLIF(COUNT(no2_value), 0) AS avg_no2,
       CAST(SUM(co_value) AS DOUBLE) / NULLIF(COUNT(co_value), 0) AS avg_co,
       CAST(SUM(so2_value) AS DOUBLE) / NULLIF(COUNT(so2_value), 0) AS avg_so2,
       COUNT(*) AS record_count
FROM r
GROUP BY sido_name
ORDER BY avg_pm10 DESC NULLS FIRST, sido_name ASC NULLS FIRST
LIMIT 3
"""

_SUMMARY_NOT_NULL = """
SELECT sido_name,
       CAST(SUM(pm10_value) AS DOUBLE) / NULLIF(COUNT(pm10_value), 0) AS avg_pm10,
       CAST(SUM(pm25_value) AS DOUBLE) / NULLIF(COUNT(pm25_value), 0) AS avg_pm25,
       CAST(SUM(o3_value) AS DOUBLE) / NULLIF(COUNT(o3_value), 0) AS avg_o3,
       CAST(SUM(no2_value) AS DOUBLE) / NULLIF(COUNT(no2_value), 0) AS avg_no2,
       CAST(SUM(co_value) AS DOUBLE) / NULLIF(COUNT(co_value), 0) AS avg_co,
       CAST(SUM(so2_value) AS DOUBLE) / NULLIF(COUNT(so2_value), 0) AS avg_so2,
       COUNT(*) AS record_count,
       TIMESTAMP '2026-01-01 00:00:00' AS last_updated
FROM staged_readings
WHERE sido_name IS NOT NULL
GROUP BY sido_name
"""

MART_UPSERT_SQL = f"""
WITH s AS ({_SUMMARY_NOT_NULL})
SELECT * FROM s
UNION ALL
SELECT m.* FROM region_mart m
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.sido_name = m.sido_name)
"""

AUDIT_COLUMNS_SQL = f"""
WITH s AS ({_SUMMARY_NOT_NULL})
SELECT sido_name, last_updated, TRUE AS stamped FROM s
UNION ALL
SELECT m.sido_name, m.last_updated, FALSE FROM region_mart m
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.sido_name = m.sido_name)
"""

VIEW_SUMMARY_SQL = "SELECT * FROM region_mart"

VIEW_TOP3_SQL = """
SELECT * FROM region_mart
ORDER BY avg_pm10 DESC NULLS FIRST, sido_name ASC NULLS FIRST
LIMIT 3
"""

RUN_LOG_APPEND_SQL = """
SELECT MAX(id) + 1 AS id, 'airquality_layered_load' AS pipeline_name, 'SUCCESS' AS status,
       TIMESTAMP '2026-01-01 00:00:00' AS start_time, TIMESTAMP '2026-01-01 00:05:00' AS end_time,
       'appended by run_log_append' AS message
FROM run_log
"""
