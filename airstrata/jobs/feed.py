"""Jobs over the stored readings-API replies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airstrata.jobs.common import table
from airstrata.plans import collect
from airstrata.session import new_work_dir
from airstrata.sources import api, feed


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "feed_responses")


def feed_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.flatten(_replies(spark, tables_dir))


def select_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.select_fields(_replies(spark, tables_dir))


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.coerce_measures(feed.flatten(_replies(spark, tables_dir)))


def coerce_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.coerce_time(feed.flatten(_replies(spark, tables_dir)))


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.rejects(feed.classify(_replies(spark, tables_dir)))


def collect_isolated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean all stored replies, land readings as CSV and rejects apart; returns the readings."""
    out = new_work_dir(spark, "collect")
    result = collect.collect(
        _replies(spark, tables_dir),
        landing_root=os.path.join(out, "landing"),
        rejects_root=os.path.join(out, "rejects"),
    )
    return result.readings


def landing_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the cleaned readings as partitioned CSV and read them back."""
    out = new_work_dir(spark, "roundtrip")
    root = os.path.join(out, "landing")
    collect.collect(_replies(spark, tables_dir), root, os.path.join(out, "rejects"))
    return collect.read_back(spark, root)


def feed_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request the readings API for every active region and page of the stored targets.

    The endpoint and key come from the session settings ``airstrata.feed.endpoint``
    and ``airstrata.feed.serviceKey``; without an endpoint each request reports
    the error instead of being sent.
    """
    targets = table(spark, tables_dir, "feed_targets")
    endpoint = spark.conf.get("airstrata.feed.endpoint", "") or ""
    key = spark.conf.get("airstrata.feed.serviceKey", "") or ""
    return api.read_feed(spark, targets, endpoint, key)


# Check SQL (DuckDB) over the stored tables as views of the same names.

_ITEMS = """
WITH r AS (
    SELECT fetch_id, sido_name, requested_at, http_status, body,
           CASE WHEN body IS NOT NULL AND json_valid(body)
                THEN json_extract(body, '$.response.body.items') END AS items
    FROM feed_responses
),
lists AS (SELECT * FROM r WHERE json_type(items) = 'ARRAY'),
e AS (
    SELECT fetch_id, items, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS pos
    FROM lists
),
flat AS (
    SELECT fetch_id, CAST(pos + 1 AS INTEGER) AS item_no,
           json_extract(items, '$[' || pos || ']') AS item
    FROM e
),
text_items AS (
    SELECT fetch_id, item_no, item,
           json_extract_string(item, '$.stationName') AS stationName,
           json_extract_string(item, '$.sidoName') AS sidoName,
           json_extract_string(item, '$.dataTime') AS dataTime,
           json_extract_string(item, '$.pm10Value') AS pm10Value,
           json_extract_string(item, '$.pm25Value') AS pm25Value,
           json_extract_string(item, '$.o3Value') AS o3Value,
           json_extract_string(item, '$.no2Value') AS no2Value,
           json_extract_string(item, '$.coValue') AS coValue,
           json_extract_string(item, '$.so2Value') AS so2Value
    FROM flat
),
presence AS (
    SELECT fetch_id,
           bool_or(json_exists(item, '$.stationName')) AND bool_or(json_exists(item, '$.sidoName'))
           AND bool_or(json_exists(item, '$.dataTime')) AND bool_or(json_exists(item, '$.pm10Value'))
           AND bool_or(json_exists(item, '$.pm25Value')) AND bool_or(json_exists(item, '$.o3Value'))
           AND bool_or(json_exists(item, '$.no2Value')) AND bool_or(json_exists(item, '$.coValue'))
           AND bool_or(json_exists(item, '$.so2Value')) AS all_fields
    FROM flat
    GROUP BY fetch_id
),
classified AS (
    SELECT r.fetch_id, r.sido_name, r.requested_at,
           CASE WHEN r.http_status IS NULL THEN 'timeout'
                WHEN r.http_status <> 200 THEN 'http_error'
                WHEN r.body IS NULL OR NOT json_valid(r.body) THEN 'bad_json'
                WHEN json_type(r.items) IS DISTINCT FROM 'ARRAY' OR json_array_length(r.items) = 0
                    THEN 'no_items'
                WHEN NOT coalesce(p.all_fields, FALSE) THEN 'missing_field'
           END AS reason
    FROM r LEFT JOIN presence p ON p.fetch_id = r.fetch_id
)
"""

_NUMBER = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"
_TIME = r"'^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\s*$'"


def _measure(field: str, column: str) -> str:
    return (
        f"CASE WHEN regexp_matches({field}, {_NUMBER}) "
        f"THEN TRY_CAST(trim({field}) AS DECIMAL(18,6)) END AS {column}"
    )


_TIME_SQL = (
    f"CASE WHEN regexp_matches(dataTime, {_TIME}) THEN coalesce("
    "try_strptime(trim(dataTime), '%Y-%m-%d %H:%M:%S'), "
    "try_strptime(trim(dataTime), '%Y-%m-%d %H:%M'), "
    "try_strptime(trim(dataTime), '%Y-%m-%d')) END AS data_time"
)

_MEASURES_SQL = ",\n       ".join(
    _measure(f, c)
    for f, c in [
        ("pm10Value", "pm10_value"),
        ("pm25Value", "pm25_value"),
        ("o3Value", "o3_value"),
        ("no2Value", "no2_value"),
        ("coValue", "co_value"),
        ("so2Value", "so2_value"),
    ]
)

_TEXT_COLUMNS = """fetch_id, item_no, stationName, sidoName, dataTime, pm10Value, pm25Value,
       o3Value, no2Value, coValue, so2Value"""

FEED_FLATTEN_SQL = _ITEMS + f"SELECT {_TEXT_COLUMNS} FROM text_items"

SELECT_FIELDS_SQL = (
    _ITEMS
    + f"SELECT {_TEXT_COLUMNS} FROM text_items t JOIN presence p USING (fetch_id) "
    + "WHERE p.all_fields"
)

COERCE_MEASURES_SQL = _ITEMS + f"SELECT fetch_id, item_no,\n       {_MEASURES_SQL}\nFROM text_items"

COERCE_TIME_SQL = _ITEMS + f"SELECT fetch_id, item_no, {_TIME_SQL} FROM text_items"

REJECT_REPORT_SQL = (
    _ITEMS
    + "SELECT fetch_id, sido_name, requested_at, reason FROM classified WHERE reason IS NOT NULL"
)

COLLECT_ISOLATED_SQL = (
    _ITEMS
    + "SELECT t.fetch_id, t.item_no, t.stationName AS station_name, t.sidoName AS sido_name,\n"
    + f"       {_TIME_SQL},\n       {_MEASURES_SQL}\n"
    + "FROM text_items t JOIN classified c USING (fetch_id) WHERE c.reason IS NULL"
)

STREAM_FEED_COLLECT_SQL = COLLECT_ISOLATED_SQL
