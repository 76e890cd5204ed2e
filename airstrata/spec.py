"""Names, schemas and constants shared by every layer.

A *reading* is six measures at one station at one hour. Its key is
(station_name, sido_name, data_time); a *sido* is a region (province or
metropolitan city). The same station name can exist in two regions.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of one reading as the readings API and the landing CSV spell them,
# in the fixed order the collector keeps.
FEED_FIELDS = (
    "stationName",
    "sidoName",
    "dataTime",
    "pm10Value",
    "pm25Value",
    "o3Value",
    "no2Value",
    "coValue",
    "so2Value",
)

# The same fields as stored in staging, in the same order.
READING_COLUMNS = (
    "station_name",
    "sido_name",
    "data_time",
    "pm10_value",
    "pm25_value",
    "o3_value",
    "no2_value",
    "co_value",
    "so2_value",
)

FIELD_TO_COLUMN = dict(zip(FEED_FIELDS, READING_COLUMNS))

MEASURE_FIELDS = FEED_FIELDS[3:]
MEASURES = READING_COLUMNS[3:]
KEY = ("station_name", "sido_name", "data_time")
REGION = "sido_name"
STATION = ("station_name", "sido_name")

# Mart column for each measure.
AVG_COLUMNS = tuple("avg_" + m[: -len("_value")] for m in MEASURES)

# PM10 above this value (strictly) is an outlier.
PM10_THRESHOLD = 80
# Number of regions in the top-regions report and view.
TOP_K = 3

MEASURE_TYPE = T.DecimalType(18, 6)
MEASURE_SQL = "decimal(18,6)"

# Length limits of the run-log text columns.
PIPELINE_NAME_MAX = 100
STATUS_MAX = 20
STATUS_SUCCESS = "SUCCESS"
STATUS_FAILED = "FAILED"


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


FEED_ITEM_TEXT = _fields(*[(f, T.StringType()) for f in FEED_FIELDS])

READING = _fields(
    ("station_name", T.StringType()),
    ("sido_name", T.StringType()),
    ("data_time", T.TimestampNTZType()),
    *[(m, MEASURE_TYPE) for m in MEASURES],
)

RAW = _fields(
    ("id", T.LongType()),
    ("file_name", T.StringType()),
    ("region", T.StringType()),
    ("collected_at", T.TimestampNTZType()),
    ("data", T.StringType()),
    ("created_at", T.TimestampNTZType()),
)

# Staging as stored: the reading, its surrogate id, its load time and the raw
# row it came from (NULL for rows staged before raw ids were tracked).
STAGING = _fields(
    ("id", T.LongType()),
    *[(f.name, f.dataType) for f in READING.fields],
    ("created_at", T.TimestampNTZType()),
    ("raw_id", T.LongType()),
)

STAGING_COLUMNS = tuple(f.name for f in STAGING.fields if f.name != "raw_id")

MART = _fields(
    ("sido_name", T.StringType()),
    *[(a, T.DoubleType()) for a in AVG_COLUMNS],
    ("record_count", T.LongType()),
    ("last_updated", T.TimestampNTZType()),
)

RUN_LOG = _fields(
    ("id", T.LongType()),
    ("pipeline_name", T.StringType()),
    ("status", T.StringType()),
    ("start_time", T.TimestampNTZType()),
    ("end_time", T.TimestampNTZType()),
    ("message", T.StringType()),
)

FEED_RESPONSE = _fields(
    ("fetch_id", T.LongType()),
    ("sido_name", T.StringType()),
    ("requested_at", T.TimestampNTZType()),
    ("page_no", T.IntegerType()),
    ("http_status", T.IntegerType()),
    ("body", T.StringType()),
)

LANDING_OBJECT = _fields(
    ("object_key", T.StringType()),
    ("last_modified", T.TimestampNTZType()),
    ("size_bytes", T.LongType()),
    ("content", T.StringType()),
)

FEED_TARGET = _fields(
    ("region_id", T.LongType()),
    ("sido_name", T.StringType()),
    ("name_en", T.StringType()),
    ("rows_per_page", T.IntegerType()),
    ("max_pages", T.IntegerType()),
    ("active", T.BooleanType()),
)
