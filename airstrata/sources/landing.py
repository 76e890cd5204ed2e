"""The CSV landing area: object selection, CSV parsing, lineage and the directory layout.

Landing objects are rows of (object_key, content): a table of stored objects,
or the files under a landing root read whole with :func:`read_landing_root`.
One CSV file holds one collection of one region: a byte-order mark, a header
row, then one line per reading.

Parsing is column expressions over the content (quote-aware patterns cut it into
lines and fields, bound by header name), so every file is parsed in the task that
reads it and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions import lenient_decimal, lenient_time, strict_decimal
from airstrata.functions.paths import (
    STAMP_FORMAT,
    STAMP_PATTERN,
    collected_at_from_name,
    date_of,
    file_name_of,
    region_of,
    request_of,
    stamp_of_key,
)
from airstrata.sources.landing_files import write_files
from airstrata.spec import FEED_FIELDS, FIELD_TO_COLUMN, MEASURE_FIELDS, READING_COLUMNS

CSV_SUFFIX = ".csv"
BOM = "\ufeff"
# Folder name that stands for an empty region.
NO_REGION = "__HIVE_DEFAULT_PARTITION__"
LANDING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def is_csv(key: Column) -> Column:
    """Case-sensitive '.csv' suffix test."""
    return key.endswith(CSV_SUFFIX)


def csv_objects(objects: DataFrame) -> DataFrame:
    return objects.where(is_csv(F.col("object_key")))


def select_date(objects: DataFrame, date: str | None) -> DataFrame:
    """CSV objects whose key has the path segment ``date=<date>``, or any date if None."""
    key = F.col("object_key")
    return objects.where(is_csv(key) & (date_of(key) != "" if date is None else date_of(key) == F.lit(date)))


def has_stamp(key: Column) -> Column:
    """Whether the key's name holds a collection stamp that is a valid time."""
    stamp = stamp_of_key(key)
    return stamp.rlike(STAMP_PATTERN) & F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT)).isNotNull()


def collection_dates(objects: DataFrame) -> DataFrame:
    """Distinct collection dates (text) of the CSV objects."""
    key = F.col("object_key")
    return (
        objects.where(is_csv(key))
        .select(date_of(key).alias("date"))
        .where(F.col("date") != "")
        .distinct()
    )


def _region(objects: DataFrame) -> Column:
    """The region of each object: its own column where there is one, else taken from the key."""
    return F.col("region") if "region" in objects.columns else region_of(F.col("object_key"))


def with_lineage(objects: DataFrame, strict: bool = True) -> DataFrame:
    """Add file_name, region and collected_at derived from each key; a bad stamp raises, or is NULL if not ``strict``."""
    key = F.col("object_key")
    name = file_name_of(key)
    return objects.select(
        *[c for c in objects.columns if c != "region"],
        name.alias("file_name"),
        _region(objects).alias("region"),
        collected_at_from_name(name, stamp_of_key(key), strict).alias("collected_at"),
    )


def lineage(objects: DataFrame) -> DataFrame:
    """object_key, file_name, region and collected_at of each object; a bad stamp raises."""
    return with_lineage(objects.select("object_key", _region(objects).alias("region"))).select(
        "object_key", "file_name", "region", "collected_at"
    )


# Quotes inside a quoted field are written doubled ("" stands for ").
CSV_OPTIONS = {"quote": '"', "escape": '"'}
# One field with the comma before it, whatever the number of fields.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
# One line with its end; a quoted field may hold line breaks.
_CELL = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\r?\z)|[^,\n]*+)'
_LINE = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\r?\z)"


def _csv_fields(line: Column) -> Column:
    """The fields of a CSV line as an array of text; an empty field is NULL."""

    def value(field: Column) -> Column:
        quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).when(field != "", field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), value)


def _with_header(objects: DataFrame, keep: list[str]) -> DataFrame:
    """Objects with ``_header`` (the header fields) and ``_lines`` (all lines of the file)."""
    body = F.regexp_replace(F.col("content"), "^" + BOM, "")
    lines = F.transform(
        F.regexp_extract_all(body, F.lit(_LINE), F.lit(1)), lambda line: F.regexp_replace(line, r"\r\z", "")
    )
    return objects.select(*keep, lines.alias("_lines")).select(
        *keep, _csv_fields(F.element_at("_lines", 1)).alias("_header"), "_lines"
    )


def _split_lines(objects: DataFrame, keep: list[str], extra=None) -> DataFrame:
    """One row per non-empty data line: ``_pos`` (1-based line number), ``_line``, ``_header``.

    ``extra`` maps column names to functions of the header column, evaluated
    once per file before the lines are exploded.
    """
    extra = extra or {}
    headed = _with_header(objects, keep)
    headed = headed.select(
        *keep,
        "_header",
        "_lines",
        *[fn(F.col("_header")).alias(n) for n, fn in extra.items()],
    )
    exploded = headed.select(
        *keep, *extra.keys(), "_header", F.posexplode("_lines").alias("_pos", "_line")
    )
    return exploded.where((F.col("_pos") > 0) & (F.col("_line") != ""))


def _bind(header: Column, fields: Column, name: str) -> Column:
    idx = F.array_position(header, F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(fields, idx))


def _bound_fields(lines: DataFrame, keep: list[str]) -> DataFrame:
    arrays = lines.select(
        *keep,
        F.col("_pos").cast("int").alias("line_no"),
        "_header",
        _csv_fields(F.col("_line")).alias("_fields"),
    )
    return arrays.select(
        *keep,
        "line_no",
        "_header",
        *[_bind(F.col("_header"), F.col("_fields"), f).alias(f) for f in FEED_FIELDS],
    )


def scan_csv(objects: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One text row per data line: object_key, line_no and the nine fields by header name.

    The byte-order mark is ignored, lines end in LF or CRLF, quoted fields may
    hold commas, an empty field or a column absent from the header is NULL, and
    text is otherwise kept exactly. ``keep`` names extra object columns to carry.
    """
    keep = ["object_key"] + [c for c in (keep or []) if c != "object_key"]
    lines = _split_lines(objects, keep)
    return _bound_fields(lines, keep).drop("_header")


def lines_with_lineage(objects: DataFrame, strict: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed landing lines with their file's lineage, as the raw load takes them.

    Per file, the collection stamp must parse and the header must name
    ``dataTime``; per line, measure text must be a number or empty. Any
    violation fails the query (``strict``), so a load writes all or nothing;
    otherwise it leaves a NULL.
    Times are parsed leniently: unreadable times become NULL. ``carry`` names
    object columns that each line keeps.
    """
    key = F.col("object_key")
    name = file_name_of(key)
    stamp = collected_at_from_name(name, stamp_of_key(key), strict)

    def checked_stamp(header: Column) -> Column:
        if not strict:
            return stamp
        return (
            F.when(F.array_contains(header, "dataTime"), stamp)
            .otherwise(F.raise_error(F.concat(F.lit("no dataTime column in "), key)))
            .cast("timestamp_ntz")
        )

    extra = {
        "file_name": lambda _h: name,
        "collected_at": checked_stamp,
    }
    objects = objects.withColumn("region", _region(objects))
    keep = ["object_key", "region", *carry]
    lines = _split_lines(objects, keep, extra)
    bound = _bound_fields(lines, keep + list(extra))
    measure = (
        (lambda f: strict_decimal(F.col(f), f))
        if strict
        else (lambda f: F.col(f).try_cast("decimal(18,6)"))
    )
    return bound.select(
        "object_key",
        "line_no",
        "file_name",
        "region",
        "collected_at",
        F.col("stationName").alias("station_name"),
        F.col("sidoName").alias("sido_name"),
        lenient_time(F.col("dataTime")).alias("data_time"),
        *[measure(f).alias(FIELD_TO_COLUMN[f]) for f in MEASURE_FIELDS],
        *carry,
    )


def file_report(objects: DataFrame) -> DataFrame:
    """Per landing object: whether a load would take it, and the first reason it would not.

    Reasons, in order: ``not_csv`` (name does not end in '.csv'), ``bad_stamp``
    (no yyyyMMdd_HHmmss collection stamp), ``no_dataTime`` (header lacks the
    column), ``bad_measure_text`` (a measure field is neither empty nor a
    number). Also reports the data-line count. Lines are checked in the task
    that reads each object; only per-object counts are shuffled.
    """
    key = F.col("object_key")
    per_file = _with_header(objects.withColumn("region", _region(objects)), ["object_key", "region"]).select(
        "object_key",
        file_name_of(key).alias("file_name"),
        "region",
        is_csv(key).alias("_csv"),
        has_stamp(key).alias("_stamp_ok"),
        F.coalesce(F.array_contains("_header", "dataTime"), F.lit(False)).alias("_has_time"),
    )
    lines = scan_csv(objects)
    bad = F.lit(False)
    for f in MEASURE_FIELDS:
        c = F.col(f)
        bad = bad | (c.isNotNull() & (c != "") & lenient_decimal(c).isNull())
    counts = lines.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(bad, F.lit(1))).alias("bad_measure_lines"),
    )
    joined = per_file.join(counts, "object_key", "left").fillna(
        0, ["data_lines", "bad_measure_lines"]
    )
    reason = (
        F.when(~F.col("_csv"), F.lit("not_csv"))
        .when(~F.col("_stamp_ok"), F.lit("bad_stamp"))
        .when(~F.col("_has_time"), F.lit("no_dataTime"))
        .when(F.col("bad_measure_lines") > 0, F.lit("bad_measure_text"))
    )
    return joined.select(
        "object_key",
        "file_name",
        "region",
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.col("bad_measure_lines").cast("bigint").alias("bad_measure_lines"),
        reason.isNull().alias("loadable"),
        reason.alias("reason"),
    )


# ---------------------------------------------------------------- directory layout


FOLDERS = ("date", "region", "collected", "request")
CSV_OUTPUT = CSV_OPTIONS | {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def landing_lines(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The folder columns of the landing layout and the CSV columns of each reading.

    ``readings`` carries ``region`` (text), ``collected_at`` (timestamp), ``fetch_id`` and the nine
    typed reading columns; ``keep`` names further columns to carry.
    """
    return readings.select(
        F.date_format("collected_at", "yyyy-MM-dd").alias("date"),
        F.col("region"),
        F.date_format("collected_at", STAMP_FORMAT).alias("collected"),
        F.col("fetch_id").alias("request"),
        *keep,
        F.col("station_name").alias(BOM + "stationName"),
        F.col("sido_name").alias("sidoName"),
        F.date_format("data_time", LANDING_TIME_FORMAT).alias("dataTime"),
        *[F.col(FIELD_TO_COLUMN[f]).cast("string").alias(f) for f in MEASURE_FIELDS],
    )


def write_landing(readings: DataFrame, root: str) -> None:
    """Land each reply as one CSV file, ``date=<d>/region=<r>/aq_<r>_r<request>_<yyyyMMdd_HHmmss>.csv``.

    ``readings`` has the columns of :func:`landing_lines` and ``item_no``. A reply's readings keep
    their order. Files are UTF-8 with a byte-order mark and a header row; a missing value is an
    empty field. Either all files of a call appear or none; earlier files are never overwritten.
    One task holds one reply at a time, whose size the API's page size bounds.
    """
    lines = landing_lines(readings, keep=("item_no",))
    fields = [c for c in lines.columns if c not in (*FOLDERS, "item_no")]
    line = F.to_csv(F.struct(*fields), {k: v for k, v in CSV_OUTPUT.items() if k not in ("header", "encoding")})
    replies = lines.select(*FOLDERS, F.struct("item_no", line.alias("line")).alias("item")).groupBy(*FOLDERS)
    body = F.array_join(F.transform(F.array_sort(F.collect_list("item")), lambda item: item["line"]), "\n")
    region = F.coalesce("region", F.lit(""))
    # Names that a folder cannot have are written as in a URL, which readers undo.
    folder = F.when(region == "", NO_REGION).when(region.rlike(r"[^\p{L}\p{N} _-]"), F.replace(F.url_encode(region), F.lit("+"), F.lit("%20")))
    name = F.concat_ws("_", F.lit("aq"), F.left(F.regexp_replace(region, r"[^\p{L}\p{N}]+", "-"), F.lit(40)), F.concat(F.lit("r"), F.coalesce("request", F.lit(0))), "collected")
    path = F.concat(F.lit("date="), "date", F.lit("/region="), F.coalesce(folder, region), F.lit("/"), name, F.lit(CSV_SUFFIX))
    files = replies.agg(F.concat(F.lit(",".join(fields) + "\n"), body, F.lit("\n")).alias("content"))
    write_files(files.select(path.alias("path"), "content"), root)


# Names only: the folders below a root may differ in depth, since landing areas outlive their layout.
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_EVERY_CSV = {"pathGlobFilter": "*" + CSV_SUFFIX, "recursiveFileLookup": "true"}


def _file_objects(files: DataFrame) -> DataFrame:
    """Binary files as objects: key (path from ``date=``), region, last_modified, size_bytes, path and content.

    Folder names are encoded as the writer encodes them. Content is only read where a query uses it.
    """
    path = F.col("path")
    rel = F.regexp_extract(path, r"(date=.*)$", 1)
    region = region_of(path)
    decoded = F.coalesce(F.try_url_decode(F.replace(region, F.lit("+"), F.lit("%2B"))), region)
    return files.select(
        F.when(rel != "", rel).otherwise(path).alias("object_key"),
        F.when(region == NO_REGION, "").otherwise(decoded).alias("region"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
        F.col("length").alias("size_bytes"),
        path,
        F.col("content").cast("string").alias("content"),
    )


def _files(spark: SparkSession, root: str, date: str | None) -> DataFrame:
    folder = root if date is None else f"{root.rstrip('/')}/date={date}"
    reader = spark.read.format("binaryFile")
    try:
        return reader.options(**_EVERY_CSV).load(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], _FILE_SCHEMA)


def list_landing_root(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    """The CSV files under ``root`` by name, time and size; no file is opened.

    Columns: object_key (path from ``date=``), region, last_modified, size_bytes, path. With
    ``date``, only that ``date=`` folder is listed; ``{a,b}`` names several.
    """
    return _file_objects(_files(spark, root, date)).drop("content")


def read_landing_root(
    spark: SparkSession, root: str, date: str | None = None, listed: DataFrame | None = None
) -> DataFrame:
    """Landing files under ``root`` as objects: the columns of :func:`list_landing_root` and content.

    Each file is read whole as one row. Only names ending in '.csv' are read, whatever their
    folders are. With ``listed``, some rows of the listing, only these files are returned, and
    files changed before the first of them stay closed.
    """
    files = _files(spark, root, date)
    if listed is not None:
        wanted = files.join(listed.select("path"), "path", "left_semi")
        first = wanted.agg(F.unix_micros(F.min("modificationTime")).alias("t")).first()["t"]
        files = wanted.where(F.col("modificationTime") >= F.timestamp_micros(F.lit(first).cast("bigint")))
    return _file_objects(files)


def stream_landing_root(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New CSV files under a landing root as a stream of objects (as :func:`read_landing_root`).

    Spark's file source remembers the files it has handed out in the query's
    checkpoint, so each file arrives once, whatever its date folder.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA).options(**_EVERY_CSV)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _file_objects(reader.load(root))


def landed_replies(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    """Region, collection time and request number of each reply under a landing root, by name alone."""
    key = F.col("object_key")
    return list_landing_root(spark, root, date).select(
        "region",
        F.to_timestamp_ntz(stamp_of_key(key), F.lit(STAMP_FORMAT)).alias("collected_at"),
        request_of(key).alias("fetch_id"),
    ).distinct()


def landing_readings(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    """Typed readings read back from a landing root written by :func:`write_landing`."""
    objects = read_landing_root(spark, root, date)
    lines = scan_csv(objects, keep=["region"])
    key = F.col("object_key")
    return lines.select(
        F.to_date(date_of(key)).alias("collection_date"),
        "region",
        F.to_timestamp_ntz(stamp_of_key(key), F.lit(STAMP_FORMAT)).alias("collected_at"),
        F.col("stationName").alias("station_name"),
        F.col("sidoName").alias("sido_name"),
        lenient_time(F.col("dataTime")).alias("data_time"),
        *[F.col(f).try_cast("decimal(18,6)").alias(FIELD_TO_COLUMN[f]) for f in MEASURE_FIELDS],
    )


__all__ = [
    "READING_COLUMNS",
    "collection_dates",
    "csv_objects",
    "file_report",
    "has_stamp",
    "landed_replies",
    "landing_readings",
    "lineage",
    "lines_with_lineage",
    "with_lineage",
    "landing_lines",
    "list_landing_root",
    "read_landing_root",
    "scan_csv",
    "select_date",
    "stream_landing_root",
    "write_landing",
]
