"""The layered load: landing files -> raw -> staging -> mart.

Each step is its own write and they are not atomic together: if a later step
fails, earlier writes stay. Every step is safe to rerun:

* raw skips landing files already loaded (same file name, region and
  collection time);
* staging skips raw rows staged before (by raw id), and only considers raw
  rows newer than the last staged one;
* the mart is recomputed from all of staging and replaced as one snapshot;
  readings without a region enter no summary and are listed by id in the store.

``replay=True`` drops the first two guards and reproduces an unguarded
rerun: every load appends all files again and restages all of raw, so
readings whose key has a NULL part multiply (useful to measure and repair
tables written that way).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions import pack_payload
from airstrata.functions.timestamps import ntz_literal
from airstrata.operators.ids import assign_ids
from airstrata.operators.mart import MartKeyError, mart_key_violations, region_summary, upsert
from airstrata.operators.staging import (
    extract_payload,
    insert_if_absent,
    not_yet_staged,
    stored_keys_near,
)
from airstrata.plans.store import RAW_PARTITION, LayerStore, month_of
from airstrata.sources.landing import csv_objects, file_report, has_stamp, lineage, lines_with_lineage, select_date
from airstrata.spec import FIELD_TO_COLUMN, MEASURE_FIELDS, REGION

ARRIVAL_ORDER = ["collected_at", "file_name", "line_no", "object_key"]
LINEAGE = ["file_name", "region", "collected_at"]


class LoadStopped(RuntimeError):
    """Raised by a stop hook to simulate a load that stops partway."""


def _stop(stop_at: str | None, point: str) -> None:
    if stop_at == point:
        raise LoadStopped(f"load stopped {point}")


def new_landing_files(objects: DataFrame, raw: DataFrame, date: str | None, replay: bool = False):
    """The date's CSV objects (None: all, with or without a date), minus files already in raw unless replaying."""
    files = csv_objects(objects) if date is None else select_date(objects, date)
    if replay:
        return files
    keyed = lineage(files).checkpoint()
    loaded = keyed.join(loaded_files_near(raw, keyed), LINEAGE, "left_semi").select("object_key")
    return files.join(loaded, "object_key", "left_anti").select(*objects.columns)


def loadable_files(store: LayerStore, files: DataFrame, run_time: dt.datetime) -> DataFrame:
    """The CSV objects among ``files`` that are not in raw yet and that a load can take.

    Files with an unreadable stamp, no dataTime column or non-numeric measure
    text are left out whole and recorded in the store with the reason.
    """
    stamped = has_stamp(F.col("object_key"))
    fresh = new_landing_files(files.where(stamped), store.read_raw(), None).unionByName(files.where(~stamped))
    refused = file_report(fresh).where(~F.col("loadable")).select("object_key", "reason").checkpoint()
    store.report_set_aside(refused, run_time)
    return fresh.join(refused, "object_key", "left_anti").select(*files.columns)


def loaded_files_near(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Lineage of raw files collected within the candidate files' collection-time range.

    Raw is appended in collection order, so the range filter reaching the
    Parquet scan skips the row groups of other periods.
    """
    b = files.agg(F.min("collected_at").alias("lo"), F.max("collected_at").alias("hi")).first()
    if b is None or b["lo"] is None:
        return raw.select(*LINEAGE).limit(0)
    near = raw.where(F.col("collected_at").between(ntz_literal(b["lo"]), ntz_literal(b["hi"])))
    if RAW_PARTITION in raw.columns:
        lo, hi = month_of(ntz_literal(b["lo"])), month_of(ntz_literal(b["hi"]))
        near = near.where(F.col(RAW_PARTITION).between(lo, hi))
    return near.select(*LINEAGE).distinct()


def raw_rows(
    lines: DataFrame, after_id: int, run_time: dt.datetime, order: list | None = None
) -> DataFrame:
    """Raw rows for typed landing lines: new ids in arrival order, payload, load time.

    The typed line columns are carried along so one materialisation serves
    both the append and the caller.
    """
    measures = {f: F.col(FIELD_TO_COLUMN[f]) for f in MEASURE_FIELDS}
    with_ids = assign_ids(lines, after_id, order or ARRIVAL_ORDER)
    payload = pack_payload(F.col("station_name"), F.col("sido_name"), F.col("data_time"), measures)
    return with_ids.select(
        "id",
        *lines.columns,
        payload.alias("data"),
        ntz_literal(run_time).alias("created_at"),
    )


def landing_to_raw(
    store: LayerStore,
    objects: DataFrame,
    date: str | None,
    run_time: dt.datetime,
    replay: bool = False,
    stop_at: str | None = None,
    order: list | None = None,
) -> DataFrame:
    """Append one collection date's (None: all dates') landing lines to raw; returns them typed, with ids.

    The new rows are materialised once (checkpoint) before the append, so the
    ids written and the rows returned are the same rows. A selected file with a
    malformed stamp, no dataTime column or non-numeric measure text fails the
    job before anything is written. ``order`` replaces the arrival order of lines.
    """
    raw = store.read_raw()
    files = new_landing_files(objects, raw, date, replay)
    rows = raw_rows(lines_with_lineage(files), store.last_id(store.raw), run_time, order).checkpoint()
    store.append_raw(_failing_after_first_line(rows, "data") if stop_at == "inside_raw" else rows)
    return rows


def _failing_after_first_line(rows: DataFrame, column: str) -> DataFrame:
    """The rows with ``column`` raising after the first line: a stop inside the write."""
    first = rows.agg(F.min("id").alias("m")).first()["m"]
    stop = F.raise_error(F.lit("load stopped inside the write")).cast(rows.schema[column].dataType)
    return rows.withColumn(column, F.when(F.col("id") == F.lit(first), F.col(column)).otherwise(stop))


def raw_to_staging(
    store: LayerStore, run_time: dt.datetime, replay: bool = False, stop_at: str | None = None
) -> DataFrame:
    """Stage the raw rows staging would accept; returns the accepted candidates.

    Accepted rows get new staging ids in raw id order and ``created_at`` = run time.
    """
    raw = store.read_raw()
    staged = store.read_staging()
    through_key = f"{store.staging}:raw_through"
    if replay:
        typed = extract_payload(raw).checkpoint()
        candidates = typed
    else:
        # Raw ids grow in load order and every raw row up to the recorded mark
        # has been considered, so only newer raw rows are candidates. Rows
        # staged after the mark (a run stopped before recording it) are
        # recognised by raw id.
        through = store.mark_value(through_key)
        if through is None:
            through = staged.agg(F.max("raw_id").alias("m")).first()["m"]
        if through is not None:
            raw = raw.where(F.col("id") > F.lit(through))
            staged_since = staged.where(F.col("raw_id") > F.lit(through))
        else:
            staged_since = staged.where(F.col("raw_id").isNotNull())
        typed = extract_payload(raw).checkpoint()
        candidates = not_yet_staged(typed, staged_since)
    accepted = insert_if_absent(candidates, stored_keys_near(staged, typed)).checkpoint()
    rows = assign_ids(accepted, store.last_id(store.staging), ["raw_id"]).withColumn(
        "created_at", ntz_literal(run_time)
    )
    failing = stop_at == "inside_staging"
    store.append_staging(_failing_after_first_line(rows, "created_at") if failing else rows)
    if not replay:
        considered = typed.agg(F.max("raw_id").alias("m")).first()["m"]
        if considered is not None:
            store.record_mark(through_key, considered)
    return accepted


def staging_to_mart(
    store: LayerStore, run_time: dt.datetime, stop_at: str | None = None, staged_until: dt.datetime | None = None
) -> DataFrame:
    """Summarise all of staging (or what was staged up to a time) per region and upsert it into the mart.

    Staged readings with a NULL region enter no summary; the store lists their
    ids. The new mart replaces the old one as a whole.
    """
    staged = store.read_staging()
    if staged_until is not None:
        staged = staged.where(F.col("created_at") <= ntz_literal(staged_until))
    summary = region_summary(staged).checkpoint()
    if summary.where(F.col(REGION).isNull()).count():
        store.report_without_region(staged, run_time)
    new_mart = upsert(summary, store.read_mart(), run_time).checkpoint()
    if mart_key_violations(new_mart).count():
        raise MartKeyError("the refreshed mart would have a repeated sido_name")
    if stop_at == "inside_mart":
        new_mart = new_mart.withColumn(
            "record_count", F.raise_error(F.lit("load stopped inside the mart write")).cast("bigint")
        )
    store.replace_mart(new_mart, run_time)
    return store.read_mart()


def layered_load(
    store: LayerStore,
    objects: DataFrame,
    date: str | None,
    run_time: dt.datetime,
    replay: bool = False,
    stop_at: str | None = None,
) -> DataFrame:
    """landing_to_raw(date; None: all dates), then raw_to_staging, then staging_to_mart; returns the mart.

    Staging and mart steps run even when the date selects no file.
    ``stop_at`` (inside_raw, after_raw, inside_staging, after_staging,
    inside_mart) simulates a stop at that point.
    """
    store.create()
    landing_to_raw(store, objects, date, run_time, replay, stop_at)
    _stop(stop_at, "after_raw")
    raw_to_staging(store, run_time, replay, stop_at)
    _stop(stop_at, "after_staging")
    return staging_to_mart(store, run_time, stop_at)
