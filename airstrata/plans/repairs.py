"""Repairs of staging: later values, withdrawn collection dates and merged station names.

Each repair rewrites only the months in which a reading changes, as a new version of them, and
refreshes the mart. Loads, refreshes and further repairs read the repaired rows, so running a
repair again finds nothing left to do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.timestamps import ntz_literal
from airstrata.operators.corrections import corrected, first_values
from airstrata.operators.ids import assign_ids
from airstrata.operators.staging import complete_key, extract_payload, insert_if_absent
from airstrata.operators.stations import merged_spellings
from airstrata.plans.load import staging_to_mart
from airstrata.plans.store import STAGING_PARTITION, LayerStore, in_months, month_of
from airstrata.spec import KEY, MEASURES, READING_COLUMNS


def _rewrite(store: LayerStore, gone: DataFrame, new: DataFrame, run_time: dt.datetime) -> None:
    """Write the months of the rows ``gone`` anew, without these and with the rows ``new``."""
    months = [r[0] for r in gone.select(month_of("data_time")).distinct().collect()]
    if months:
        kept = store.read_staging().where(in_months(months)).join(gone.select("id"), "id", "left_anti")
        store.rewrite_months(kept.select(*new.columns).unionByName(new), months)
    staging_to_mart(store, run_time)


def rebuild_staging(store: LayerStore, run_time: dt.datetime) -> DataFrame:
    """Make staging what the whole raw history gives from an empty table; returns the accepted rows."""
    typed = extract_payload(store.read_raw())
    accepted = insert_if_absent(typed, typed.limit(0).select(*KEY)).checkpoint()
    rows = assign_ids(accepted, store.last_id(store.staging), ["raw_id"]).withColumn("created_at", ntz_literal(run_time)).checkpoint()
    last = rows.agg(F.max("id").alias("m")).first()["m"]
    if last is not None:
        store.record_mark(store.staging, last)
    store.rewrite_months(rows, None)
    considered = store.last_id(store.raw)
    store.record_mark(f"{store.staging}:raw_through", considered)
    return accepted


def apply_corrections(store: LayerStore, run_time: dt.datetime) -> DataFrame:
    """Bring staged readings up to the values collected last; returns the readings that changed."""
    staged = store.read_staging()
    changed = corrected(staged, store.read_raw()).where("corrected").drop("corrected", STAGING_PARTITION).checkpoint()
    _rewrite(store, changed, changed, run_time)
    return changed.select(*READING_COLUMNS)


def withdraw_collection_date(store: LayerStore, date: dt.date, run_time: dt.datetime) -> DataFrame:
    """Take a collection date back out of all layers, as if it had never been loaded.

    The date's raw rows are kept apart in the store, and a later load takes its files again. A reading
    staged from one of them is staged from the earliest remaining raw row of its key, if there is one.
    Returns a row for each such reading: raw_id, its key, new_raw_id and the values now staged.
    """
    store.withdraw_date(date)
    staged, raw = store.read_staging(), store.read_raw()
    lost = staged.join(store.read_withdrawn().select(F.col("id").alias("raw_id")), "raw_id", "left_semi").checkpoint()
    keyed = lost.where(complete_key())
    nearest = first_values(raw, keyed)
    found = keyed.select("id", "raw_id", *KEY).join(nearest, list(KEY), "left")
    nothing = lost.where(~complete_key()).select("id", "raw_id", *KEY)
    result = found.unionByName(nothing, allowMissingColumns=True).checkpoint()
    new = result.where("new_raw_id IS NOT NULL").drop("raw_id").withColumnRenamed("new_raw_id", "raw_id")
    _rewrite(store, lost, new.withColumn("created_at", ntz_literal(run_time)), run_time)
    return result.select("raw_id", *KEY, "new_raw_id", *MEASURES)


def merge_station_spellings(store: LayerStore, run_time: dt.datetime) -> DataFrame:
    """Give each station one spelling; of readings that this makes equal, the one staged first stays.

    Returns a row for each staged reading that was renamed or removed.
    """
    staged = store.read_staging()
    changes = merged_spellings(staged).checkpoint()
    renamed = changes.where("id = kept_id").select("id", "clean_name")
    new = staged.drop(STAGING_PARTITION).join(renamed, "id").withColumn("station_name", F.col("clean_name")).drop("clean_name")
    _rewrite(store, changes, new.checkpoint(), run_time)
    return changes.select("raw_id", "station_name", "clean_name", "sido_name", "data_time", "kept_raw_id")
