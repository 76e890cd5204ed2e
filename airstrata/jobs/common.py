"""Defaults and helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.plans.store import LayerStore
from airstrata.session import checkpoint_root, new_work_dir
from airstrata.sources.landing import collection_dates
from airstrata.sources.tables import read_table

# Run time stamped by the loads when none is given: the start of the year after
# the readings, so every stamp it sets is later than any stored one.
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)
# Number of loads the replay job performs.
DEFAULT_REPLAYS = 3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_readings")


def latest_collection_date(objects: DataFrame) -> str | None:
    """The most recent collection date among the CSV landing objects (one scalar)."""
    row = collection_dates(objects).agg(F.max("date").alias("d")).first()
    return row["d"] if row is not None else None


def default_date(spark: SparkSession, tables_dir: str) -> str:
    """The load date used when none is given: the latest collection date."""
    d = latest_collection_date(table(spark, tables_dir, "landing_files"))
    return d or "1970-01-01"


def work_store(spark: SparkSession, tables_dir: str, label: str, seed: bool = True) -> LayerStore:
    """A fresh store for one job run, starting from the folder's layer tables."""
    checkpoint_root(spark)
    root = new_work_dir(spark, label)
    prefix = f"{label}_{uuid.uuid4().hex[:8]}_"
    store = LayerStore(spark, root, prefix).create()
    return store.seed_from(tables_dir) if seed else store
