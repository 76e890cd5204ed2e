"""Reading the stored tables of a data folder.

A data folder holds one Parquet file or directory per table, named
``<table>.parquet``. Columns are cast to the layer schemas so that every job
sees the same types whatever wrote the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstrata import spec

SCHEMAS: dict[str, T.StructType] = {
    "feed_targets": spec.FEED_TARGET,
    "feed_responses": spec.FEED_RESPONSE,
    "landing_files": spec.LANDING_OBJECT,
    "raw_records": spec.RAW,
    "staged_readings": T.StructType([f for f in spec.STAGING.fields if f.name != "raw_id"]),
    "station_history": T.StructType([f for f in spec.STAGING.fields if f.name != "raw_id"]),
    "region_mart": spec.MART,
    "run_log": spec.RUN_LOG,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types; absent columns are NULL."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of the folder, with the layer's column types."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stored table read as a stream of its files, in file order.

    A table stored as a folder streams the folder (new files arrive as new
    rows); a single-file table streams that one file.
    """
    path = table_path(tables_dir, name)
    file_schema = spark.read.parquet(path).schema
    schema = SCHEMAS.get(name) or file_schema
    reader = spark.readStream.schema(file_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return conform(reader.parquet(path), schema)
    return conform(reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir), schema)
