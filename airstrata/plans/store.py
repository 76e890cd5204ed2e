"""The layer tables as Spark catalog tables.

Four tables in three namespaces, created if absent (safe to repeat):

* ``raw.readings``: every landed line with its lineage; append only,
  partitioned by collection month (``collected_month``, its first day).
* ``staging.readings``: typed readings, one per complete key; append only,
  partitioned by reading month (``reading_month``; NULL times have their own
  partition). ``raw_id`` remembers the raw row each reading came from.
* ``mart.region_summary``: one row per region. Each refresh writes a complete
  new snapshot folder and then points the table at it, so readers see the
  old mart or the new one, never a partial write.
* ``mart.run_log``: one row per run; name and status lengths are enforced.
* ``raw.files_set_aside``: landing files that no load can take, each with its reason.
* ``staging.without_region``: ids of staged readings that no region's summary counts.
* ``staging.versions``: rewritten months of staging. A correction writes the changed months
  whole into a folder of its own and then adds one row here, which makes them current; rows
  staged later are still appended to ``staging.readings``.
* ``raw.withdrawals``: collection dates taken back, each with the highest raw id it covers.
* ``mart.refreshes``: run time and snapshot folder of each mart refresh, to read the mart as of a time.
* ``mart.id_marks``: the highest id handed out per table, written before each
  append, so the next load finds its starting id in a small table instead of
  scanning the id column of all history.

The month partitions let a load read only the stored keys and loaded files of
the months it touches (partition pruning); inside them, the time-range filters
skip row groups by their min/max statistics, since appends arrive in time
order. Months keep the partition count small (a dozen a year) so listing and
per-partition write costs stay low, while a load still reads one month of
history at most, not all of it.

A store can sit on top of existing history: :meth:`LayerStore.seed_from`
takes a folder of stored raw and staging tables as a read-only base. Reads
return base plus new rows; writes only ever add new rows to the store's own
tables, so adopting years of history copies nothing.

Spark moves a job's files into place one by one, so a crash in that moment leaves
part of an append behind. ``mart.appends`` therefore records the id range of each
append before its write and again once it is complete; reads leave out the rows of
ranges that were never completed, and the next load brings them in anew.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstrata import spec
from airstrata.functions.timestamps import ntz_literal
from airstrata.session import checkpoint_root
from airstrata.sources.tables import conform, read_table

RAW_PARTITION = "collected_month"
STAGING_PARTITION = "reading_month"


def month_of(c) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(c), "month")


def in_months(months: list[dt.date | None]) -> Column:
    """Whether a staged row's month is among ``months``; None stands for readings without a time."""
    dated = [F.lit(m) for m in months if m is not None]
    found = F.coalesce(F.col(STAGING_PARTITION).isin(*dated), F.lit(False)) if dated else F.lit(False)
    return found | F.col(STAGING_PARTITION).isNull() if None in months else found


RUN_LOG_DDL = (
    "id BIGINT, pipeline_name VARCHAR({n}), status VARCHAR({s}), start_time TIMESTAMP_NTZ, "
    "end_time TIMESTAMP_NTZ, message STRING"
).format(n=spec.PIPELINE_NAME_MAX, s=spec.STATUS_MAX)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class LayerStore:
    """The raw, staging, mart and run-log tables of one deployment.

    ``root`` is the folder holding the table files; ``prefix`` is put before
    the namespace names, so several deployments can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.base_dir: str | None = None
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.raw = f"{prefix}raw.readings"
        self.staging = f"{prefix}staging.readings"
        self.mart = f"{prefix}mart.region_summary"
        self.run_log = f"{prefix}mart.run_log"
        self.id_marks = f"{prefix}mart.id_marks"
        self.appends = f"{prefix}mart.appends"
        self.set_aside = f"{prefix}raw.files_set_aside"
        self.without_region = f"{prefix}staging.without_region"
        self.base_table = f"{prefix}mart.store_base"
        self.mart_paths = f"{prefix}mart.snapshot_paths"
        self.refreshes = f"{prefix}mart.refreshes"
        self.versions = f"{prefix}staging.versions"
        self.withdrawals = f"{prefix}raw.withdrawals"
        self.summary_view = f"{prefix}mart.v_summary"
        self.top3_view = f"{prefix}mart.v_top3"

    # ------------------------------------------------------------ definition

    def create(self) -> "LayerStore":
        """Create the namespaces and tables if absent.

        A catalog that does not know the tables yet (a new process without a shared
        metastore) finds what earlier runs left in ``root``: the month partitions
        and the current mart snapshot.
        """
        sql = self.spark.sql
        for ns in ("raw", "staging", "mart"):
            sql(f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{ns}")
        unknown = [t for t in (self.raw, self.staging) if not self.spark.catalog.tableExists(t)]
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.raw} ({_ddl(spec.RAW)}, {RAW_PARTITION} DATE) "
            f"USING parquet PARTITIONED BY ({RAW_PARTITION}) LOCATION '{self.root}/raw'"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.staging} ({_ddl(spec.STAGING)}, "
            f"{STAGING_PARTITION} DATE) USING parquet PARTITIONED BY ({STAGING_PARTITION}) "
            f"LOCATION '{self.root}/staging'"
        )
        for table, folder in ((self.raw, "raw"), (self.staging, "staging")):
            if table in unknown and self._exists(f"{self.root}/{folder}"):
                sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.mart_paths} (path STRING, written TIMESTAMP) "
            f"USING parquet LOCATION '{self.root}/mart_paths'"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.id_marks} (table_name STRING, last_id BIGINT) "
            f"USING parquet LOCATION '{self.root}/id_marks'"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.appends} (table_name STRING, first_id BIGINT, last_id BIGINT, "
            f"complete BOOLEAN) USING parquet LOCATION '{self.root}/appends'"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.set_aside} (object_key STRING, reason STRING, "
            f"found_at TIMESTAMP_NTZ) USING parquet LOCATION '{self.root}/files_set_aside'"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.without_region} (id BIGINT, found_at TIMESTAMP_NTZ) "
            f"USING parquet LOCATION '{self.root}/without_region'"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.refreshes} (run_time TIMESTAMP_NTZ, path STRING, written TIMESTAMP) "
            f"USING parquet LOCATION '{self.root}/mart_refreshes'"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.versions} (version BIGINT, path STRING, through_id BIGINT, "
            f"months ARRAY<DATE>, whole BOOLEAN) USING parquet LOCATION '{self.root}/staging_versions'"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.withdrawals} (collected_on DATE, through_id BIGINT) "
            f"USING parquet LOCATION '{self.root}/withdrawals'"
        )
        if not self.spark.catalog.tableExists(self.mart):
            current = self._read(self.mart_paths).agg(F.max_by("path", F.struct("written", "path")).alias("path")).first()
            sql(
                f"CREATE TABLE {self.mart} ({_ddl(spec.MART)}) USING parquet "
                f"LOCATION '{current['path'] or self.new_folder("mart")}'"
            )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.run_log} ({RUN_LOG_DDL}) USING parquet "
            f"LOCATION '{self.root}/run_log'"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.base_table} (base_dir STRING) USING parquet "
            f"LOCATION '{self.root}/store_base'"
        )
        recorded = self._read(self.base_table).first()
        if recorded is not None:
            self.base_dir = recorded["base_dir"]
        return self

    def _exists(self, folder: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def define_views(self) -> None:
        """The summary and top-3 views over the mart; safe to repeat.

        Views are expanded on every read, so they follow each mart refresh.
        """
        cols = ", ".join(f.name for f in spec.MART.fields)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.summary_view} AS SELECT {cols} FROM {self.mart}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.top3_view} AS SELECT {cols} FROM {self.mart} "
            f"ORDER BY avg_pm10 DESC NULLS FIRST, sido_name ASC NULLS FIRST LIMIT {spec.TOP_K}"
        )

    def seed_from(self, tables_dir: str) -> "LayerStore":
        """Adopt a folder's stored tables as this store's starting state.

        Raw and staging history stay where they are and are read as a base
        (nothing is copied); their highest ids are recorded once. The mart
        and the run log, a row per region and per run, are copied.
        """
        spark = self.spark
        if self.base_dir is not None:
            if self.base_dir != tables_dir:
                raise ValueError(f"store already adopted {self.base_dir}")
            return self
        self.base_dir = tables_dir
        self._mark(self.raw, self._base_raw())
        self._mark(self.staging, self._base_staging())
        self.replace_mart(read_table(spark, tables_dir, "region_mart"))
        self.append_run_log(read_table(spark, tables_dir, "run_log"))
        # Recorded last: a store that stopped while adopting is adopted again.
        spark.createDataFrame([(tables_dir,)], "base_dir string").write.insertInto(self.base_table)
        return self

    def _base_raw(self) -> DataFrame:
        base = read_table(self.spark, self.base_dir, "raw_records")
        return base.withColumn(RAW_PARTITION, month_of("collected_at"))

    def _base_staging(self) -> DataFrame:
        base = read_table(self.spark, self.base_dir, "staged_readings")
        return conform(base, spec.STAGING).withColumn(STAGING_PARTITION, month_of("data_time"))

    # ------------------------------------------------------------ reads

    def _read(self, name: str) -> DataFrame:
        # Writes from a streaming micro-batch run in a cloned session; refresh
        # so this session lists the files they committed.
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def _read_complete(self, table: str) -> DataFrame:
        """A table without the rows of appends that stopped partway (one id range per such stop)."""
        ranges = self._read(self.appends).where(F.col("table_name") == table.removeprefix(self.prefix))
        stopped = ranges.groupBy("first_id", "last_id").agg(F.max("complete").alias("complete")).where("not complete")
        rows = self._read(table)
        for r in stopped.collect():
            rows = rows.where(~F.col("id").between(r["first_id"], r["last_id"]))
        return rows

    def _all_raw(self) -> DataFrame:
        own = self._read_complete(self.raw)
        return own if self.base_dir is None else self._base_raw().unionByName(own)

    def _withdrawn(self) -> Column:
        """Whether a raw row belongs to a withdrawn date and had been loaded by then (one term a withdrawal)."""
        out = F.lit(False)
        for r in self._read(self.withdrawals).collect():
            out = out | ((F.to_date("collected_at") == F.lit(r["collected_on"])) & (F.col("id") <= r["through_id"]))
        return out

    def read_raw(self) -> DataFrame:
        """All raw rows, base history (if any) and rows appended here, but for withdrawn ones."""
        return self._all_raw().where(~self._withdrawn())

    def read_withdrawn(self) -> DataFrame:
        """The raw rows of withdrawn collection dates."""
        return self._all_raw().where(self._withdrawn())

    def read_staging(self) -> DataFrame:
        """All staged rows: the latest version of each month, and the rows appended since.

        Months that no version rewrote come from the base history (if any) and the appended rows.
        """
        own = self._read_complete(self.staging)
        rows = own if self.base_dir is None else self._base_staging().unionByName(own)
        current, newer = [], F.lit(False)
        for v in self._read(self.versions).orderBy(F.desc("version")).collect():
            covered = ~newer if v["whole"] else in_months(v["months"]) & ~newer
            rows = rows.where(~covered | (F.col("id") > v["through_id"]))
            schema = T.StructType([*spec.STAGING.fields, T.StructField(STAGING_PARTITION, T.DateType())])
            current.append(self.spark.read.schema(schema).parquet(v["path"]).where(covered))
            newer = newer | covered
            if v["whole"]:
                break
        for version in current:
            rows = rows.unionByName(version)
        return rows

    def read_set_aside(self) -> DataFrame:
        return self._read(self.set_aside)

    def read_without_region(self) -> DataFrame:
        return self._read(self.without_region)

    def read_mart(self, as_of: dt.datetime | None = None) -> DataFrame:
        """The mart as it stands, or as the last refresh with a run time up to ``as_of`` left it."""
        if as_of is None:
            return self._read(self.mart)
        earlier = self._read(self.refreshes).where(F.col("run_time") <= ntz_literal(as_of))
        path = earlier.agg(F.max_by("path", F.struct("run_time", "written")).alias("path")).first()["path"]
        if path is None:
            raise LookupError(f"no refresh of the mart is recorded up to {as_of}")
        return self.spark.read.schema(spec.MART).parquet(path)

    def read_run_log(self) -> DataFrame:
        return self._read_complete(self.run_log)

    # ------------------------------------------------------------ writes

    def mark_value(self, key: str) -> int | None:
        """The highest value recorded under ``key``, or None."""
        marks = self._read(self.id_marks).where(F.col("table_name") == key)
        m = marks.agg(F.max("last_id").alias("m")).first()["m"]
        return int(m) if m is not None else None

    def record_mark(self, key: str, value: int) -> None:
        self.spark.createDataFrame(
            [(key, int(value))], "table_name string, last_id bigint"
        ).write.insertInto(self.id_marks)

    def last_id(self, table: str) -> int:
        """Highest id handed out for a table (0 when none)."""
        return self.mark_value(table) or 0

    def _mark(self, table: str, df: DataFrame) -> None:
        """Record the batch's highest id before the batch is appended (gaps allowed)."""
        m = df.agg(F.max("id").alias("m")).first()["m"]
        if m is not None and m > self.last_id(table):
            self.record_mark(table, m)

    def _append(
        self, table: str, df: DataFrame, schema: T.StructType, partition: tuple | None = None
    ) -> None:
        # Ids depend on how rows are dealt to tasks, so the rows whose highest id is
        # marked must be the rows that are written: they are computed only once.
        checkpoint_root(self.spark)
        out = conform(df, schema).checkpoint()
        if partition is not None:
            name, source = partition
            # Group rows by partition before writing (few, full files per date);
            # adaptive execution splits a large date into advisory-size pieces.
            out = out.withColumn(name, month_of(F.col(source))).hint("rebalance", name)
        ids = out.agg(F.min("id").alias("first"), F.max("id").alias("last")).first()
        if ids["last"] is None:
            return
        if ids["last"] > self.last_id(table):
            self.record_mark(table, ids["last"])
        self._record_append(table, ids["first"], ids["last"], complete=False)
        out.write.insertInto(table)
        self._record_append(table, ids["first"], ids["last"], complete=True)

    def _record_append(self, table: str, first: int, last: int, complete: bool) -> None:
        row = (table.removeprefix(self.prefix), first, last, complete)
        columns = "table_name string, first_id bigint, last_id bigint, complete boolean"
        self.spark.createDataFrame([row], columns).coalesce(1).write.insertInto(self.appends)

    def append_raw(self, df: DataFrame) -> None:
        """Append raw rows (their ids must be above :meth:`last_id`)."""
        self._append(self.raw, df, spec.RAW, (RAW_PARTITION, "collected_at"))

    def append_staging(self, df: DataFrame) -> None:
        """Append staged rows (their ids must be above :meth:`last_id`)."""
        self._append(self.staging, df, spec.STAGING, (STAGING_PARTITION, "data_time"))

    def rewrite_months(self, rows: DataFrame, months: list[dt.date | None] | None) -> None:
        """Make ``rows`` the whole content of these months of staging (None: of all of staging).

        ``months`` are first days, None for readings without a time. Rows keep their ids, which must have
        been handed out before. The new version is current once its one row is written.
        """
        through = self.last_id(self.staging)
        path = self.new_folder("staging_rewritten")
        out = conform(rows, spec.STAGING).withColumn(STAGING_PARTITION, month_of("data_time"))
        out.hint("rebalance", STAGING_PARTITION).write.partitionBy(STAGING_PARTITION).parquet(path)
        last = self._read(self.versions).agg(F.max("version").alias("v")).first()["v"] or 0
        row = (last + 1, path, through, months or [], months is None)
        columns = "version bigint, path string, through_id bigint, months array<date>, whole boolean"
        self.spark.createDataFrame([row], columns).coalesce(1).write.insertInto(self.versions)

    def withdraw_date(self, date: dt.date) -> None:
        """Leave the raw rows collected on ``date`` out of :meth:`read_raw`, but not those loaded later."""
        row = self.spark.createDataFrame([(date, self.last_id(self.raw))], "collected_on date, through_id bigint")
        row.coalesce(1).write.insertInto(self.withdrawals)

    def _report(self, table: str, found: DataFrame, run_time: dt.datetime) -> None:
        """Add findings to a report table; those whose first column it holds stay as they are."""
        new = found.join(self._read(table), found.columns[0], "left_anti")
        new.select(*found.columns, ntz_literal(run_time)).write.insertInto(table)

    def report_set_aside(self, files: DataFrame, run_time: dt.datetime) -> None:
        """Record files (object_key, reason) that no load can take."""
        self._report(self.set_aside, files.select("object_key", "reason"), run_time)

    def report_without_region(self, staged: DataFrame, run_time: dt.datetime) -> None:
        """Record the ids of staged readings whose region is NULL."""
        self._report(self.without_region, staged.where(F.col(spec.REGION).isNull()).select("id"), run_time)

    def append_run_log(self, df: DataFrame) -> None:
        self._append(self.run_log, df, spec.RUN_LOG)

    def new_folder(self, parent: str) -> str:
        """A name not used yet for a snapshot folder under the store's ``parent`` folder."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return os.path.join(self.root, parent, f"snapshot-{stamp}-{uuid.uuid4().hex[:8]}")

    def replace_mart(self, df: DataFrame, run_time: dt.datetime | None = None) -> str:
        """Write a complete new mart snapshot, record it and point the table at it.

        With the refresh's ``run_time``, :meth:`read_mart` can go back to this snapshot later.
        """
        path = self.new_folder("mart")
        conform(df, spec.MART).coalesce(1).write.parquet(path)
        one = self.spark.range(1)
        if run_time is not None:
            one.select(ntz_literal(run_time), F.lit(path), F.current_timestamp()).write.insertInto(self.refreshes)
        one.select(F.lit(path), F.current_timestamp()).write.insertInto(self.mart_paths)
        self.spark.sql(f"ALTER TABLE {self.mart} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.mart)
        return path

    # ------------------------------------------------------------ counts

    def counts(self) -> dict[str, int]:
        return {
            "raw": self.read_raw().count(),
            "staging": self.read_staging().count(),
            "mart": self.read_mart().count(),
        }


def fresh_store(spark: SparkSession, root: str, prefix: str) -> LayerStore:
    """A created, empty store."""
    return LayerStore(spark, root, prefix).create()
