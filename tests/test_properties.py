"""Laws of the layers, checked on generated and stored data."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airstrata.functions import pack_payload
from airstrata.jobs import analysis
from airstrata.operators import mart, staging
from airstrata.plans import load
from airstrata.plans.store import LayerStore
from airstrata.sources.tables import read_table
from airstrata.spec import FIELD_TO_COLUMN, MEASURE_FIELDS

names = st.one_of(st.none(), st.text(min_size=0, max_size=8))
measures = st.one_of(
    st.none(),
    st.decimals(min_value=Decimal("-1e9"), max_value=Decimal("1e9"), places=6, allow_nan=False),
)
times = st.one_of(
    st.none(), st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31))
)
reading = st.tuples(names, names, times, measures, measures, measures, measures, measures, measures)

SCHEMA = (
    "station_name string, sido_name string, data_time timestamp_ntz, pm10_value decimal(18,6), "
    "pm25_value decimal(18,6), o3_value decimal(18,6), no2_value decimal(18,6), "
    "co_value decimal(18,6), so2_value decimal(18,6)"
)


@settings(max_examples=5, deadline=None)
@given(st.lists(reading, min_size=1, max_size=60))
def test_extract_undoes_pack(spark, rows):
    rows = [r[:2] + ((r[2].replace(microsecond=0) if r[2] else None),) + r[3:] for r in rows]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("id", F.monotonically_increasing_id())
    m = {f: F.col(FIELD_TO_COLUMN[f]) for f in MEASURE_FIELDS}
    packed = df.select(
        "id",
        pack_payload(F.col("station_name"), F.col("sido_name"), F.col("data_time"), m).alias("data"),
    )
    back = staging.extract_payload(packed).withColumnRenamed("raw_id", "id")
    assert back.exceptAll(df.select(*back.columns)).count() == 0
    assert df.select(*back.columns).exceptAll(back).count() == 0


def test_record_counts_sum_to_staging_rows(spark, sf001):
    staged = read_table(spark, sf001, "staged_readings")
    total = mart.region_summary(staged).agg(F.sum("record_count")).first()[0]
    assert total == staged.count()
    per_station = analysis.station_summary(spark, sf001).agg(F.sum("record_count")).first()[0]
    assert per_station == total


def test_staging_does_not_depend_on_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "raw_records")
    staged = read_table(spark, sf001, "staged_readings")
    a = staging.insert_if_absent(staging.extract_payload(raw.repartition(1)), staged)
    b = staging.insert_if_absent(staging.extract_payload(raw.repartition(7, "data")), staged)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_two_ordered_batches_equal_one(spark, tmp_path, sf001):
    raw = read_table(spark, sf001, "raw_records")
    cut = raw.approxQuantile("id", [0.5], 0.0)[0]
    store = LayerStore(spark, str(tmp_path / "t"), f"p{uuid.uuid4().hex[:8]}_").create()
    when = dt.datetime(2026, 1, 1)
    store.append_raw(raw.where(F.col("id") <= cut))
    load.raw_to_staging(store, when)
    store.append_raw(raw.where(F.col("id") > cut))
    load.raw_to_staging(store, when)
    twice = store.read_staging().select(*staging.CANDIDATE_COLUMNS)
    once = staging.insert_if_absent(staging.extract_payload(raw), raw.limit(0).select(
        F.lit(None).cast("string").alias("station_name"),
        F.lit(None).cast("string").alias("sido_name"),
        F.lit(None).cast("timestamp_ntz").alias("data_time"),
    ))
    assert twice.count() == once.count()
    assert twice.exceptAll(once).count() == 0
