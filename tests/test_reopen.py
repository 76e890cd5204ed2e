"""A store opened by another process, ids of large batches, and wide CSV files."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys

from pyspark.sql import functions as F

from airstrata.operators.ids import assign_ids
from airstrata.plans.store import LayerStore
from airstrata.sources.landing import scan_csv
from airstrata.spec import FEED_FIELDS

RUN = """
import datetime as dt, sys
from airstrata.plans.load import layered_load
from airstrata.plans.store import LayerStore
from airstrata.session import local_session
spark = local_session(2, 2)
header = "stationName,sidoName,dataTime,pm10Value,pm25Value,o3Value,no2Value,coValue,so2Value"
lines = [f"s{i},{r},2025-03-26 1{i}:00:00,{i}.0,,,,," for i in range(3) for r in sys.argv[2].split("+")]
key = f"landing/aq/date=2025-03-26/region=r/aq_r_20250326_15493{sys.argv[3]}.csv"
rows = [(key, dt.datetime(2025, 3, 26), 1, "\\n".join([header, *lines]))]
objects = spark.createDataFrame(rows, "object_key string, last_modified timestamp_ntz, size_bytes long, content string")
store = LayerStore(spark, sys.argv[1]).create()
if sys.argv[4] == "load":
    layered_load(store, objects, "2025-03-26", dt.datetime(2026, 1, 1))
print("COUNTS", sorted(store.counts().items()), sorted(r.sido_name for r in store.read_mart().collect()))
"""


def test_second_process_sees_the_tables_and_adds_nothing(tmp_path):
    def run(*args: str) -> str:
        out = subprocess.run([sys.executable, "-c", RUN, str(tmp_path / "store"), *args], capture_output=True, text=True, cwd=tmp_path)
        return next((x for x in out.stdout.splitlines() if x.startswith("COUNTS")), out.stderr[-2000:])

    first = run("a+b", "1", "load")
    assert first == "COUNTS [('mart', 2), ('raw', 6), ('staging', 6)] ['a', 'b']"
    assert run("a+b", "1", "load") == first
    assert run("a+b", "1", "look") == first


def test_ids_of_the_next_batch_are_above_all_stored_ids(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "ids"), "ids_").create()
    for turn in range(2):
        rows = spark.range(300_000).select(
            F.col("id").alias("raw_id"), F.concat(F.lit(f"s{turn}-"), "id").alias("station_name"), F.lit("r").alias("sido_name"),
            F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("data_time"), F.lit(dt.datetime(2025, 1, turn + 1)).cast("timestamp_ntz").alias("created_at"),
        )
        store.append_staging(assign_ids(rows, store.last_id(store.staging), ["raw_id"]))
    bounds = store.read_staging().groupBy("created_at").agg(F.min("id"), F.max("id")).orderBy("created_at").collect()
    assert bounds[0][2] < bounds[1][1] and store.last_id(store.staging) == bounds[1][2]


def test_columns_bind_by_name_in_a_wide_file(spark):
    names = [f"extra{i}" for i in range(31)] + list(reversed(FEED_FIELDS))
    fields = [f'"a, ""{i}"""' for i in range(31)] + ["", *(str(i) for i in range(7)), '"x,y"']
    rows = spark.createDataFrame([("k.csv", "﻿" + ",".join(names) + "\r\n" + ",".join(fields) + "\r\n")], "object_key string, content string")
    (got,) = scan_csv(rows).collect()
    assert [got[f] for f in reversed(FEED_FIELDS)] == [None, *(str(i) for i in range(7)), "x,y"]
