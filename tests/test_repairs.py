"""Repairs of staging last: they hold after later refreshes and find nothing to do when run again."""

from __future__ import annotations

import datetime as dt
import unicodedata
import uuid

import pytest
from pyspark.sql import functions as F

from airstrata.plans import load, repairs
from airstrata.plans.store import LayerStore
from airstrata.spec import KEY, MEASURES

R1, R2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)


@pytest.fixture()
def store(spark, tmp_path, sf0001) -> LayerStore:
    return LayerStore(spark, str(tmp_path / "tables"), f"r{uuid.uuid4().hex[:8]}_").create().seed_from(sf0001)


def _rows(df, *columns):
    return sorted(map(str, df.select(*columns).collect()))


def _mart(store):
    return _rows(store.read_mart().drop("last_updated"), "*")


def test_corrections_last_and_rewrite_only_their_months(store):
    load.raw_to_staging(store, R1)
    before = {r.id: r for r in store.read_staging().collect()}
    changed = repairs.apply_corrections(store, R1).count()
    after = {r.id: r for r in store.read_staging().collect()}
    different = [i for i in before if before[i] != after[i]]
    assert changed == len(different) > 0 and before.keys() == after.keys()
    versions = store.spark.table(store.versions).collect()
    months = {before[i].reading_month for i in different}
    assert len(versions) == 1 and set(versions[0].months) == months
    mart = _mart(store)
    assert repairs.apply_corrections(store, R2).count() == 0
    load.raw_to_staging(store, R2)
    load.staging_to_mart(store, R2)
    assert _mart(store) == mart
    again = LayerStore(store.spark, store.root, store.prefix).create()
    assert _rows(again.read_staging(), "*") == sorted(str(r) for r in after.values())


def test_withdrawn_date_leaves_all_layers_and_can_return(store):
    repairs.rebuild_staging(store, R1)
    whole = _rows(store.read_staging(), "raw_id", *KEY, *MEASURES)
    raw = store.read_raw().checkpoint()
    date = raw.agg(F.to_date(F.max("collected_at")).alias("d")).first().d
    result = repairs.withdraw_collection_date(store, date, R1).collect()
    lost = sum(r.new_raw_id is None for r in result)
    left = _rows(store.read_staging(), "raw_id", *KEY, *MEASURES)
    assert result and len(whole) - len(left) == lost
    assert store.read_withdrawn().count() + store.read_raw().count() == raw.count()
    # The same as staging rebuilt from the remaining raw rows.
    repairs.rebuild_staging(store, R1)
    assert _rows(store.read_staging(), "raw_id", *KEY, *MEASURES) == left
    # Loaded once more, the date's readings come back.
    back = raw.where(F.to_date("collected_at") == F.lit(date)).withColumn("id", F.col("id") + store.last_id(store.raw))
    store.append_raw(back)
    load.raw_to_staging(store, R2)
    assert len(_rows(store.read_staging(), "id")) >= len(left) + lost


def test_merged_spellings_stay_merged(store):
    repairs.rebuild_staging(store, R1)
    rows = store.read_staging().collect()
    got = {(r.raw_id, r.clean_name, r.kept_raw_id) for r in repairs.merge_station_spellings(store, R1).collect()}
    groups, expected = {}, set()
    for r in sorted(rows, key=lambda r: r.raw_id):
        clean = r.station_name and unicodedata.normalize("NFC", r.station_name.strip(" "))
        key = (clean, r.sido_name, r.data_time)
        kept = groups.setdefault(key if None not in key else r.raw_id, r.raw_id)
        if kept != r.raw_id or clean != r.station_name:
            expected.add((r.raw_id, clean, kept))
    assert got == expected and got
    assert store.read_staging().count() == len(rows) - sum(raw_id != kept for raw_id, _, kept in got)
    assert repairs.merge_station_spellings(store, R2).count() == 0


def test_mart_as_of_an_earlier_refresh(store):
    adopted = store.read_mart().count()
    early = dt.datetime(2025, 7, 1)
    load.staging_to_mart(store, early, staged_until=early)
    then = _rows(store.read_mart(), "*")
    load.staging_to_mart(store, R1)
    now = _rows(store.read_mart(), "*")
    again = LayerStore(store.spark, store.root, store.prefix).create()
    assert _rows(again.read_mart(early), "*") == _rows(again.read_mart(R1 - dt.timedelta(seconds=1)), "*") == then != now
    assert _rows(again.read_mart(R2), "*") == now and len(then) >= adopted
    with pytest.raises(LookupError):
        again.read_mart(early - dt.timedelta(days=1))
