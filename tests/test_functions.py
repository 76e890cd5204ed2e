"""Conversion rules for measure and time text, and path lineage."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airstrata.functions import (
    collected_at_from_name,
    lenient_decimal,
    lenient_time,
    strict_decimal,
    strict_time,
)
from airstrata.functions.paths import file_name_of, region_of, stamp_of_key

DECIMAL_CASES = [
    (" 12 ", Decimal("12")),
    ("1e-05", Decimal("0.00001")),
    ("0.0000004", Decimal("0")),
    ("0.0000005", Decimal("0.000001")),
    ("-3.5", Decimal("-3.5")),
    ("+2", Decimal("2")),
    (".5", Decimal("0.5")),
    ("45.0", Decimal("45")),
    ("-", None),
    ("", None),
    ("NaN", None),
    ("inf", None),
    ("Infinity", None),
    ("1d", None),
    ("1e13", None),
    ("abc", None),
    (None, None),
]

TIME_CASES = [
    ("2026-03-26 15:00", dt.datetime(2026, 3, 26, 15, 0)),
    ("2026-03-26 15:00:00", dt.datetime(2026, 3, 26, 15, 0)),
    (" 2026-03-26 15:00 ", dt.datetime(2026, 3, 26, 15, 0)),
    ("2026-03-26", dt.datetime(2026, 3, 26)),
    ("2026-03-26 24:00", None),
    ("2025-02-29", None),
    ("2026-03-26T15:00", None),
    ("2026", None),
    ("-", None),
    ("", None),
    (None, None),
]


def test_lenient_decimal(spark):
    df = spark.createDataFrame([(t,) for t, _ in DECIMAL_CASES], "s string")
    got = [r[0] for r in df.select(lenient_decimal(F.col("s"))).collect()]
    for (text, want), value in zip(DECIMAL_CASES, got):
        assert value == want or (value is not None and want is not None and value.compare(want) == 0), text


def test_lenient_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "s string")
    got = [r[0] for r in df.select(lenient_time(F.col("s"))).collect()]
    assert got == [w for _, w in TIME_CASES]


def test_strict_forms_accept_numbers_and_empty(spark):
    df = spark.createDataFrame([("57",), ("",), (None,), ("0.003",)], "s string")
    got = [r[0] for r in df.select(strict_decimal(F.col("s"), "pm10Value")).collect()]
    assert got == [Decimal("57"), None, None, Decimal("0.003")]


@pytest.mark.parametrize("bad", ["-", "n/a"])
def test_strict_decimal_fails_on_unreadable_text(spark, bad):
    df = spark.createDataFrame([("1",), (bad,)], "s string")
    with pytest.raises(PySparkException):
        df.select(strict_decimal(F.col("s"), "pm10Value")).collect()


@pytest.mark.parametrize("bad", ["", "2026-03-26 24:00", "yesterday"])
def test_strict_time_fails_on_unreadable_text(spark, bad):
    df = spark.createDataFrame([("2026-03-26 15:00",), (bad,)], "s string")
    with pytest.raises(PySparkException):
        df.select(strict_time(F.col("s"))).collect()


def test_lineage_from_keys(spark):
    keys = [
        "landing/aq/date=2025-03-26/region=한빛시/aq_한빛시_20250326_154931.csv",
        "root/date=2025-03-26/region=서울/collected=20250326_154931/part-00000.csv",
    ]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    k = F.col("k")
    rows = df.select(
        file_name_of(k), region_of(k), collected_at_from_name(file_name_of(k), stamp_of_key(k))
    ).collect()
    assert rows[0][0] == "aq_한빛시_20250326_154931.csv"
    assert rows[0][1] == "한빛시"
    assert rows[0][2] == dt.datetime(2025, 3, 26, 15, 49, 31)
    assert rows[1][1] == "서울"
    assert rows[1][2] == dt.datetime(2025, 3, 26, 15, 49, 31)


def test_malformed_stamp_fails(spark):
    df = spark.createDataFrame([("date=2025-12-02/region=x/aq_x_20251202T143000.csv",)], "k string")
    with pytest.raises(PySparkException):
        df.select(collected_at_from_name(file_name_of(F.col("k")))).collect()


def test_run_time_stamps_do_not_depend_on_the_session_zone(spark):
    from airstrata.functions.timestamps import ntz_literal

    when = dt.datetime(2026, 1, 1, 0, 0, 0)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Seoul", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.range(1).select(ntz_literal(when)).first()[0] == when
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
