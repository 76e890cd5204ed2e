"""Landing CSV parsing, lineage and the per-file report, checked against plain Python parsing."""

from __future__ import annotations

import csv
import io
import re
from decimal import Decimal, InvalidOperation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from airstrata.sources import landing
from airstrata.sources.tables import read_table

FIELDS = ("stationName", "sidoName", "dataTime", "pm10Value", "pm25Value", "o3Value",
          "no2Value", "coValue", "so2Value")
MEASURES = FIELDS[3:]


def _python_lines(key, content):
    text = content[1:] if content.startswith("\ufeff") else content
    rows = list(csv.reader(io.StringIO(text, newline="")))
    header, data = rows[0], rows[1:]
    out = []
    for no, row in enumerate(data, start=1):
        if not row:
            continue
        rec = {}
        for f in FIELDS:
            i = header.index(f) if f in header else -1
            v = row[i] if 0 <= i < len(row) else None
            rec[f] = v if v != "" else None
        out.append((key, no, tuple(rec[f] for f in FIELDS)))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scan_matches_python_csv(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    objects = read_table(spark, tables_dir, "landing_files")
    expected = []
    for r in objects.collect():
        if r.object_key.endswith(".csv"):
            expected += _python_lines(r.object_key, r.content)
    got = [
        (r.object_key, r.line_no, tuple(r[f] for f in FIELDS))
        for r in landing.scan_csv(landing.csv_objects(objects)).collect()
    ]
    assert sorted(got, key=str) == sorted(expected, key=str)


def _is_number(text):
    t = text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return False
    try:
        return abs(Decimal(t)) < Decimal("1e12")
    except InvalidOperation:
        return False


def test_header_binding_by_name(spark):
    # Made-up files: swapped columns, a missing so2Value column, CRLF, quoted comma, header only.
    content = {
        "date=2026-01-01/region=서울/aq_서울_20260101_000000.csv":
            "\ufeffstationName,sidoName,dataTime,pm25Value,pm10Value,o3Value,no2Value,coValue\r\n"
            '"가, 임시",서울,2026-01-01,5.0,13.0,,0.03,0.6\r\n',
        "date=2026-01-01/region=서울/aq_서울_20260101_010000.csv":
            "\ufeffstationName,sidoName,dataTime,pm10Value,pm25Value,o3Value,no2Value,coValue,so2Value\n",
    }
    objects = spark.createDataFrame(list(content.items()), "object_key string, content string")
    rows = landing.scan_csv(objects).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.stationName == "가, 임시" and r.pm10Value == "13.0" and r.pm25Value == "5.0"
    assert r.o3Value is None and r.so2Value is None
    typed = landing.lines_with_lineage(objects).collect()[0]
    assert typed.pm10_value == Decimal("13") and typed.data_time.hour == 0


def test_strict_load_rules_fail_before_rows(spark):
    bad_text = spark.createDataFrame(
        [("date=2026-01-01/region=서울/aq_서울_20260101_000000.csv",
          "stationName,sidoName,dataTime,pm10Value\n가,서울,2026-01-01 01:00,abc\n")],
        "object_key string, content string",
    )
    with pytest.raises(PySparkException):
        landing.lines_with_lineage(bad_text).collect()
    no_time = spark.createDataFrame(
        [("date=2026-01-01/region=서울/aq_서울_20260101_000000.csv", "stationName,sidoName\n")],
        "object_key string, content string",
    )
    with pytest.raises(PySparkException):
        landing.lines_with_lineage(no_time).collect()



def test_scan_matches_python_csv_on_generated_files(spark):
    # Made-up CSV files: text with commas, quotes, backslashes and blanks; headers in any order.
    field_text = st.text(alphabet=st.sampled_from(list('ab 가나,"\\.-0')), max_size=6)

    @settings(max_examples=8, deadline=None)
    @given(
        st.permutations(list(FIELDS)),
        st.lists(st.lists(field_text, min_size=9, max_size=9), min_size=1, max_size=6),
        st.booleans(),
    )
    def check(header, rows, crlf):
        buf = io.StringIO()
        csv.writer(buf, lineterminator="\r\n" if crlf else "\n").writerows([header, *rows])
        key = "date=2026-01-01/region=r/aq_r_20260101_000000.csv"
        content = "\ufeff" + buf.getvalue()
        objects = spark.createDataFrame([(key, content)], "object_key string, content string")
        got = [tuple(r[f] for f in FIELDS) for r in landing.scan_csv(objects).orderBy("line_no").collect()]
        expected = [v for _, _, v in _python_lines(key, content)]
        assert got == expected

    check()
