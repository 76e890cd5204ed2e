"""Live runs on canned replies, odd replies and names, and appends cut off halfway."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from fixtures import FIELDS, T, body, item

from airstrata.__main__ import live
from airstrata.plans.load import landing_to_raw, layered_load

NOW = dt.datetime(2026, 3, 27)


def _contents(df, *dropped):
    return sorted(map(str, df.drop("id", "raw_id", "created_at", "last_updated", *dropped).collect()))


def test_live_run_from_the_command_line(spark, tmp_path, capsys):
    # Made-up targets; the request function stands in for the API.
    targets = str(tmp_path / "targets.parquet")
    spark.createDataFrame([("서울", 10, 1, True), ("부산", 10, 1, True)], "sido_name string, rows_per_page int, max_pages int, active boolean").write.parquet(targets)

    def request(endpoint, params, timeout):
        if params["sidoName"] == "부산":
            return None, None, "timed out"
        return 200, json.dumps({"response": {"body": {"items": [dict.fromkeys(FIELDS, "7") | {"sidoName": "서울", "dataTime": "2026-03-26 15:00"}]}}}), None

    live([str(tmp_path / "work"), "--endpoint", "https://api.invalid/readings", "--targets", targets], request)
    shown = capsys.readouterr().out
    assert "서울" in shown and "부산" not in shown and "readings=1 rejects=1 files=1" in shown
