"""Small made-up inputs for the tests: readings-API replies and landing CSV objects.

All station names, values and replies here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

FIELDS = ("stationName", "sidoName", "dataTime", "pm10Value", "pm25Value", "o3Value",
          "no2Value", "coValue", "so2Value")

T = "2026-03-26 15:00"
REQUESTED_AT = dt.datetime(2026, 3, 26, 15, 30, 5)

# The nine edge readings in arrival order: station, region, time, pm10, pm25, o3.
# NO2, CO and SO2 take the O3 value.
EDGE_READINGS = [
    ("중구", "서울", T, "80", "30", "0.030"),
    ("종로구", "서울", T, "81", "-", "0.050"),
    ("중구", "서울", T, "999", "99", "0.999"),
    ("중구", "부산", T, "20", "10", "0.020"),
    ("광복동", "부산", "2026-03-25 24:00", "40", "20", "0.040"),
    ("구월", "인천", T, "-", "15", ""),
    ("구월", "인천", T, "55", "15", "0.010"),
    ("수창동", "대구", T, "120", "60", "0.060"),
    ("문창동", "대전", T, "10", "5", "0.010"),
]


def item(station, sido, time, pm10, pm25, o3) -> dict:
    return {
        "stationName": station,
        "sidoName": sido,
        "dataTime": time,
        "pm10Value": pm10,
        "pm25Value": pm25,
        "o3Value": o3,
        "no2Value": o3,
        "coValue": o3,
        "so2Value": o3,
        "khaiValue": "50",
    }


def body(items: list[dict], code: str = "00") -> str:
    return json.dumps(
        {
            "response": {
                "header": {"resultCode": code, "resultMsg": "NORMAL_CODE"},
                "body": {"totalCount": len(items), "items": items, "pageNo": 1, "numOfRows": 100},
            }
        },
        ensure_ascii=False,
    )


def edge_replies() -> list[tuple]:
    """One good reply per region, items in arrival order."""
    by_region: dict[str, list[dict]] = {}
    for r in EDGE_READINGS:
        by_region.setdefault(r[1], []).append(item(*r))
    return [
        (i + 1, region, REQUESTED_AT, 1, 200, body(items))
        for i, (region, items) in enumerate(by_region.items())
    ]


REPLY_SCHEMA = (
    "fetch_id bigint, sido_name string, requested_at timestamp_ntz, page_no int, "
    "http_status int, body string"
)
