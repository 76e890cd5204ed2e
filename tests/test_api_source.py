"""The readings-API data source: one request per active region and page; errors become rows."""

from __future__ import annotations

from airstrata.sources import api


def _targets(spark):
    # Made-up collection targets for the test.
    return spark.createDataFrame(
        [
            (1, "가람시", "Garam", 100, 2, True),
            (2, "누리도", "Nuri", 50, 1, True),
            (3, "옛골시", "Yetgol", 100, 3, False),
        ],
        "region_id bigint, sido_name string, name_en string, rows_per_page int, "
        "max_pages int, active boolean",
    )


def test_one_request_per_active_region_and_page(spark):
    rows = api.read_feed(spark, _targets(spark)).collect()
    assert sorted((r.sido_name, r.page_no) for r in rows) == [
        ("가람시", 1), ("가람시", 2), ("누리도", 1)
    ]
    assert all(r.error == "no endpoint configured" and r.http_status is None for r in rows)
    assert len({r.fetch_id for r in rows}) == 3


def test_unreachable_endpoint_is_reported_not_raised(spark):
    rows = api.read_feed(spark, _targets(spark), endpoint="file:///nonexistent/readings").collect()
    assert len(rows) == 3
    assert all(r.body is None and r.error for r in rows)


def test_fetch_returns_errors():
    status, body, error = api.fetch("file:///nonexistent/readings", {"pageNo": 1}, 1.0)
    assert status is None and body is None and error
