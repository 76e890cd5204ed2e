"""Plan shape: filters reach the scan, top-k stays bounded, dedupe limits before the shuffle."""

from __future__ import annotations

from airstrata.jobs import analysis, layers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_regions_is_a_bounded_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(analysis.top_regions(spark, sf001))


def test_staging_dedupe_limits_each_key_on_both_sides_of_one_exchange(spark, sf001):
    plan = _plan(layers.insert_if_absent(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2
    assert plan.count("hashpartitioning(station_name") == 1
    assert "Join" not in plan
    assert plan.count("raw_records.parquet") == 1


def test_region_summary_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(analysis.region_summary(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan
