"""Plan checks: filters reach the scan, no Python in the hot path, no pair explosions."""

from __future__ import annotations

import pytest

from forkcast.plans import markets, profiling, reports, serving

JOBS = [
    markets.run_top_gap_markets,
    markets.run_market_competition,
    profiling.run_foreign_key_check,
    profiling.run_duplicate_rows,
    reports.run_correlation_matrix,
    reports.run_top_areas_by_orders,
    reports.run_rating_density,
    serving.run_area_scorecard,
    serving.run_market_scorecard,
    serving.run_location_request_features,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udfs_or_cartesian_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert node not in plan


def test_delivered_filter_and_columns_reach_the_scan(spark, sf001):
    text = markets.run_restaurant_order_counts(spark, sf001)._jdf.queryExecution().toString()
    assert "EqualTo(order_status,Delivered)" in text
    assert "ReadSchema: struct<restaurant_id:bigint,order_status:string>" in text


def test_top_k_reports_do_not_sort_everything(spark, sf001):
    plan = _plan(reports.run_top_cuisines(spark, sf001))
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan
