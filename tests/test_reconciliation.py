"""Test that revenue totals reconcile across reports."""

import pytest

from tallyhouse.insights import queries


@pytest.fixture(params=["small_data", "awkward_data"])
def report(request, spark):
    return lambda query: query(spark, request.getfixturevalue(request.param)).collect()


def test_revenue_bridge_reconciles_opening_to_closing_revenue(report):
    revenue_by_month = {
        row.month: row.revenue_usd for row in report(queries.revenue_trend)
    }
    for month, *components, closing_revenue in report(queries.revenue_bridge):
        assert sum(components) == closing_revenue == revenue_by_month.get(month, 0)


def test_lost_revenue_matches_across_reports(report):
    lost_revenue = sum(row.lost_usd for row in report(queries.retry_revenue_split))
    assert lost_revenue > 0
    assert (
        sum(row.recoverable_usd for row in report(queries.recoverable_revenue))
        == lost_revenue
    )
    assert sum(row.lost_usd for row in report(queries.fix_priorities)) == lost_revenue


def test_growth_components_sum_to_revenue_change(report):
    attributed_rows = [
        row
        for row in report(queries.growth_attribution)
        if row.from_customers_usd is not None
    ]
    assert attributed_rows
    for _, _, revenue_change, *components in attributed_rows:
        assert sum(components) == pytest.approx(float(revenue_change), abs=0.005)
