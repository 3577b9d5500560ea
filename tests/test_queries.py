"""Test query row counts and physical plans on realistic data, and the handling of empty input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tallyhouse.reports import discover_queries
from tests.comparison import get_physical_plan

QUERIES = discover_queries()

# Queries whose SQL definition has a different name.
SQL_DEFINITION_NAMES = {
    "build_warehouse": "warehouse_control_totals",
    "bootstrap_event_logs": "log_inventory",
    "stream_revenue_monthly": "revenue_monthly",
    "stream_engagement": "engagement",
}
# These queries cannot be fully expressed in SQL. Dedicated tests validate their values.
QUERIES_WITHOUT_SQL = {
    "cap_users",
    "subscription_events",
    "invoice_events",
    "payment_attempt_events",
    "payment_terminal_events",
    "failure_factor_odds",
    "predict_payment_failure",
    "predict_retry_recovery",
    "predict_cancel_intent",
    "customer_behavior_clusters",
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for each selected case's rows and physical plan. The data is small, so queries run concurrently."""

    def run_query(name: str, data_dir: str) -> tuple[pa.Table, str]:
        result = QUERIES[name](spark, data_dir)
        return result.toArrow(), get_physical_plan(result)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys(
        (params["name"], params["data"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_returns_rows_without_cross_joins_or_python_udfs(results, name, data):
    rows, plan = results[name, data].result()
    assert rows.num_rows > 0
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"):
        assert operator not in plan


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_empty_input_returns_no_rows(results, name, data):
    rows, _ = results[name, data].result()
    assert rows.num_rows == 0
