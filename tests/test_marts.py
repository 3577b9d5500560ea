"""Tests for mart results and warehouse storage, using a small ledger with hand-calculated expected values."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.ingest.history import create_scratch_store
from tallyhouse.insights.queries import highest_risk_customers
from tallyhouse.marts.staging import STAGE_BILLING
from tallyhouse.marts.warehouse import MARTS, Warehouse, compute_mart
from tallyhouse.quality.report import check_warehouse
from tallyhouse.schemas import BILLING_LOG
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.tables import read_table
from tests.builders import create_data_folder, make_event
from tests.comparison import (
    format_rows,
    assert_same_rows,
    get_physical_plan,
    scans_in_writes,
)


def make_invoice_event(event_time, customer_id, invoice_id, plan_id, amount):
    return make_event(
        "invoice_created",
        f"2024-{event_time}",
        customer_id,
        invoice_id=invoice_id,
        plan_id=plan_id,
        amount_usd=amount,
    )


def make_payment_event(
    status, event_time, customer_id, invoice_id, attempt, **overrides
):
    return make_event(
        f"payment_{status}",
        f"2024-{event_time}",
        customer_id,
        invoice_id=invoice_id,
        attempt_number=attempt,
        **overrides,
    )


SAMPLE_LOGS = {
    "billing_events": [
        make_invoice_event("01-05", "C1", "I1", "pro", "99"),
        make_invoice_event("01-31", "C1", "I2", "PRO", "99"),
        make_invoice_event("01-10", "C2", "I3", "BASIC", "29"),
        make_invoice_event("02-10", "C2", "I4", "BASIC", "29"),
        make_invoice_event("02-15", "C3", "I5", "TEAM", "249"),
        make_event(
            "subscription_created",
            "2024-01-01",
            "C5",
            invoice_id=None,
            plan_id="PRO",
            amount_usd=None,
        ),
    ],
    "payment_events": [
        make_payment_event("attempted", "01-05 02:00", "C1", "I1", 1),
        make_payment_event("succeeded", "01-05 02:00", "C1", "I1", 1),
        make_payment_event("attempted", "01-31 22:00", "C1", "I2", 1),
        make_payment_event("attempted", "02-01 00:00", "C1", "I2", 2),
        make_payment_event("attempted", "02-01 02:00", "C1", "I2", 3),
        make_payment_event(
            "failed",
            "02-01 02:00",
            "C1",
            "I2",
            3,
            raw_payload='{"failure_reason": " Card_Declined "}',
        ),
        make_payment_event("attempted", "01-10 02:00", "C2", "I3", 1),
        make_payment_event(
            "failed", "01-10 02:00", "C2", "I3", 1, failure_reason="expired_card"
        ),
        make_payment_event(
            "failed", "01-11 02:00", "C2", "I3", 1, raw_payload='{"failure_reason": ""}'
        ),
        make_payment_event("attempted", "01-12 02:00", "C2", "I3", 2),
        make_payment_event("succeeded", "01-12 02:00", "C2", "I3", 2),
        make_payment_event("succeeded", "02-10 02:00", "C2", "I4", 1),
    ],
    "product_events": [
        make_event("session_started", "2024-01-06", "C1"),
        make_event("feature_used", "2024-01-06", "C1"),
        make_event("cancel_intent", "2024-02-03", "C1"),
        make_event("feature_used", "2024-01-11", "C2"),
        make_event("cancel_intent", "2024-01-20", "C2"),
        make_event("cancel_intent", "2024-01-21", "C2"),
        make_event("user_signed_up", "2024-02-20", "C4"),
        make_event("cancel_intent", "2024-03-02", "C3"),
    ],
}

EXPECTED = {
    "revenue_monthly": [
        "2024-01-01 BASIC 1 29.00 29.00",
        "2024-01-01 PRO 1 198.00 99.00",
        "2024-02-01 BASIC 1 29.00 29.00",
        "2024-02-01 TEAM 1 249.00 249.00",
    ],
    "payment_reliability": ["2024-01-01 2 2 1 0.5 1.50", "2024-02-01 2 1 1 0.5 3.00"],
    "payment_reliability_by_plan": [
        "2024-01-01 BASIC 1 1 1 1.0 2.00",
        "2024-01-01 PRO 2 1 1 0.5 2.00",
        "2024-02-01 BASIC 1 1 0 0.0 None",
    ],
    "failure_reason_monthly": [
        "2024-01-01 unknown 1 2 0.5",
        "2024-02-01 card_declined 1 2 0.5",
    ],
    "engagement": ["2024-01-01 C1 1 1 0", "2024-01-01 C2 0 1 1"],
    "customer_360": [
        "2024-01-01 C1 198.00 1 0 0.00 1.00 1 1 0",
        "2024-01-01 C2 29.00 1 2 66.67 1.50 0 1 1",
        "2024-02-01 C1 0.00 0 1 100.00 2.50 0 0 1",
        "2024-02-01 C2 29.00 1 0 0.00 1.00 0 0 0",
        "2024-02-01 C3 249.00 0 0 None 1.00 0 0 0",
        "2024-02-01 C4 0.00 0 0 None 1.00 0 0 0",
        "2024-03-01 C3 0.00 0 0 None 1.00 0 0 1",
    ],
    "failure_to_churn_signal": [
        "2024-01-01 C2 2 2 1",
        "2024-02-01 C1 1 1 1",
        "2024-03-01 C3 0 1 0",
    ],
}


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    return create_data_folder(tmp_path_factory.mktemp("ledger"), **SAMPLE_LOGS)


@pytest.fixture(scope="module")
def warehouse(spark, ledger, tmp_path_factory):
    return Warehouse(
        EventStore(spark, ledger, database="ledger"),
        str(tmp_path_factory.mktemp("warehouse")),
    ).build()


@pytest.mark.parametrize("name", EXPECTED)
def test_mart_matches_expected_rows(spark, warehouse, name):
    assert format_rows(warehouse.read_sorted(name)) == EXPECTED[name]
    assert_same_rows(
        spark.newSession().sql(f"SELECT * FROM ledger.{name}"),
        warehouse.table(name).read(),
    )


def test_quality_checks_report_expected_failures(warehouse):
    result = check_warehouse(warehouse)
    assert (result.report.count(), result.passed) == (41, False)
    assert sorted(format_rows(result.report.filter("NOT passed").drop("passed"))) == [
        "failure_reason_monthly value_between failure_rate_pct 2",
        "payment_reliability value_between failure_rate_pct 2",
        "payment_reliability_by_plan not_flat failure_rate_pct 1",
        "payment_reliability_by_plan value_between failure_rate_pct 2",
        "revenue_monthly not_flat revenue_usd 3",
    ]


def test_month_boundaries_ignore_session_time_zone(spark, ledger, configure):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    assert (
        sorted(format_rows(compute_mart(spark, ledger, "customer_360")))
        == EXPECTED["customer_360"]
    )


def test_null_plans_sort_last(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path,
        billing_events=[
            make_invoice_event("01-05", "C1", "I1", plan_id, "1")
            for plan_id in (None, "z", "a")
        ],
    )
    mart_df = (
        Warehouse(EventStore(spark, data_dir), data_dir)
        .build(["revenue_monthly"])
        .read_sorted("revenue_monthly")
    )
    assert [row.plan_id for row in mart_df.collect()] == ["A", "Z", None]


@pytest.mark.parametrize("database", [None, "growing"])
def test_new_events_appear_in_views_immediately_and_in_marts_after_rebuild(
    spark, ledger, tmp_path, database
):
    store = EventStore(
        spark, os.path.relpath(tmp_path / "it's here"), database
    ).create_logs()
    warehouse = Warehouse(store, store.root).build(["revenue_monthly"])

    def count_rows(name):
        return spark.sql(f"SELECT * FROM {store.catalog.qualified(name)}").count()

    events_df = read_table(spark, ledger, BILLING_LOG.name)
    store.append(BILLING_LOG, events_df.filter("customer_id = 'C1'"))
    assert count_rows(STAGE_BILLING.name) == 2
    other_session = spark.newSession()
    replace(store, spark=other_session).append(
        BILLING_LOG, read_table(other_session, ledger, BILLING_LOG.name)
    )
    assert (count_rows(STAGE_BILLING.name), count_rows("revenue_monthly")) == (6, 0)
    for _ in range(2):
        warehouse.build(["revenue_monthly"])
        assert count_rows("revenue_monthly") == 4


def test_build_and_checks_each_scan_product_log_once_and_reports_read_only_marts(
    spark, ledger, tmp_path
):
    with scans_in_writes() as count_scans:
        warehouse = Warehouse(EventStore(spark, ledger), str(tmp_path)).build()
        assert count_scans("product_events") == 1
        check_warehouse(warehouse)
        assert count_scans("product_events") == 2
    assert_same_rows(
        highest_risk_customers(spark, str(tmp_path)),
        highest_risk_customers(spark, ledger),
    )


def test_marts_can_be_built_from_scratch_store(spark, ledger, tmp_path):
    store = create_scratch_store(spark, ledger, BILLING_LOG)
    events_df = read_table(spark, ledger, BILLING_LOG.name)
    store.append(
        BILLING_LOG,
        events_df.union(
            events_df.filter("plan_id = 'TEAM'").withColumn("event_id", F.lit("resent"))
        ),
    )
    mart_df = (
        Warehouse(store, str(tmp_path))
        .build(["revenue_monthly"])
        .read_sorted("revenue_monthly")
    )
    assert format_rows(mart_df) == [
        *EXPECTED["revenue_monthly"][:3],
        "2024-02-01 TEAM 1 498.00 249.00",
    ]


def test_failed_build_preserves_previous_mart(spark, warehouse, monkeypatch):
    mart = MARTS["engagement"]

    def fail_on_one_row(product_df):
        return mart.compute(product_df).filter(
            F.assert_true(F.col("sessions") > 0).isNull()
        )

    monkeypatch.setitem(MARTS, "engagement", replace(mart, compute=fail_on_one_row))
    with pytest.raises(PySparkException):
        warehouse.build(["engagement"])
    assert format_rows(warehouse.read_sorted("engagement")) == EXPECTED["engagement"]
    assert spark.table("ledger.engagement").count() == 2


@pytest.mark.parametrize(
    "name", ["engagement", "customer_360", "failure_to_churn_signal"]
)
def test_customer_marts_use_one_shuffle_and_no_joins(spark, ledger, name):
    plan_tree = get_physical_plan(compute_mart(spark, ledger, name)).split("\n\n")[0]
    assert (plan_tree.count("Exchange"), plan_tree.count("Join")) == (1, 0)


@pytest.mark.parametrize("name", MARTS)
def test_scans_push_down_event_name_filter_and_prune_unused_payloads(
    spark, ledger, name
):
    plan = get_physical_plan(compute_mart(spark, ledger, name))
    assert "event_name" in next(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert ("raw_payload" in plan) == (name == "failure_reason_monthly")
