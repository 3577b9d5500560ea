"""Tests for cleaning, scheduling, sampling and event derivation beyond what their SQL definitions specify."""

import json
from bisect import bisect_right
from collections import Counter
from datetime import date

import pytest

from tallyhouse.entities import queries
from tallyhouse.entities.cleaning import (
    HistoryWindow,
    clean_customers,
    repair_invoice_outcomes,
)
from tallyhouse.entities.schedule import build_invoice_schedule
from tallyhouse.schemas import ENTITY_SCHEMAS
from tallyhouse.sources.tables import read_table, read_tables
from tests.builders import create_data_folder
from tests.comparison import format_rows, assert_same_rows, run_sql

WINDOW = HistoryWindow(date(2024, 12, 31))


def test_cleaning_rounds_half_to_even_and_clamps_infinities(spark, tmp_path):
    columns = (
        "customer_id",
        "signup_date",
        "plan_id",
        "team_size",
        "engagement_score",
        "churn_propensity",
    )
    rows = [
        ("A", "2024-06-11T23:59:59", "pro ", 2.5, 3.5, 0.03125),
        ("B", "2031-01-01", " PRO", float("inf"), float("-inf"), 7.0),
        ("C", "soon", "TEAM  ", float("nan"), None, float("nan")),
    ]
    data_dir = create_data_folder(
        tmp_path, customers=[dict(zip(columns, row)) for row in rows]
    )
    assert format_rows(queries.clean_customers(spark, data_dir).select(*columns)) == [
        "A 2024-06-11 PRO 2 4 0.0312",
        "B 2024-12-31 BASIC 200 0 0.75",
        "C 2024-01-01 BASIC 3 50 0.25",
    ]


def test_cleaning_is_idempotent(spark, awkward_data):
    customers_df = queries.clean_customers(spark, awkward_data)
    assert_same_rows(clean_customers(customers_df, WINDOW), customers_df)
    invoices_df = queries.repair_invoice_outcomes(spark, awkward_data)
    assert_same_rows(repair_invoice_outcomes(invoices_df), invoices_df)


@pytest.mark.parametrize(
    ("calendar_months", "months"), [(False, [1, 1, 3, 3]), (True, [1, 2, 3, 4])]
)
def test_invoices_are_scheduled_every_thirty_days_or_calendar_month(
    spark, tmp_path, calendar_months, months
):
    subscription = {
        "subscription_id": "S",
        "customer_id": "C",
        "start_date": "2024-01-20",
    }
    data_dir = create_data_folder(
        tmp_path, customers=[{"customer_id": "C"}], subscriptions=[subscription] * 2
    )
    tables = read_tables(
        spark, data_dir, "subscriptions", "customers", "plan_prices"
    ).values()
    invoices = (
        build_invoice_schedule(*tables, WINDOW, calendar_months)
        .orderBy("step")
        .collect()
    )
    assert [invoice.invoice_date.month for invoice in invoices[:4]] == months
    assert len({invoice.invoice_id for invoice in invoices}) == len(invoices) == 12


def test_user_samples_have_exact_size_and_are_ordered_and_representative(
    spark, large_data
):
    users = sorted(
        set(read_table(spark, large_data, "app_users").collect()),
        key=lambda user: user.user_id,
    )
    user_ids = [user.user_id for user in users]
    role_counts = Counter(user.user_role for user in users)
    rows = (
        queries.cap_users(spark, large_data, caps=(130_000, 2_500, 100))
        .orderBy("sort_position")
        .collect()
    )
    for cap in (130_000, 2_500, 100):
        sample = [row for row in rows if row.cap == cap]
        sample_size = min(cap, len(users))
        tolerance = 2.5 / cap**0.5
        assert [row.sort_position for row in sample] == list(range(1, sample_size + 1))
        assert sample == sorted(sample, key=lambda row: (row.customer_id, row.user_id))
        assert len({row[1:5] for row in sample} & set(users)) == sample_size
        for role, count in Counter(row.user_role for row in sample).items():
            assert (
                abs(count / sample_size - role_counts[role] / len(users)) <= tolerance
            )
        for rank, user_id in enumerate(sorted(row.user_id for row in sample), 1):
            assert (
                abs(rank / sample_size - bisect_right(user_ids, user_id) / len(users))
                <= tolerance
            )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
@pytest.mark.parametrize(
    ("definition", "parts"),
    [
        (
            "{{derived_billing_events}}",
            [queries.subscription_events, queries.invoice_events],
        ),
        (
            "{{derived_payment_events}}",
            [queries.payment_attempt_events, queries.payment_terminal_events],
        ),
    ],
    ids=["billing", "payments"],
)
def test_derived_events_match_sql_and_have_unique_ids(
    spark, request, data, definition, parts
):
    data_dir = request.getfixturevalue(data)
    events = parts[0](spark, data_dir).union(parts[1](spark, data_dir)).toArrow()
    expected = run_sql(definition, data_dir)
    assert_same_rows(events.select(expected.column_names), expected)
    assert len(events["event_id"].unique()) == events.num_rows


def test_billing_payloads_contain_all_keys_and_no_nan(spark, awkward_data):
    for row in queries.invoice_events(spark, awkward_data).collect():
        payload = json.loads(row.raw_payload)
        assert list(payload) == ENTITY_SCHEMAS["invoices"].names
        assert payload["invoice_id"] == row.invoice_id and "NaN" not in row.raw_payload

    customers = read_table(spark, awkward_data, "customers").collect()
    attributes_by_customer = {
        row.customer_id: [row.channel or None, row.country or None] for row in customers
    }
    for row in queries.subscription_events(spark, awkward_data).collect():
        payload = json.loads(row.raw_payload)
        assert list(payload) == [
            "subscription_id",
            "customer_id",
            "plan_id",
            "start_date",
            "channel",
            "country",
        ]
        assert [payload["channel"], payload["country"]] == attributes_by_customer.get(
            row.customer_id, [None, None]
        )


def test_payment_payloads_match_event_fields_and_each_invoice_has_unique_payment_id(
    spark, awkward_data
):
    attempt_events = queries.payment_attempt_events(spark, awkward_data).collect()
    terminal_events = queries.payment_terminal_events(spark, awkward_data).collect()
    cases = [
        (attempt_events, "attempt_number", "attempt_status"),
        (terminal_events, "attempts", "final_status"),
    ]
    for rows, attempt_key, status_key in cases:
        for row in rows:
            assert json.loads(row.raw_payload) == {
                "invoice_id": row.invoice_id,
                "payment_id": row.payment_id,
                "amount_usd": float(row.amount_usd),
                "failure_reason": row.failure_reason,
                attempt_key: row.attempt_number,
                status_key: row.status,
            }
    invoice_payment_pairs = {
        (row.invoice_id, row.payment_id) for row in attempt_events + terminal_events
    }
    assert (
        len(invoice_payment_pairs)
        == len({payment_id for _, payment_id in invoice_payment_pairs})
        == len(terminal_events)
    )
