"""Boundary-condition tests for reports, with hand-calculated expected values."""

from tallyhouse.insights.queries import (
    cancellation_warnings,
    risk_state_outlook,
    sessions_around_failure,
)
from tallyhouse.quality.queries import ingestion_lag_daily
from tests.builders import create_data_folder, make_event
from tests.comparison import format_rows, to_sorted_rows


def test_event_is_late_only_when_lag_exceeds_one_day(spark, tmp_path):
    event_times = [
        "2024-02-28 23:59:59.999999",
        "2024-02-29",
        "2024-03-01",
        "2024-03-01 00:00:00.000001",
    ]
    data_dir = create_data_folder(
        tmp_path,
        product_events=[
            make_event("any", ts, ingested_ts="2024-03-01") for ts in event_times
        ],
    )
    assert format_rows(ingestion_lag_daily(spark, data_dir)) == [
        "product_events 2024-03-01 4 1 1 2 43200.0 86400.000001"
    ]


def test_risk_state_without_observed_transitions_retains_its_customers(spark, tmp_path):
    # A transitions from low to high, a state first seen in the latest month. B transitions from low to inactive.
    product_events = [
        make_event("session_started", "2024-01-05", customer_id) for customer_id in "AB"
    ]
    product_events.append(make_event("cancel_intent", "2024-02-05", "A"))
    data_dir = create_data_folder(
        tmp_path,
        product_events=product_events,
        payment_events=[make_event("payment_failed", "2024-02-05", "A")],
    )
    assert to_sorted_rows(
        risk_state_outlook(spark, data_dir)
        .filter("months_ahead = 12")
        .drop("months_ahead")
    ) == [
        ("high", 1.0),
        ("inactive", 1.0),
        ("low", 0.0),
        ("medium", 0.0),
    ]


def test_cancellation_warning_window_is_exactly_sixty_days(spark, tmp_path):
    warning_times = {
        "A": "2024-01-01",
        "B": "2023-12-31 23:59:59.999999",
        "C": "2024-03-01",
        "D": "2024-03-01 00:00:00.000001",
    }
    data_dir = create_data_folder(
        tmp_path,
        billing_events=[
            make_event("subscription_cancelled", "2024-03-01", customer_id)
            for customer_id in warning_times
        ],
        payment_events=[
            make_event("payment_failed", ts, customer_id)
            for customer_id, ts in warning_times.items()
        ],
    )
    assert format_rows(cancellation_warnings(spark, data_dir)) == [
        "2024-03-01 4 2 0 0.5 30.0"
    ]


def test_windows_around_failure_include_start_and_exclude_end(spark, tmp_path):
    session_times = [
        "2024-01-01",
        "2024-01-30 23:59:59.999999",
        "2024-01-31",
        "2024-03-01",
    ]
    failure_times = {
        "on the edge": "2024-01-31",
        "just after": "2024-01-31 00:00:00.000001",
    }
    data_dir = create_data_folder(
        tmp_path,
        product_events=[make_event("session_started", ts) for ts in session_times],
        payment_events=[
            make_event("payment_failed", ts, invoice_id=invoice_id)
            for invoice_id, ts in failure_times.items()
        ],
    )
    assert to_sorted_rows(
        sessions_around_failure(spark, data_dir).drop("customer_id", "failure_ts")
    ) == [
        ("just after", 2, 1, -1, False),
        ("on the edge", 2, 1, -1, True),
    ]
