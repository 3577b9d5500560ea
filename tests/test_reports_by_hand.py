"""Test reports against hand-calculated results on small synthetic datasets with ties, nulls or gaps."""

from datetime import date, datetime

import pytest

from tallyhouse.reports import discover_queries
from tests.builders import create_data_folder, make_event


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables and return its rows as sorted strings. Dates omit the year (always 2024)."""

    def format_value(value):
        if isinstance(value, date):
            return (
                f"{value:%m-%d/%H}" if isinstance(value, datetime) else f"{value:%m-%d}"
            )
        return f"{value:.4g}" if isinstance(value, float) else str(value)

    def run_query(name, **tables):
        rows = (
            discover_queries()[name](spark, create_data_folder(tmp_path, **tables))
            .toArrow()
            .to_pylist()
        )
        return sorted(" ".join(map(format_value, row.values())) for row in rows)

    return run_query


def billed(day, invoice_id, amount="10", plan="pro", customer="C1", **overrides):
    return make_product_event(
        "invoice_created",
        day,
        customer,
        invoice_id=invoice_id,
        amount_usd=amount,
        plan_id=plan,
        **overrides,
    )


def paid(day, invoice_id, customer="C1", **overrides):
    return make_event(
        "payment_succeeded", f"2024-{day}", customer, invoice_id=invoice_id, **overrides
    )


def failed(day, invoice_id, customer="C1", **overrides):
    return make_event(
        "payment_failed", f"2024-{day}", customer, invoice_id=invoice_id, **overrides
    )


def make_attempt_event(day, invoice_id, attempt_number=1, status="failed", **overrides):
    return make_event(
        "payment_attempted",
        f"2024-{day}",
        invoice_id=invoice_id,
        attempt_number=attempt_number,
        status=status,
        **overrides,
    )


def make_product_event(name, day, customer="C1", **overrides):
    return make_event(name, f"2024-{day}", customer, **overrides)


def make_invoice_row(invoice_id, amount, **overrides):
    return {
        "invoice_id": invoice_id,
        "subscription_id": "S1",
        "customer_id": "C1",
        "amount_usd": amount,
    } | overrides


def test_executive_kpis(report):
    billing = [
        billed("01-05", "A"),
        billed("01-05", "A"),
        billed("02-05", "B", None, customer="C2"),
    ]
    payments = [
        failed("01-06", "A"),
        failed("01-07", "A"),
        paid("02-01", "A"),
        paid("02-06", "B"),
    ]
    payments += [
        paid("02-06", "C", "C3"),
        make_attempt_event("01-05", "A", 1),
        make_attempt_event("01-06", "A", 4),
        make_attempt_event("02-05", "B", 1),
    ]
    product = [
        make_product_event("cancel_intent", "03-01"),
        make_product_event("cancel_intent", "04-01"),
        make_product_event("payment_failed", "03-01", "C4"),
    ]
    actual = report(
        "executive_kpis",
        billing_events=billing,
        payment_events=payments,
        product_events=product,
    )
    assert actual == ["20.00 2 25 2.5 25"]


def test_revenue_volatility(report):
    billing = [
        billed("01-05", "A", "10"),
        billed("02-05", "B", "20", "PRO"),
        billed("05-05", "C", "30"),
    ]
    billing += [
        billed("01-05", "D", "5", None),
        billed("01-05", "E", None, "free"),
        billed("02-05", "F", "0", "free"),
    ]
    # Regressing revenue (10, 20, 30) on month index (0, 1, 4) gives a slope of 40 / (26 / 3).
    assert report("revenue_volatility", billing_events=billing) == [
        "FREE 2 0 0 None 0",
        "None 1 5 None None None",
        "PRO 3 20 10 0.5 4.615",
    ]


def test_cohort_retention(report):
    billing = [
        billed("01-31 23:59:59", "A"),
        billed("03-01", "B", None),
        billed("01-05", "C", "5", customer="C2"),
    ]
    billing += [
        billed("03-09", "D", "7", customer="C3"),
        billed("03-09", "D", "7", customer="C3"),
    ]
    assert report("cohort_retention", billing_events=billing) == [
        "01-01 0 2 2 15.00 1",
        "01-01 1 2 0 0.00 0",
        "01-01 2 2 1 0.00 0.5",
        "03-01 0 1 1 14.00 1",
    ]


def test_realized_revenue(report):
    january_fields = {"invoice_date": "2024-01-09", "plan_id": "pro"}
    invoices = [
        make_invoice_row(
            "A", "1", final_status="FAILED", chargeback_flag=1, **january_fields
        ),
        make_invoice_row("B", "2", chargeback_flag=1, refund_flag=1, **january_fields),
        *[make_invoice_row("C", "3", refund_flag=1, **january_fields)] * 2,
        make_invoice_row("D", "4", final_status=" failed", **january_fields),
        make_invoice_row("E", None),
    ]
    assert report("realized_revenue", invoices=invoices) == [
        "01-01 PRO 4 10.00 1.00 2.00 3.00 4.00 0.6",
        "None None 1 0.00 0.00 0.00 0.00 0.00 None",
    ]


def test_reliability_trend(report):
    payments = [
        failed("01-05", "A"),
        failed("01-06", "A"),
        paid("01-05", "B"),
        paid("02-05", "A"),
        paid("02-05", "C"),
    ]
    payments += [
        failed("03-05", "D"),
        paid("05-05", "C"),
        make_attempt_event("09-09", "A", 3),
        make_attempt_event("02-01", "C", 2),
    ]
    assert report("reliability_trend", payment_events=payments) == [
        "01-01 0.5 3.00 None None",
        "02-01 0 2.50 -0.5 -0.50",
        "03-01 1 None 1 None",
        "05-01 0 2.00 None None",
    ]


def test_failure_rate_by_plan(report):
    billing = [
        billed("01-05", "A"),
        billed("02-05", "B"),
        billed("03-05", "C"),
        billed("03-06", "C"),
    ]
    billing += [billed("01-05", "open"), billed("01-05", "B", plan=None)]
    payments = [
        paid("01-06", "A"),
        failed("06-06", "B"),
        paid("06-07", "B"),
        failed("03-06", "C"),
    ]
    assert report(
        "failure_rate_by_plan", billing_events=billing, payment_events=payments
    ) == ["PRO 4 3 0.75 02-01 1"]


def test_failure_rate_by_segment(report):
    billing = [
        billed("01-05", "A"),
        billed("01-06", "A"),
        billed("01-05", "B", customer="C9"),
        billed("01-05", "open"),
    ]
    tables = {"payment_events": [failed("01-07", "A"), paid("01-07", "B")]}
    tables["customers"] = [{"customer_id": "C1", "country": "us", "channel": "Paid"}]
    assert report("failure_rate_by_segment", billing_events=billing, **tables) == [
        "0 PRO None None 1 0 0 0",
        "0 PRO US paid 2 2 1 1",
        "1 PRO None None 1 0 0 0",
        "1 PRO US None 2 2 1 1",
        "2 PRO None None 1 0 0 0",
        "2 PRO None paid 2 2 1 1",
        "3 PRO None None 3 2 1 0.6667",
        "4 None None None 1 0 0 0",
        "4 None US paid 2 2 1 1",
        "5 None None None 1 0 0 0",
        "5 None US None 2 2 1 1",
        "6 None None None 1 0 0 0",
        "6 None None paid 2 2 1 1",
        "7 None None None 3 2 1 0.6667",
    ]


def test_failure_spike_days(report):
    payments = [
        make_attempt_event("01-01", "A", status=status)
        for status in ("FAILED", " failed", None, "succeeded", "succeeded")
    ]
    payments += [
        *[make_attempt_event("01-29", "B") for _ in range(4)],
        make_attempt_event("01-29", "B", 2),
    ]
    payments += [make_attempt_event("01-30", "C"), make_attempt_event("03-01", "D")]
    # The z-score on 29 January is (4 - 4 * 0.2) / sqrt(4 * 0.2 * 0.8).
    # On 30 January, 1 January falls outside the baseline window.
    assert report("failure_spike_days", payment_events=payments) == [
        "01-01 5 1 None None False",
        "01-29 4 4 0.2 4 True",
        "01-30 1 1 1 None False",
        "03-01 1 1 None None False",
    ]


def test_failure_streaks(report):
    invoice_dates = {
        "A": "01-05",
        "B": "03-05",
        "C": "03-05",
        "D": "03-05",
        "E": "06-05",
    }
    billing = [
        billed(
            day, invoice_id, None if invoice_id == "E" else "10", subscription_id="S1"
        )
        for invoice_id, day in invoice_dates.items()
    ]
    billing += [
        billed("09-09", "A", "99", subscription_id="S1"),
        billed("01-05", "F"),
        billed("02-05", "G"),
    ]
    payments = [
        *[failed("07-01", invoice_id) for invoice_id in "ABDEFG"],
        paid("07-02", "A"),
    ]
    assert report(
        "failure_streaks", billing_events=billing, payment_events=payments
    ) == [
        "S1 A 01-05/00 03-05/00 2 20.00 False",
        "S1 D 03-05/00 06-05/00 2 10.00 True",
    ]


def test_retry_funnel(report):
    payments = [
        make_attempt_event("01-01", "A", event_id="a"),
        make_attempt_event("01-01", "A", status="succeeded", event_id="b"),
    ]
    payments += [
        make_attempt_event("01-01 04:30", "A", 2, "Succeeded"),
        make_attempt_event("01-01 01:00", "B"),
        make_attempt_event("01-01", "B", 2, None),
    ]
    payments += [
        make_attempt_event("01-01", "C"),
        make_attempt_event("01-02", "C", 3),
        make_attempt_event("01-01", "D", status="succeeded"),
    ]
    assert report("retry_funnel", payment_events=payments) == [
        "1 4 1 3 0.25 2 1.75",
        "2 2 1 0 0.5 0 None",
        "3 1 0 1 0 0 None",
    ]


def test_recovery_by_first_reason(report):
    reasons = {"A": "card", "B": " CARD ", "C": "card", "D": " "}
    payments = [
        make_attempt_event("01-02", invoice_id, failure_reason=reason)
        for invoice_id, reason in reasons.items()
    ]
    payments += [paid("01-02 05:00", "A"), paid("01-09", "A"), paid("01-01 22:00", "B")]
    payments += [
        make_attempt_event("01-02", "E", status="succeeded", event_id="a"),
        make_attempt_event("01-02", "E", event_id="b"),
    ]
    assert report("recovery_by_first_reason", payment_events=payments) == [
        "card 3 2 0.6667 30.00 20.00 1.5",
        "unknown 1 0 0 10.00 0.00 None",
    ]


def test_engagement_after_failure(report):
    product = [
        make_product_event("session_started", day)
        for day in ("01-05", "01-05", "01-09", "02-05", "04-05")
    ]
    tables = {"billing_events": [billed("03-05", "A")]}
    tables["payment_events"] = [failed("01-31", "A"), failed("02-01", "B", "C2")]
    # Month-over-month sessions: 3 -> 1 and 0 -> 0 with a failure, 1 -> 0 and 0 -> 1 without. April is the last month.
    assert report("engagement_after_failure", product_events=product, **tables) == [
        "False 2 0.5 0.5 0 0.5",
        "True 2 1.5 0.5 -1 0.5",
    ]


def test_failure_cancel_correlation(report):
    payments = [
        failed("01-05", "A"),
        failed("01-06", "A"),
        failed("02-05", "B"),
        paid("03-05", "C"),
    ]
    product = [
        make_product_event("cancel_intent", "01-01"),
        make_product_event("payment_failed", "04-05"),
        make_product_event("feature_used", "06-05"),
    ]
    # The phi coefficient is 3 / sqrt(2 * 3 * 1 * 4).
    assert report(
        "failure_cancel_correlation", payment_events=payments, product_events=product
    ) == ["1 1 0 3 0.6124"]


def test_cancel_intent_survival(report):
    billing = [
        make_product_event(
            "subscription_created", "01-01 23:00", customer_id, plan_id="pro"
        )
        for customer_id in "ABC"
    ]
    billing += [
        make_product_event(
            "subscription_created", "01-09", "D", plan_id="pro", event_id="a"
        )
    ]
    billing += [
        make_product_event(
            "subscription_created", "01-09", customer_id, event_id=f"b{customer_id}"
        )
        for customer_id in "DE"
    ]
    intents = [
        ("01-02", "A"),
        ("01-01", "B"),
        ("01-11", "B"),
        ("01-09", "E"),
        ("01-03", "no subscription"),
    ]
    product = [
        make_product_event("cancel_intent", day, customer_id)
        for day, customer_id in intents
    ]
    assert report(
        "cancel_intent_survival", billing_events=billing, product_events=product
    ) == [
        "None 0 1 1 0",
        "PRO 1 4 1 0.75",
        "PRO 10 2 1 0.375",
    ]


def test_session_summary(report):
    features = [
        ("01-31 23:00", None, "a"),
        ("02-01", "Reports", "c"),
        ("02-01", "reports", "b"),
    ]
    product = [
        make_product_event(
            "feature_used", day, session_id="S", feature_name=name, event_id=event_id
        )
        for day, name, event_id in features
    ]
    product += [
        make_product_event("session_started", "03-01", session_id="S", user_id="U2"),
        make_product_event("session_started", "03-01"),
    ]
    product += [make_product_event("cancel_intent", "09-01", session_id="S")]
    assert report("session_summary", product_events=product) == [
        "C1 U1 S 01-31/23 02-01/00 3600 False 3 2 reports",
        "C1 U2 S 03-01/00 03-01/00 0 True 0 0 None",
    ]


def test_feature_adoption(report):
    product = [
        make_product_event(
            "feature_used", "01-05", feature_name="exports", user_id=user_id
        )
        for user_id in ("U1", "U1", "U2")
    ]
    product += [
        make_product_event("feature_used", "01-05", "C2"),
        make_product_event("session_started", "01-05", "C3"),
    ]
    product += [
        make_product_event("cancel_intent", "01-05", "C4"),
        make_product_event("feature_used", "03-05", feature_name=""),
    ]
    assert report("feature_adoption", product_events=product) == [
        "01-01 None 1 1 1 3 0.3333",
        "01-01 exports 3 2 1 3 0.3333",
        "03-01  1 1 1 1 1",
    ]


def test_plan_change_flows(report):
    plan_changes = [
        ("basic", "PRO"),
        ("BASIC", "pro"),
        ("PRO", "BASIC"),
        ("PRO", "PRO"),
        (None, "PRO"),
    ]
    billing = [
        make_product_event("plan_changed", "01-05", old_plan_id=old, new_plan_id=new)
        for old, new in plan_changes
    ]
    prices = [
        {"plan_id": "BASIC", "price_usd": "29"},
        {"plan_id": "PRO", "price_usd": "99"},
    ]
    assert report("plan_change_flows", billing_events=billing, plan_prices=prices) == [
        "01-01 BASIC PRO 2 1 upgrade 140.00",
        "01-01 None PRO 1 1 unpriced None",
        "01-01 PRO BASIC 1 1 downgrade -70.00",
        "01-01 PRO PRO 1 1 level 0.00",
    ]


def test_orphan_references(report):
    actual = report(
        "orphan_references",
        customers=[{"customer_id": "C1"}],
        app_users=[{"user_id": "U1", "customer_id": "c1"}] * 2,
        invoices=[make_invoice_row("A", "1")],
        billing_events=[billed("01-05", "A")],
        product_events=[
            make_product_event("feature_used", "01-05"),
            make_product_event("feature_used", "01-05", user_id="U2"),
        ],
    )
    assert actual == [
        "app_users customer_id c1 2",
        "invoices subscription_id S1 1",
        "product_events user_id U2 1",
    ]


def test_payment_sequence_violations(report):
    payments = [
        make_attempt_event("01-01", "sound"),
        make_attempt_event("01-01", "sound"),
        paid("01-01", "sound"),
        make_attempt_event("01-01", "A", 0),
    ]
    payments += [
        make_attempt_event("01-01", "A", 2),
        paid("01-01", "B"),
        failed("01-01", "C"),
        make_attempt_event("01-02", "C"),
    ]
    payments += [paid("01-03", "C", payment_id="P2")]
    assert report("payment_sequence_violations", payment_events=payments) == [
        "A attempt_gap 2 0",
        "A no_terminal 2 0",
        "B no_attempt 0 1",
        "C attempt_after_terminal 1 2",
        "C several_payment_ids 1 2",
        "C several_terminals 1 2",
    ]


def test_invoice_load_reconciliation(report):
    amounts = {"same": "10", "both null": None, "A": "1", "C": "20", "D": None}
    invoices = [
        make_invoice_row(invoice_id, amount) for invoice_id, amount in amounts.items()
    ] * 2
    billing = [
        billed("01-05", invoice_id) for invoice_id in ("same", "B", "C", "C", "D", None)
    ]
    billing += [billed("01-05", "both null", None)]
    assert report(
        "invoice_load_reconciliation", invoices=invoices, billing_events=billing
    ) == [
        "A not_in_log 0 1.00 None",
        "B not_in_file 1 None 10.00",
        "C logged_repeatedly 2 20.00 20.00",
        "D amount_differs 1 None 10.00",
    ]


def test_billing_payment_reconciliation(report):
    billing = [
        billed("01-05", invoice_id, amount)
        for invoice_id, amount in zip("BCDEFG", (None, "10", "10", "10", "10", "0"))
    ]
    payments = [paid("01-06", invoice_id) for invoice_id in "ACCF"] + [
        paid("01-07", "F", payment_id="P2")
    ]
    payments += [
        paid("01-06", "E", amount_usd="4", event_id="a"),
        paid("01-06", "E", event_id="b"),
    ]
    assert report(
        "billing_payment_reconciliation",
        billing_events=billing,
        payment_events=payments,
    ) == [
        "A None 1 10.00 None unbilled",
        "B None 0 0.00 None unpriced",
        "C 10.00 1 10.00 0.00 matched",
        "D 10.00 0 0.00 10.00 unpaid",
        "E 10.00 1 4.00 6.00 underpaid",
        "F 10.00 2 20.00 -10.00 overpaid",
        "G 0.00 0 0.00 0.00 matched",
    ]


def test_subscription_history(report):
    lifecycle_events = [
        ("plan_changed", "01-01", {"new_plan_id": "pro"}),
        ("subscription_created", "01-01", {"plan_id": "basic"}),
        ("plan_changed", "02-01", {"new_plan_id": "PRO"}),
        ("subscription_cancelled", "03-01", {"plan_id": "pro"}),
        ("subscription_cancelled", "04-01", {}),
        ("subscription_created", "05-01", {"customer": "C2", "event_id": "b"}),
        ("subscription_created", "05-01", {"plan_id": "team", "event_id": "a"}),
        ("plan_changed", "06-01", {}),
    ]
    billing = [
        make_product_event(name, day, subscription_id="S1", **overrides)
        for name, day, overrides in lifecycle_events
    ]
    assert report(
        "subscription_history",
        billing_events=[*billing, make_product_event("subscription_created", "01-01")],
    ) == [
        "S1 01-01/00 03-01/00 C1 active PRO",
        "S1 03-01/00 05-01/00 C1 cancelled None",
        "S1 05-01/00 None C2 active None",
    ]


def test_receivables_aging(report):
    billing = [
        billed("01-01", "A"),
        billed("04-09", "A", "99"),
        billed("01-31", "B", "-3"),
        billed("04-30", "C", None),
    ]
    billing += [billed("03-05", "paid early"), billed("03-05", None)]
    payments = [
        paid("03-01", "A"),
        paid("09-09", "A"),
        paid("02-01", "paid early"),
        failed("02-01", "B"),
    ]
    assert report(
        "receivables_aging", billing_events=billing, payment_events=payments
    ) == [
        "01-01 0-30 2 7.00 10.00",
        "02-01 0-30 1 -3.00 0.00",
        "02-01 31-60 1 10.00 10.00",
        "03-01 31-60 1 -3.00 0.00",
        "04-01 0-30 1 0.00 0.00",
        "04-01 61-90 1 -3.00 0.00",
    ]
