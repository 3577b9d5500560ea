"""Marts with one row per customer and month.

Each is a single aggregation over a union of narrow event projections. Map-side partial aggregation runs before the
only shuffle, so a customer with a large share of all events does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.events import count_events, event_month, has_event_name
from tallyhouse.functions.numbers import rounded_ratio, sum_counts, sum_usd
from tallyhouse.operators.grouping import union_all
from tallyhouse.vocabulary import (
    CANCEL_INTENT,
    CHARGE_EVENTS,
    FEATURE_USED,
    INVOICE_CREATED,
    PAYMENT_ATTEMPTED,
    PAYMENT_FAILED,
    PAYMENT_SUCCEEDED,
    SESSION_STARTED,
    USAGE_EVENTS,
)

CUSTOMER_MONTH_KEYS = ("month", "customer_id")


def get_customer_events(
    billing: DataFrame, payments: DataFrame, product: DataFrame
) -> DataFrame:
    """Union the events that count as customer activity: invoices, charges and all product events.

    Event names are only recognised in their own log, so a ``payment_failed`` in the product log counts as activity
    but gets a null ``event_name``.
    """
    key_columns = [event_month(), "customer_id"]
    product_event_name = F.when(
        has_event_name(*USAGE_EVENTS, CANCEL_INTENT), F.col("event_name")
    ).alias("event_name")
    return union_all(
        [
            billing.filter(has_event_name(INVOICE_CREATED)).select(
                *key_columns, "event_name", "amount_usd"
            ),
            payments.filter(has_event_name(*CHARGE_EVENTS)).select(
                *key_columns, "event_name", "attempt_number"
            ),
            product.select(*key_columns, product_event_name),
        ]
    )


def activity_count_aggregates() -> list[Column]:
    """Return aggregate expressions for ``get_customer_events``.

    They count events rather than distinct ids, so they are additive across incremental loads.
    """
    return [
        sum_usd("amount_usd").alias("revenue_usd"),
        count_events(INVOICE_CREATED).alias("invoice_events"),
        count_events(PAYMENT_SUCCEEDED).alias("success_events"),
        count_events(PAYMENT_FAILED).alias("failure_events"),
        count_events(PAYMENT_ATTEMPTED).alias("attempt_events"),
        sum_counts("attempt_number", has_event_name(PAYMENT_ATTEMPTED)).alias(
            "attempt_number_sum"
        ),
        count_events(SESSION_STARTED).alias("sessions"),
        count_events(FEATURE_USED).alias("feature_actions"),
        count_events(CANCEL_INTENT).alias("cancel_intents"),
    ]


def customer_months(
    billing: DataFrame, payments: DataFrame, product: DataFrame
) -> DataFrame:
    """Compute ``activity_count_aggregates`` for every month in which a customer was active."""
    return (
        get_customer_events(billing, payments, product)
        .groupBy(*CUSTOMER_MONTH_KEYS)
        .agg(*activity_count_aggregates())
    )


def customer_360_columns() -> list[Column | str]:
    """Return the mart's columns, derived from ``customer_months``. The failure rate here is a percentage (0-100)."""
    outcome_count = F.col("success_events") + F.col("failure_events")
    avg_attempt_number = rounded_ratio(
        "attempt_number_sum", "attempt_events", precision=10
    )
    return [
        *CUSTOMER_MONTH_KEYS,
        "revenue_usd",
        F.col("success_events").alias("succeeded_invoices"),
        F.col("failure_events").alias("failed_invoices"),
        rounded_ratio(F.col("failure_events") * 100, outcome_count, precision=5).alias(
            "payment_failure_rate_pct"
        ),
        F.coalesce(avg_attempt_number, F.lit(1))
        .cast("decimal(10,2)")
        .alias("avg_attempt_number"),
        "sessions",
        "feature_actions",
        (F.col("cancel_intents") > 0).cast("int").alias("has_cancel_intent"),
    ]


def customer_360(
    billing: DataFrame, payments: DataFrame, product: DataFrame
) -> DataFrame:
    """Return revenue, payment health and engagement in one row per customer and month."""
    return customer_360_of(customer_months(billing, payments, product))


def customer_360_of(months: DataFrame) -> DataFrame:
    """Build the ``customer_360`` mart from the output of ``customer_months``."""
    return months.select(*customer_360_columns())


def engagement(product: DataFrame) -> DataFrame:
    """Sessions, feature use and cancel intent per customer and month, from a batch or a stream.

    A month with a cancel intent but no use has no row.
    """
    events = product.filter(has_event_name(*USAGE_EVENTS, CANCEL_INTENT))
    monthly_counts = events.groupBy(event_month(), "customer_id").agg(
        count_events(SESSION_STARTED).alias("sessions"),
        count_events(FEATURE_USED).alias("feature_actions"),
        count_events(CANCEL_INTENT).alias("cancel_intents"),
    )
    return engagement_of(monthly_counts)


def engagement_of(months: DataFrame) -> DataFrame:
    """Build the ``engagement`` mart from the output of ``customer_months``."""
    has_cancel_intent = (
        (F.col("cancel_intents") > 0).cast("int").alias("has_cancel_intent")
    )
    months_with_usage = months.filter(F.col("sessions") + F.col("feature_actions") > 0)
    return months_with_usage.select(
        *CUSTOMER_MONTH_KEYS, "sessions", "feature_actions", has_cancel_intent
    )


def get_churn_signal_events(
    payments: DataFrame, product: DataFrame, *columns: str
) -> DataFrame:
    """Payment failures and cancel intents, each from its own log, with their month and the given columns."""
    output_columns = [event_month(), "customer_id", "event_name", *columns]
    failures = payments.filter(has_event_name(PAYMENT_FAILED)).select(*output_columns)
    return failures.unionByName(
        product.filter(has_event_name(CANCEL_INTENT)).select(*output_columns)
    )


def failure_to_churn_signal(payments: DataFrame, product: DataFrame) -> DataFrame:
    """Customer-months with a payment failure or a cancel intent, flagged if they hold both in either order."""
    grouped = get_churn_signal_events(payments, product).groupBy(*CUSTOMER_MONTH_KEYS)
    counts = [
        count_events(PAYMENT_FAILED).alias("failure_events"),
        count_events(CANCEL_INTENT).alias("cancel_intents"),
    ]
    return churn_signal_of(grouped.agg(*counts))


def churn_signal_of(months: DataFrame) -> DataFrame:
    """Build the ``failure_to_churn_signal`` mart from the output of ``customer_months``."""
    has_failure = F.col("failure_events") > 0
    has_cancel_intent = F.col("cancel_intents") > 0
    return months.filter(has_failure | has_cancel_intent).select(
        *CUSTOMER_MONTH_KEYS,
        F.col("failure_events").alias("failed_invoices"),
        "cancel_intents",
        (has_failure & has_cancel_intent)
        .cast("int")
        .alias("failure_and_cancel_same_month"),
    )
