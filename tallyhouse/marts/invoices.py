"""Invoice-level facts for marts and reports, derived from the staged billing and payment logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.events import (
    EVENT_ORDER_COLUMNS,
    count_events,
    event_month,
    gateway_failure_reason,
    has_event_name,
)
from tallyhouse.operators.grouping import first_per_key, last_per_key
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.vocabulary import (
    CHARGE_EVENTS,
    FAILED,
    INVOICE_CREATED,
    PAYMENT_ATTEMPTED,
    PAYMENT_FAILED,
    PAYMENT_SUCCEEDED,
)


def get_billed_events(billing: DataFrame) -> DataFrame:
    """Return all ``invoice_created`` events with their ``month``. Revenue counts these rows, including duplicates."""
    return billing.filter(has_event_name(INVOICE_CREATED)).select("*", event_month())


def issued_invoices(billing: DataFrame, *columns: str) -> DataFrame:
    """Return one row per invoice id, with ``event_ts`` and the given columns from its earliest creation event."""
    created_events = billing.filter(
        has_event_name(INVOICE_CREATED) & F.col("invoice_id").isNotNull()
    )
    earliest_events = first_per_key(
        created_events.select("invoice_id", *EVENT_ORDER_COLUMNS, *columns),
        ["invoice_id"],
        EVENT_ORDER_COLUMNS,
    )
    return earliest_events.drop("event_id")


def max_attempt_number() -> Column:
    """Return an aggregate for the highest ``attempt_number`` among attempt events, or null if there are none."""
    return F.max(F.when(has_event_name(PAYMENT_ATTEMPTED), F.col("attempt_number")))


def first_event_ts(*event_names: str) -> Column:
    """Return an aggregate for the earliest timestamp among the named events, or null if there are none."""
    return F.min(F.when(has_event_name(*event_names), F.col("event_ts")))


def aggregate_payments_by_invoice(
    payments: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate the full payment history into one row per invoice with an attempt or a terminal event.

    ``paid`` and ``failed`` are independent: an invoice can fail and be paid later. Spark prunes the aggregates that a
    caller does not use.
    """
    charges = payments.filter(has_event_name(*CHARGE_EVENTS))
    per_invoice = charges.groupBy("invoice_id").agg(
        count_events(PAYMENT_ATTEMPTED).alias("attempt_events"),
        max_attempt_number().alias("max_attempts"),
        first_event_ts(PAYMENT_ATTEMPTED).alias("first_attempt_ts"),
        first_event_ts(PAYMENT_FAILED).alias("first_failed_ts"),
        first_event_ts(PAYMENT_SUCCEEDED).alias("paid_ts"),
        *extra_aggregates,
    )
    return per_invoice.withColumns(
        {"paid": F.isnotnull("paid_ts"), "failed": F.isnotnull("first_failed_ts")}
    )


def invoice_outcomes(payments: DataFrame) -> DataFrame:
    """Return one fact row per invoice with its attempts, key timestamps and outcome (paid, lost, mixed or open)."""
    paid, failed = F.col("paid"), F.col("failed")
    outcome = (
        F.when(paid & failed, "mixed")
        .when(paid, "paid")
        .when(failed, "lost")
        .otherwise("open")
    )
    return (
        aggregate_payments_by_invoice(payments)
        .withColumn("outcome", outcome)
        .drop("paid", "failed")
    )


def aggregate_payments_by_invoice_month(payments: DataFrame) -> DataFrame:
    """Return the highest attempt number and the ``paid`` and ``failed`` flags per invoice and event month."""
    grouped = payments.filter(has_event_name(*CHARGE_EVENTS)).groupBy(
        "invoice_id", event_month()
    )
    return grouped.agg(
        max_attempt_number().alias("max_attempts"),
        F.bool_or(has_event_name(PAYMENT_SUCCEEDED)).alias("paid"),
        F.bool_or(has_event_name(PAYMENT_FAILED)).alias("failed"),
    )


def lost_invoices(payments: DataFrame) -> DataFrame:
    """Return invoices that failed and were never paid, each with the gateway's reason for its latest failure."""
    failures = payments.filter(has_event_name(PAYMENT_FAILED)).select(
        "invoice_id", *EVENT_ORDER_COLUMNS, gateway_failure_reason()
    )
    paid_ids = (
        payments.filter(has_event_name(PAYMENT_SUCCEEDED))
        .select("invoice_id")
        .distinct()
    )
    return (
        last_per_key(failures, ["invoice_id"], EVENT_ORDER_COLUMNS)
        .drop(*EVENT_ORDER_COLUMNS)
        .join(paid_ids, "invoice_id", "left_anti")
    )


def get_first_attempts(payments: DataFrame, *columns: str) -> DataFrame:
    """Extend ``aggregate_payments_by_invoice`` with the given columns and a ``declined`` flag for the first attempt."""
    attempt = F.when(
        has_event_name(PAYMENT_ATTEMPTED),
        F.struct(*EVENT_ORDER_COLUMNS, "status", *columns),
    )
    invoices = aggregate_payments_by_invoice(payments, F.min(attempt).alias("attempt"))
    declined = F.col("attempt.status").eqNullSafe(FAILED).alias("declined")
    return invoices.select(
        "*", declined, *[f"attempt.{column}" for column in columns]
    ).drop("attempt")


def join_invoices(billed_events: DataFrame, invoices: DataFrame, how: str) -> DataFrame:
    """Join billed events to a lookup with one row per invoice, salting the join key against hot or null ids."""
    return salted_lookup_join(
        billed_events, invoices, ["invoice_id"], how, spread_by="event_id"
    )


def get_settled_billed_events(
    billed_events: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return billed events whose invoice has a terminal event, joined to ``aggregate_payments_by_invoice``."""
    return join_invoices(
        billed_events,
        aggregate_payments_by_invoice(payments).filter("paid OR failed"),
        "inner",
    )


def get_lost_billed_events(billed_events: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the billed events for ``lost_invoices``, with their ``failure_reason``."""
    return join_invoices(billed_events, lost_invoices(payments), "inner")
