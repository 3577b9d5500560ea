"""Derive billing and payment events from subscriptions and invoices.

Event IDs are derived deterministically from entity IDs, so reruns produce the same IDs and the event log can
deduplicate them. The event builders expect rows returned by ``get_loadable_rows``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities.cleaning import repair_invoice_outcomes
from tallyhouse.functions.identifiers import hashed_id
from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.functions.payloads import to_payload
from tallyhouse.functions.times import add_hours, utc_midnight
from tallyhouse.operators.grouping import first_per_key
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.schemas import (
    BILLING_LOG,
    ENTITY_SCHEMAS,
    PAYMENT_LOG,
    PRODUCT_LOG,
    EventLog,
)
from tallyhouse.vocabulary import (
    FAILED,
    INVOICE_CREATED,
    PAYMENT_ATTEMPTED,
    PAYMENT_FAILED,
    PAYMENT_SUCCEEDED,
    SUBSCRIPTION_CREATED,
    SUCCEEDED,
    UNKNOWN_REASON,
)

# Envelope metadata for loaded events.
EVENT_VERSION = 1
ENVIRONMENT = "prod"
SOURCE_SYSTEMS = {
    BILLING_LOG.name: "billing_system",
    PAYMENT_LOG.name: "payment_gateway",
    PRODUCT_LOG.name: "product_app",
}

HOURS_BETWEEN_ATTEMPTS = 2

# Columns that must be non-null to derive events from a row. The first column is the primary key.
SUBSCRIPTION_REQUIRED_COLUMNS = ("subscription_id", "customer_id", "start_date")
INVOICE_REQUIRED_COLUMNS = (
    "invoice_id",
    "subscription_id",
    "customer_id",
    "invoice_date",
)
CHARGE_REQUIRED_COLUMNS = (*INVOICE_REQUIRED_COLUMNS, "amount_usd")


def get_loadable_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Drop incomplete rows and deduplicate by ID. The result is deterministic even if rows with the same ID differ."""
    return first_per_key(
        df.dropna(subset=list(required_columns)), required_columns[:1], order=()
    )


def get_incomplete_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any required column, listing those columns in ``missing``."""
    missing = F.array_compact(
        F.array(*[F.when(F.isnull(column), column) for column in required_columns])
    )
    return df.withColumn("missing", missing).filter(F.size("missing") > 0)


def subscription_events(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one ``subscription_created`` event per subscription, with customer channel and country in the payload."""
    customer_lookup = first_per_key(
        customers.select("customer_id", "channel", "country"), ["customer_id"], order=()
    )
    df = salted_lookup_join(
        subscriptions,
        customer_lookup,
        ["customer_id"],
        "left",
        spread_by="subscription_id",
    )
    payload = to_payload(
        "subscription_id", "customer_id", "plan_id", "start_date", "channel", "country"
    )
    return to_event_schema(
        df,
        BILLING_LOG,
        SUBSCRIPTION_CREATED,
        ["subscription_id"],
        utc_midnight("start_date"),
        payload,
    )


def invoice_events(invoices: DataFrame) -> DataFrame:
    """Build one ``invoice_created`` event per invoice, with the full raw row as the payload."""
    df = invoices.withColumn("attempts", nan_to_null("attempts"))
    payload = to_payload(*ENTITY_SCHEMAS["invoices"].names)
    return to_event_schema(
        df,
        BILLING_LOG,
        INVOICE_CREATED,
        ["invoice_id"],
        utc_midnight("invoice_date"),
        payload,
    )


def payment_attempt_events(invoices: DataFrame) -> DataFrame:
    """Build one ``payment_attempted`` event per attempt. Only the last attempt of a paid invoice succeeds."""
    succeeded = (F.col("final_status") == SUCCEEDED) & (
        F.col("attempt_number") == F.col("attempts")
    )
    df = (
        _build_charges(invoices)
        .withColumn("attempt_number", F.explode(F.sequence(F.lit(1), "attempts")))
        .withColumn("status", F.when(succeeded, SUCCEEDED).otherwise(FAILED))
        .withColumn(
            "failure_reason",
            F.when(~succeeded, F.coalesce("failure_reason", F.lit(UNKNOWN_REASON))),
        )
    )
    payload = _build_charge_payload(
        "attempt_number", F.col("status").alias("attempt_status")
    )
    return to_event_schema(
        df,
        PAYMENT_LOG,
        PAYMENT_ATTEMPTED,
        ["invoice_id", "attempt_number"],
        _attempt_timestamp(),
        payload,
    )


def payment_terminal_events(invoices: DataFrame) -> DataFrame:
    """Build one ``payment_succeeded`` or ``payment_failed`` event per invoice, timestamped at its last attempt."""
    df = _build_charges(invoices).withColumns(
        {"attempt_number": F.col("attempts"), "status": F.col("final_status")}
    )
    event_name = F.when(F.col("status") == FAILED, PAYMENT_FAILED).otherwise(
        PAYMENT_SUCCEEDED
    )
    payload = _build_charge_payload("attempts", "final_status")
    return to_event_schema(
        df, PAYMENT_LOG, event_name, ["invoice_id"], _attempt_timestamp(), payload
    )


def _build_charges(invoices: DataFrame) -> DataFrame:
    return repair_invoice_outcomes(invoices).withColumn(
        "payment_id", hashed_id("PAY-", F.col("invoice_id"))
    )


def _attempt_timestamp() -> Column:
    return add_hours(
        utc_midnight("invoice_date"), F.col("attempt_number") * HOURS_BETWEEN_ATTEMPTS
    )


def _build_charge_payload(*outcome_columns: Column | str) -> Column:
    return to_payload(
        "invoice_id", "payment_id", "amount_usd", "failure_reason", *outcome_columns
    )


def to_event_schema(
    df: DataFrame,
    log: EventLog,
    event_name: Column | str,
    key_columns: Sequence[str],
    event_ts: Column,
    payload: Column,
) -> DataFrame:
    """Add the event envelope and conform to the log's schema. Shared columns are kept and missing ones are null."""
    events = df.withColumns(
        {
            "event_id": hashed_id("EVT-", F.lit(event_name), *map(F.col, key_columns)),
            "event_ts": event_ts,
            "event_name": F.lit(event_name),
            "event_version": F.lit(EVENT_VERSION),
            "source_system": F.lit(SOURCE_SYSTEMS[log.name]),
            "environment": F.lit(ENVIRONMENT),
            "raw_payload": payload,
        }
    )
    existing_columns = set(events.columns)
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in log.event_fields
        if field.name not in existing_columns
    }
    return events.withColumns(missing_columns).select(*log.event_columns)
