"""Payment marts. Despite its name, ``failure_rate_pct`` is an unrounded fraction from 0 to 1 in all three."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.events import (
    event_month,
    gateway_failure_reason,
    has_event_name,
)
from tallyhouse.functions.numbers import ratio, rounded_ratio, sum_counts
from tallyhouse.marts.invoices import (
    get_billed_events,
    aggregate_payments_by_invoice_month,
    get_settled_billed_events,
)
from tallyhouse.vocabulary import PAYMENT_FAILED, TERMINAL_EVENTS


def aggregate_reliability_counts(invoices: DataFrame, *keys: str) -> DataFrame:
    """Aggregate settled invoices into counts that can be added or subtracted across incremental loads."""
    return invoices.groupBy(*keys).agg(
        F.count("*").alias("invoices"),
        F.count_if("paid").alias("succeeded_invoices"),
        F.count_if("failed").alias("failed_invoices"),
        F.count("max_attempts").alias("attempted_invoices"),
        sum_counts("max_attempts").alias("attempts"),
    )


def mean_attempts() -> Column:
    """Return the mean ``max_attempts`` of attempted invoices, from the output of ``aggregate_reliability_counts``."""
    return rounded_ratio("attempts", "attempted_invoices", precision=10)


def compute_reliability_measures(counts: DataFrame) -> DataFrame:
    """Compute the failure rate and mean attempts from the output of ``aggregate_reliability_counts``."""
    measures = {
        "failure_rate_pct": ratio("failed_invoices", "invoices"),
        "avg_attempts": mean_attempts(),
    }
    return counts.withColumns(measures).drop("attempts", "attempted_invoices")


def payment_reliability(payments: DataFrame) -> DataFrame:
    """Aggregate payment outcomes and mean attempts by outcome month.

    An invoice counts in every month in which it has a terminal event, and can count as both paid and failed. Its
    attempt count covers its full history.
    """
    # Each window partition has at most one row per calendar month, however many events the invoice has.
    all_time_attempts = F.max("max_attempts").over(Window.partitionBy("invoice_id"))
    settled = (
        aggregate_payments_by_invoice_month(payments)
        .withColumn("max_attempts", all_time_attempts)
        .filter("paid OR failed")
    )
    return compute_reliability_measures(aggregate_reliability_counts(settled, "month"))


def aggregate_plan_reliability_counts(
    billing: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute reliability counts per invoice month and plan, excluding unsettled invoices and those without a plan."""
    billed_events = get_billed_events(billing).dropna(subset=["invoice_id", "plan_id"])
    return aggregate_reliability_counts(
        get_settled_billed_events(billed_events, payments), "month", "plan_id"
    )


def payment_reliability_by_plan(billing: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payment outcomes and mean attempts by invoice creation month and plan."""
    return compute_reliability_measures(
        aggregate_plan_reliability_counts(billing, payments)
    )


def count_failed_invoices_by_reason(payments: DataFrame) -> DataFrame:
    """Count distinct failed invoices per month and reason. An invoice can count under multiple months or reasons."""
    failures = payments.filter(has_event_name(PAYMENT_FAILED)).groupBy(
        event_month(), gateway_failure_reason()
    )
    return failures.agg(F.count_distinct("invoice_id").alias("failed_invoices"))


def failure_reason_monthly(payments: DataFrame) -> DataFrame:
    """Return failed invoices per month and reason, as a share of all invoices settled that month."""
    settled_by_month = payments.filter(has_event_name(*TERMINAL_EVENTS)).groupBy(
        event_month()
    )
    # Small enough to broadcast: one row per calendar month.
    monthly_totals = F.broadcast(
        settled_by_month.agg(F.count_distinct("invoice_id").alias("total_invoices"))
    )
    return (
        count_failed_invoices_by_reason(payments)
        .join(monthly_totals, "month")
        .withColumn("failure_rate_pct", ratio("failed_invoices", "total_invoices"))
        .withColumnRenamed("month", "month_start")
    )
