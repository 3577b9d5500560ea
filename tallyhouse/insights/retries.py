"""Retry outcomes and recovery rates for declined payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.events import (
    EVENT_ORDER_COLUMNS,
    has_event_name,
    normalise_failure_reason,
)
from tallyhouse.functions.numbers import ratio, sum_usd
from tallyhouse.functions.times import MICROS_PER_HOUR, hours_between, micros_between
from tallyhouse.marts.invoices import get_first_attempts
from tallyhouse.operators.grouping import first_per_key
from tallyhouse.operators.medians import compute_median_duration
from tallyhouse.session import materialize
from tallyhouse.vocabulary import FAILED, PAYMENT_ATTEMPTED, SUCCEEDED


def retry_funnel(payments: DataFrame) -> DataFrame:
    """Return invoice counts, outcomes and the average delay from failure to retry, per attempt number.

    Attempts are deduplicated by invoice and attempt number, keeping the earliest.
    """
    attempt_keys = ["invoice_id", "attempt_number"]
    attempts = payments.filter(has_event_name(PAYMENT_ATTEMPTED)).select(
        *attempt_keys, *EVENT_ORDER_COLUMNS, "status"
    )
    # Emit each attempt for its own step and as the previous step's retry. This avoids skew from partitioning by invoice.
    is_retry = F.col("steps_back") == 1
    funnel_steps = (
        first_per_key(attempts, attempt_keys, EVENT_ORDER_COLUMNS)
        .withColumn("steps_back", F.explode(F.lit([0, 1])))
        .groupBy(
            "invoice_id",
            (F.col("attempt_number").cast("long") - F.col("steps_back")).alias("step"),
        )
        .agg(
            F.max(F.when(~is_retry, F.col("event_ts"))).alias("attempt_ts"),
            F.max(F.when(is_retry, F.col("event_ts"))).alias("retry_ts"),
            F.bool_or(~is_retry & (F.col("status") == SUCCEEDED)).alias("succeeded"),
            F.bool_or(~is_retry & (F.col("status") == FAILED)).alias("failed"),
        )
        .filter(F.isnotnull("attempt_ts"))
    )
    hours_to_retry = F.when(F.col("failed"), hours_between("attempt_ts", "retry_ts"))
    return funnel_steps.groupBy(F.col("step").cast("int").alias("attempt_number")).agg(
        F.count("*").alias("invoices"),
        F.count_if("succeeded").alias("succeeded"),
        F.count_if("failed").alias("failed"),
        ratio(F.count_if("succeeded"), F.count("*")).alias("success_rate"),
        F.count(hours_to_retry).alias("retried"),
        F.avg(hours_to_retry).alias("avg_hours_to_retry"),
    )


def recovery_by_first_reason(payments: DataFrame) -> DataFrame:
    """Return the recovery rate and median recovery time of first-attempt declines, by initial failure reason."""
    declined_invoices = materialize(
        get_first_attempts(payments, "failure_reason", "amount_usd")
        .filter("declined")
        .select(
            normalise_failure_reason(F.col("failure_reason")).alias("first_reason"),
            "amount_usd",
            "paid",
            micros_between("first_attempt_ts", "paid_ts").alias("wait"),
        )
    )
    recovery_by_reason = declined_invoices.groupBy("first_reason").agg(
        F.count("*").alias("declined_invoices"),
        F.count_if("paid").alias("recovered_invoices"),
        ratio(F.count_if("paid"), F.count("*")).alias("recovery_rate"),
        sum_usd("amount_usd").alias("declined_usd"),
        sum_usd("amount_usd", F.col("paid")).alias("recovered_usd"),
    )
    return (
        recovery_by_reason.join(
            compute_median_duration(declined_invoices, ["first_reason"], "wait"),
            "first_reason",
            "left",
        )
        .withColumn("median_hours_to_recover", F.col("median_micros") / MICROS_PER_HOUR)
        .drop("median_micros")
    )
