"""Subscription lifecycle reports: state history, plan changes and churn signals before cancellation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.events import event_month, has_event_name
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.times import hours_between
from tallyhouse.marts.customers import get_churn_signal_events
from tallyhouse.operators.grouping import last_per_key
from tallyhouse.operators.running import with_totals_as_of, with_previous_row
from tallyhouse.schemas import AMOUNT_TOTAL
from tallyhouse.vocabulary import (
    CANCEL_INTENT,
    PAYMENT_FAILED,
    PLAN_CHANGED,
    SUBSCRIPTION_CANCELLED,
    SUBSCRIPTION_CREATED,
)


def subscription_history(billing_log: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each subscription's state and plan. The current row has no ``valid_to``.

    Each event overwrites the state and plan. On timestamp ties, cancellations take precedence over plan changes and
    plan changes over creations, then the highest event ID wins. Reads the raw log, as staging drops the new plan.
    """
    plan_by_event = {
        SUBSCRIPTION_CREATED: "plan_id",
        PLAN_CHANGED: "new_plan_id",
        SUBSCRIPTION_CANCELLED: F.lit(None),
    }
    events = billing_log.filter(
        has_event_name(*plan_by_event) & F.isnotnull("subscription_id")
    ).select(
        "subscription_id",
        F.col("event_ts").alias("valid_from"),
        F.array_position(F.lit(list(plan_by_event)), F.col("event_name")).alias("kind"),
        "event_id",
        "customer_id",
        F.when(has_event_name(SUBSCRIPTION_CANCELLED), "cancelled")
        .otherwise("active")
        .alias("state"),
        F.coalesce(
            *[
                F.when(has_event_name(name), F.upper(plan))
                for name, plan in plan_by_event.items()
            ]
        ).alias("plan_id"),
    )
    deduplicated = last_per_key(
        events, ["subscription_id", "valid_from"], ["kind", "event_id"]
    ).drop("kind", "event_id")
    state_changes = with_previous_row(
        deduplicated, ["subscription_id"], "valid_from", ["state", "plan_id"]
    ).filter("NOT (state <=> previous.state AND plan_id <=> previous.plan_id)")
    changes_with_sort_key = state_changes.drop("previous").withColumn(
        "age", -F.unix_micros("valid_from")
    )
    return with_previous_row(
        changes_with_sort_key, ["subscription_id"], "age", ["valid_from"]
    ).selectExpr(
        "subscription_id",
        "valid_from",
        "previous.valid_from AS valid_to",
        "customer_id",
        "state",
        "plan_id",
    )


def plan_change_flows(billing_log: DataFrame, prices: DataFrame) -> DataFrame:
    """Count plan changes per month and (old plan, new plan) pair, with their impact on monthly revenue at list price.

    Reads the raw log, as staging drops the old and new plan. The amount is null unless both plans have a list price.
    """
    plan_columns = [
        F.upper(column).alias(column) for column in ("old_plan_id", "new_plan_id")
    ]
    flows = (
        billing_log.filter(has_event_name(PLAN_CHANGED))
        .groupBy(event_month(), *plan_columns)
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    price_diff = F.col("new_price") - F.col("old_price")
    direction = (
        F.when(price_diff > 0, "upgrade")
        .when(price_diff < 0, "downgrade")
        .when(price_diff == 0, "level")
        .otherwise("unpriced")
    )
    return (
        flows.join(prices.toDF("old_plan_id", "old_price"), "old_plan_id", "left")
        .join(prices.toDF("new_plan_id", "new_price"), "new_plan_id", "left")
        .select(
            *flows.columns,
            direction.alias("direction"),
            (price_diff * F.col("changes"))
            .cast(AMOUNT_TOTAL)
            .alias("list_price_change_usd"),
        )
    )


def summarise_cancellation_warnings(
    billing: DataFrame, payments: DataFrame, product: DataFrame, days: int = 60
) -> DataFrame:
    """Per month: how many cancellations came within ``days`` of a payment failure or a cancel intent of the customer.

    It shows how much churn the two signs can catch at all, and how many days the later of them left to act.
    """
    cancellations = billing.filter(has_event_name(SUBSCRIPTION_CANCELLED)).select(
        "event_id", "customer_id", "event_ts"
    )
    signal_timestamps = {
        name: F.when(has_event_name(name), F.col("event_ts"))
        for name in (PAYMENT_FAILED, CANCEL_INTENT)
    }
    signals = get_churn_signal_events(
        payments, product, "event_id", "event_ts"
    ).withColumns(signal_timestamps)
    cancellations_with_signals = with_totals_as_of(
        cancellations,
        signals,
        ["customer_id"],
        "event_ts",
        [],
        list(signal_timestamps),
        inclusive=True,
    )

    days_since_failure, days_since_intent = [
        hours_between(name, "event_ts") / 24 for name in signal_timestamps
    ]
    days_since_signal = F.least(days_since_failure, days_since_intent)
    return cancellations_with_signals.groupBy(event_month()).agg(
        F.count("*").alias("cancellations"),
        F.count_if(days_since_failure <= days).alias("after_failure"),
        F.count_if(days_since_intent <= days).alias("after_cancel_intent"),
        ratio(F.count_if(days_since_signal <= days), F.count("*")).alias(
            "warned_share"
        ),
        F.avg(F.when(days_since_signal <= days, days_since_signal)).alias(
            "avg_days_of_warning"
        ),
    )
