"""Reports that relate a customer's payment and product events over time without a many-to-many join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.events import EVENT_ORDER_COLUMNS, has_event_name
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.times import add_hours, hours_between, utc_date
from tallyhouse.operators.grouping import first_per_key
from tallyhouse.operators.running import with_totals_as_of
from tallyhouse.vocabulary import (
    CANCEL_INTENT,
    PAYMENT_FAILED,
    SESSION_STARTED,
    SUBSCRIPTION_CREATED,
)


def compute_failure_to_cancel_lead_time(
    payments: DataFrame, product: DataFrame
) -> DataFrame:
    """Each cancel intent with the customer's payment failures up to then, and the warning that the latest gave."""
    intents = product.filter(has_event_name(CANCEL_INTENT)).select(
        "event_id", "customer_id", "event_ts"
    )
    failures = payments.filter(has_event_name(PAYMENT_FAILED)).select(
        "customer_id",
        "event_ts",
        F.lit(1).alias("failures"),
        F.struct(*EVENT_ORDER_COLUMNS, "invoice_id").alias("latest"),
    )
    intents_with_failures = with_totals_as_of(
        intents,
        failures,
        ["customer_id"],
        "event_ts",
        ["failures"],
        ["latest"],
        inclusive=True,
    )
    return intents_with_failures.select(
        F.col("event_id").alias("cancel_event_id"),
        "customer_id",
        F.col("event_ts").alias("cancel_ts"),
        F.col("failures").alias("prior_failures"),
        F.col("latest.invoice_id").alias("failed_invoice_id"),
        F.col("latest.event_ts").alias("failure_ts"),
        hours_between("latest.event_ts", "event_ts").alias("lead_hours"),
    )


def count_sessions_around_failure(
    payments: DataFrame, product: DataFrame, days: int = 30
) -> DataFrame:
    """Count the customer's sessions in the ``days`` before and after each failed invoice's first failure.

    Counts are differences between the running session totals at the window start, the failure and the window end.
    ``fully_observed`` indicates whether the product log covers both periods.
    """
    hours = days * 24
    failures = payments.filter(has_event_name(PAYMENT_FAILED)).select(
        "invoice_id", "customer_id", *EVENT_ORDER_COLUMNS
    )
    as_of_points = (
        first_per_key(failures, ["invoice_id"], EVENT_ORDER_COLUMNS)
        .select(
            "invoice_id",
            "customer_id",
            "event_ts",
            F.explode(F.lit([-hours, 0, hours])).alias("shift"),
        )
        .withColumn("event_ts", add_hours("event_ts", F.col("shift")))
    )
    sessions = product.filter(has_event_name(SESSION_STARTED)).select(
        "customer_id", *EVENT_ORDER_COLUMNS, F.lit(1).alias("sessions")
    )
    at_failure = F.col("shift") == 0
    session_counts = (
        with_totals_as_of(
            as_of_points, sessions, ["customer_id"], "event_ts", ["sessions"]
        )
        .groupBy("invoice_id", "customer_id")
        .agg(
            F.max(F.when(at_failure, F.col("event_ts"))).alias("failure_ts"),
            (F.max(F.when(at_failure, F.col("sessions"))) - F.min("sessions")).alias(
                "sessions_before"
            ),
            (F.max("sessions") - F.max(F.when(at_failure, F.col("sessions")))).alias(
                "sessions_after"
            ),
        )
    )
    min_event_ts = product.agg(F.min("event_ts")).scalar()
    max_event_ts = product.agg(F.max("event_ts")).scalar()
    return session_counts.select(
        "*",
        (F.col("sessions_after") - F.col("sessions_before")).alias("session_change"),
        F.col("failure_ts")
        .between(add_hours(min_event_ts, hours), add_hours(max_event_ts, -hours))
        .eqNullSafe(True)
        .alias("fully_observed"),
    )


def cancel_intent_survival(billing: DataFrame, product: DataFrame) -> DataFrame:
    """Per plan, the Kaplan-Meier curve of the days from a customer's first subscription to their first cancel intent.

    Customers who have shown none yet count as at risk until the latest event in either log.
    """
    subscriptions = billing.filter(has_event_name(SUBSCRIPTION_CREATED)).select(
        "customer_id", *EVENT_ORDER_COLUMNS, "plan_id"
    )
    first_subscriptions = first_per_key(
        subscriptions, ["customer_id"], EVENT_ORDER_COLUMNS
    ).withColumnRenamed("event_ts", "entry_ts")
    # Pre-aggregate to one row per customer and day, which is enough to find the exit date and limits join fan-out.
    intent_days = (
        product.filter(has_event_name(CANCEL_INTENT))
        .groupBy("customer_id", utc_date("event_ts").alias("intent_date"))
        .agg(F.max("event_ts").alias("last_intent_ts"))
    )
    observation_periods = (
        first_subscriptions.join(intent_days, "customer_id", "left")
        .groupBy("customer_id", "plan_id", "entry_ts")
        .agg(
            F.min(
                F.when(
                    F.col("last_intent_ts") >= F.col("entry_ts"), F.col("intent_date")
                )
            ).alias("exit_date")
        )
    )
    censor_date = (
        billing.select("event_ts")
        .union(product.select("event_ts"))
        .agg(utc_date(F.max("event_ts")))
        .scalar()
    )
    tenure_counts = (
        observation_periods.withColumn(
            "tenure_days",
            F.datediff(F.coalesce("exit_date", censor_date), utc_date("entry_ts")),
        )
        .groupBy("plan_id", "tenure_days")
        .agg(F.count("*").alias("customers"), F.count("exit_date").alias("exits"))
    )
    plan_window = Window.partitionBy("plan_id")
    return (
        tenure_counts.withColumn(
            "at_risk",
            F.sum("customers").over(plan_window.orderBy(F.desc("tenure_days"))),
        )
        .filter("exits > 0")
        .withColumn(
            "survival",
            F.product(1 - ratio("exits", "at_risk")).over(
                plan_window.orderBy("tenure_days")
            ),
        )
        .select("plan_id", "tenure_days", "at_risk", "exits", "survival")
    )
