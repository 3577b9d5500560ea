"""Payment failure analysis by time, segment and reason."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.events import has_event_name
from tallyhouse.functions.numbers import ratio, sum_usd
from tallyhouse.functions.times import utc_date
from tallyhouse.marts.invoices import (
    get_billed_events,
    issued_invoices,
    get_settled_billed_events,
)
from tallyhouse.marts.reliability import count_failed_invoices_by_reason
from tallyhouse.operators.monthly import value_at_month_offset
from tallyhouse.operators.running import with_running_totals
from tallyhouse.vocabulary import FAILED, PAYMENT_ATTEMPTED, PAYMENT_FAILED


def reliability_trend(reliability: DataFrame) -> DataFrame:
    """Return the ``payment_reliability`` mart's failure rate and average attempts, with month-over-month changes."""
    rate_column = "failure_rate_pct"
    attempts_column = "avg_attempts"
    return reliability.select(
        "month",
        rate_column,
        attempts_column,
        (F.col(rate_column) - value_at_month_offset(rate_column, -1)).alias(
            "failure_rate_change"
        ),
        (F.col(attempts_column) - value_at_month_offset(attempts_column, -1))
        .cast("decimal(10,2)")
        .alias("avg_attempts_change"),
    )


def failure_rate_by_plan(reliability_by_plan: DataFrame) -> DataFrame:
    """Return each plan's failure rate (from mart totals, not averaged rates) and worst month (earliest on ties)."""
    invoice_count = F.sum("invoices")
    failed_count = F.sum("failed_invoices")
    return reliability_by_plan.groupBy("plan_id").agg(
        invoice_count.alias("invoices"),
        failed_count.alias("failed_invoices"),
        ratio(failed_count, invoice_count).alias("failure_rate"),
        F.min_by("month", F.struct(-F.col("failure_rate_pct"), "month")).alias(
            "worst_month"
        ),
        F.max("failure_rate_pct").alias("worst_month_rate"),
    )


def failure_reason_breakdown(payments: DataFrame) -> DataFrame:
    """Return the count and share of failed invoices per reason. An invoice counts once per month in which it failed."""
    return compute_failure_reason_shares(count_failed_invoices_by_reason(payments))


def compute_failure_reason_shares(monthly_failures: DataFrame) -> DataFrame:
    """Sum monthly ``failed_invoices`` by reason and compute each reason's share of the total."""
    reason_totals = monthly_failures.groupBy("failure_reason").agg(
        F.sum("failed_invoices").alias("failed_invoices")
    )
    return reason_totals.withColumn(
        "failure_share",
        ratio("failed_invoices", reason_totals.agg(F.sum("failed_invoices")).scalar()),
    )


def failure_rate_by_segment(
    billing: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute failure rates by plan, country and channel, including all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: plan (4), country (2) and channel (1). Each customer has
    one country and one channel, so pre-aggregating by customer avoids a distinct count of affected customers.
    """
    customer_totals = (
        get_settled_billed_events(get_billed_events(billing), payments)
        .groupingSets(
            [["customer_id", "plan_id"], ["customer_id"]], "customer_id", "plan_id"
        )
        .agg(
            F.grouping("plan_id").alias("all_plans"),
            F.count("*").alias("rows"),
            F.count_if("failed").alias("failed"),
        )
    )
    customer_segments = customers.select(
        "customer_id",
        F.upper("country").alias("country"),
        F.lower("channel").alias("channel"),
    )
    plan_columns = ["all_plans", "plan_id"]
    grouping_sets = [
        [*plan_columns, "country", "channel"],
        [*plan_columns, "country"],
        [*plan_columns, "channel"],
        plan_columns,
    ]
    rollup_level = (
        F.col("all_plans") * 4 + F.grouping("country") * 2 + F.grouping("channel")
    )
    measures = {
        "invoices": F.sum("rows"),
        "failed_invoices": F.sum("failed"),
        "affected_customers": F.count_if(F.col("failed") > 0),
        "failure_rate": ratio(F.sum("failed"), F.sum("rows")),
    }
    return (
        customer_totals.join(customer_segments, "customer_id", "left")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            rollup_level.cast("int").alias("rollup_level"),
            *[measure.alias(name) for name, measure in measures.items()]
        )
        .select("rollup_level", "plan_id", "country", "channel", *measures)
    )


def failure_spike_days(
    payments: DataFrame, baseline_days: int = 28, spike_z_score: float = 3.0
) -> DataFrame:
    """Flag spikes in daily first-attempt failures by z-score against the preceding calendar days' failure rate."""
    daily_attempts = (
        payments.filter(
            has_event_name(PAYMENT_ATTEMPTED) & (F.col("attempt_number") == 1)
        )
        .groupBy(utc_date("event_ts").alias("attempt_date"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status") == FAILED).alias("failed_attempts"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    baseline_window = Window.orderBy(F.unix_date("attempt_date")).rangeBetween(
        -baseline_days, -1
    )
    expected_failures = F.col("attempts") * F.col("baseline_rate")
    z_score = ratio(
        F.col("failed_attempts") - expected_failures,
        F.sqrt(expected_failures * (1 - F.col("baseline_rate"))),
    )
    return (
        daily_attempts.withColumn(
            "baseline_rate",
            ratio(
                F.sum("failed_attempts").over(baseline_window),
                F.sum("attempts").over(baseline_window),
            ),
        )
        .withColumn("z_score", F.round(z_score, 6))
        .withColumn(
            "is_spike", F.coalesce(F.col("z_score") > spike_z_score, F.lit(False))
        )
    )


def failure_streaks(
    billing: DataFrame, payments: DataFrame, min_length: int = 2
) -> DataFrame:
    """Find streaks of consecutive failed invoices per subscription, including invoices that were paid later."""
    failed_invoices = (
        payments.filter(has_event_name(PAYMENT_FAILED))
        .select("invoice_id")
        .distinct()
        .withColumn("mark", F.lit(True))
    )
    invoices = issued_invoices(billing, "subscription_id", "amount_usd").dropna(
        subset=["subscription_id"]
    )
    is_failed = F.isnotnull("mark")
    streak_end_flag = (~is_failed).cast("long")
    flagged_invoices = invoices.join(failed_invoices, "invoice_id", "left")
    with_streak_ends = with_running_totals(
        flagged_invoices,
        ["subscription_id"],
        ["event_ts", "invoice_id"],
        {"ends": streak_end_flag},
    )
    # Gaps and islands: each group is a streak plus the non-failed invoice that ends it. Without one, it is ongoing.
    first_failure = F.min(F.when(is_failed, F.struct("event_ts", "invoice_id")))
    streaks = with_streak_ends.groupBy(
        "subscription_id", (F.col("ends") - streak_end_flag).alias("run")
    ).agg(
        first_failure["invoice_id"].alias("first_invoice_id"),
        first_failure["event_ts"].alias("first_invoice_ts"),
        F.max(F.when(is_failed, F.col("event_ts"))).alias("last_invoice_ts"),
        F.count_if(is_failed).alias("streak_length"),
        sum_usd("amount_usd", is_failed).alias("failed_usd"),
        F.bool_and(is_failed).alias("is_current"),
    )
    return streaks.filter(F.col("streak_length") >= min_length).drop("run")
