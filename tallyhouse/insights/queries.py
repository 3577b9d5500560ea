"""Entry points for running business reports against a data directory.

Reports based on a mart read its latest build if the directory has one. The others are computed from the logs.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.insights import (
    failures,
    leakage,
    lifecycle,
    retries,
    revenue,
    risk,
    timelines,
    usage,
)
from tallyhouse.marts.staging import StagedLogs
from tallyhouse.marts.warehouse import PLAN_MONTH_KEYS, read_mart
from tallyhouse.session import create_work_folder
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.versioned import VersionedTable


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures: revenue, paying customers, failure rate, mean attempts and cancel intent rate."""
    logs = StagedLogs(spark, data_dir)
    return revenue.executive_kpis(logs.billing, logs.payments, logs.product)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly billed revenue and its month-over-month growth."""
    return revenue.revenue_trend(StagedLogs(spark, data_dir).billing)


def revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's share of monthly revenue and its month-over-month revenue change."""
    return revenue.revenue_by_plan(StagedLogs(spark, data_dir).billing)


def revenue_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend and volatility of each plan's monthly revenue."""
    return revenue.revenue_volatility(StagedLogs(spark, data_dir).billing)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's revenue change by new, returning, expanding, contracting and lapsed customers."""
    return revenue.build_revenue_bridge(StagedLogs(spark, data_dir).billing)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first billed month."""
    return revenue.cohort_retention(StagedLogs(spark, data_dir).billing)


def retry_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly billed revenue into paid on the first attempt, paid after retries, lost and still open."""
    logs = StagedLogs(spark, data_dir)
    return leakage.split_revenue_by_retry_outcome(logs.billing, logs.payments)


def growth_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute growth in collected revenue to customer count, spend, first-attempt success and retries."""
    logs = StagedLogs(spark, data_dir)
    return leakage.attribute_revenue_growth(logs.billing, logs.payments)


def recoverable_revenue(
    spark: SparkSession, data_dir: str, recovery_rate: float = 1.0
) -> DataFrame:
    """Estimate the revenue recoverable from lost invoices, per month and plan."""
    logs = StagedLogs(spark, data_dir)
    return leakage.recoverable_revenue(logs.billing, logs.payments, recovery_rate)


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end receivables by aging bucket, with the amount that was paid later."""
    logs = StagedLogs(spark, data_dir)
    return leakage.receivables_aging(logs.billing, logs.payments)


def fix_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (plan, failure reason) pairs by lost revenue to prioritise fixes."""
    logs = StagedLogs(spark, data_dir)
    return leakage.rank_revenue_losses(logs.billing, logs.payments)


def realized_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice file's billed revenue net of failures, chargebacks and refunds."""
    return leakage.realized_revenue(read_table(spark, data_dir, "invoices"))


def reliability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether payment failures and retries are increasing, month on month."""
    return failures.reliability_trend(read_mart(spark, data_dir, "payment_reliability"))


def failure_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan's overall payment failure rate, and its worst month."""
    return failures.failure_rate_by_plan(
        read_mart(spark, data_dir, "payment_reliability_by_plan")
    )


def failure_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """All payment failures by the reason that the gateway gave."""
    return failures.failure_reason_breakdown(StagedLogs(spark, data_dir).payments)


def failure_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure rates by plan, country and channel with all subtotals, for root cause analysis."""
    logs = StagedLogs(spark, data_dir)
    return failures.failure_rate_by_segment(
        logs.billing, logs.payments, read_table(spark, data_dir, "customers")
    )


def failure_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily first-attempt failures, flagging spikes against the trailing four-week baseline."""
    return failures.failure_spike_days(StagedLogs(spark, data_dir).payments)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions with consecutive failed invoices, an early signal of involuntary churn."""
    logs = StagedLogs(spark, data_dir)
    return failures.failure_streaks(logs.billing, logs.payments)


def retry_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment outcomes and the average retry delay per attempt number."""
    return retries.retry_funnel(StagedLogs(spark, data_dir).payments)


def recovery_by_first_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery rate of invoices declined on the first attempt, by initial failure reason."""
    return retries.recovery_by_first_reason(StagedLogs(spark, data_dir).payments)


def customer_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer-month as high, medium or low risk, with the associated revenue."""
    return risk.customer_risk_segments(read_mart(spark, data_dir, "customer_360"))


def highest_risk_customers(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` highest-risk customers to prioritise for retention outreach."""
    return risk.highest_risk_customers(
        read_mart(spark, data_dir, "customer_360"), top_n
    )


def engagement_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether use drops in the month after a payment failure."""
    return risk.engagement_after_failure(read_mart(spark, data_dir, "customer_360"))


def failure_cancel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly payment failures and cancel intents go together within a month."""
    return risk.failure_cancel_correlation(read_mart(spark, data_dir, "customer_360"))


def risk_state_outlook(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Forecast the number of customers in each risk state over the coming months."""
    return risk.forecast_risk_states(read_mart(spark, data_dir, "customer_360"), months)


def failure_to_cancel_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancel intent with the customer's latest earlier payment failure and the hours between them."""
    logs = StagedLogs(spark, data_dir)
    return timelines.compute_failure_to_cancel_lead_time(logs.payments, logs.product)


def sessions_around_failure(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Count the customer's sessions before and after each failed invoice."""
    logs = StagedLogs(spark, data_dir)
    return timelines.count_sessions_around_failure(logs.payments, logs.product, days)


def cancel_intent_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan, how long customers stay before they first show cancel intent."""
    logs = StagedLogs(spark, data_dir)
    return timelines.cancel_intent_survival(logs.billing, logs.product)


def cancellation_warnings(
    spark: SparkSession, data_dir: str, days: int = 60
) -> DataFrame:
    """How many of each month's cancellations a payment failure or cancel intent foretold, and how early."""
    logs = StagedLogs(spark, data_dir)
    return lifecycle.summarise_cancellation_warnings(
        logs.billing, logs.payments, logs.product, days
    )


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each subscription's state and plan, for point-in-time reporting."""
    return lifecycle.subscription_history(read_table(spark, data_dir, "billing_events"))


def plan_change_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly upgrades and downgrades between plans, with their impact on revenue at list price."""
    return lifecycle.plan_change_flows(
        *read_tables(spark, data_dir, "billing_events", "plan_prices").values()
    )


def engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers, sessions and feature usage per month."""
    return usage.engagement_trend(read_mart(spark, data_dir, "engagement"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its duration and feature usage."""
    return usage.session_summary(StagedLogs(spark, data_dir).product)


def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users and customers of each feature per month."""
    return usage.feature_adoption(StagedLogs(spark, data_dir).product)
