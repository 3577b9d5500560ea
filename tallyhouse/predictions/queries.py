"""Entry points that fit each model to the data in a directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts.staging import StagedLogs
from tallyhouse.predictions import fix_impact, forecast, risk_scores, segments
from tallyhouse.predictions.failure_odds import fit_failure_odds
from tallyhouse.sources.tables import read_table

# Models are trained on events before this date and evaluated on the following quarter.
CUTOFF = date(2024, 10, 1)


def failure_factor_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how plan, country, channel and month each affect the odds of failure, controlling for the others."""
    return fit_failure_odds(read_table(spark, data_dir, "invoices"))


def predict_payment_failure(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each new invoice's failure probability from the data available when it was created."""
    logs = StagedLogs(spark, data_dir)
    customers = read_table(spark, data_dir, "customers")
    return risk_scores.predict_payment_failure(
        logs.billing, logs.payments, customers, cutoff
    )


def predict_retry_recovery(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each declined invoice's probability of recovery through retries, and the expected recovered revenue."""
    logs = StagedLogs(spark, data_dir)
    customers = read_table(spark, data_dir, "customers")
    return risk_scores.predict_retry_recovery(logs.payments, customers, cutoff)


def predict_cancel_intent(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Each active customer's chance of showing cancel intent next month."""
    logs = StagedLogs(spark, data_dir)
    customers = read_table(spark, data_dir, "customers")
    return risk_scores.predict_cancel_intent(
        logs.billing, logs.payments, logs.product, customers, cutoff
    )


def customer_behavior_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Customers grouped into segments by billing, payment failures, use and cancel intent."""
    logs = StagedLogs(spark, data_dir)
    customers = read_table(spark, data_dir, "customers")
    return segments.customer_behavior_clusters(
        logs.billing, logs.payments, logs.product, customers, num_clusters
    )


def forecast_revenue_by_plan(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    trend_months: int = forecast.TREND_MONTHS,
) -> DataFrame:
    """Forecast each plan's revenue for the quarter after the cutoff from its recent trend, alongside actuals."""
    return forecast.forecast_revenue_by_plan(
        StagedLogs(spark, data_dir).billing, cutoff, trend_months=trend_months
    )


def failure_fix_impact(
    spark: SparkSession, data_dir: str, fix_rate: float = 1.0
) -> DataFrame:
    """Estimate the revenue recovered, churn avoided and future revenue retained by fixing each failure reason."""
    logs = StagedLogs(spark, data_dir)
    customers = read_table(spark, data_dir, "customers")
    return fix_impact.failure_fix_impact(
        logs.billing, logs.payments, logs.product, customers, fix_rate
    )
