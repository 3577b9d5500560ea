"""Revenue forecasts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import usd_or_zero
from tallyhouse.functions.times import month_index
from tallyhouse.insights.revenue import aggregate_monthly_revenue
from tallyhouse.marts.warehouse import PLAN_MONTH_KEYS
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.monthly import fill_missing_months
from tallyhouse.session import materialize

TREND_MONTHS = 6
# Subscription growth flattens as churn catches up with signups, so the trend is damped by this factor each month.
DAMPING_FACTOR = 0.9


def forecast_revenue_by_plan(
    billing: DataFrame,
    cutoff: date,
    horizon_months: int = 3,
    trend_months: int = TREND_MONTHS,
) -> DataFrame:
    """Return forecast and actual revenue per plan for ``horizon_months`` from ``cutoff`` (the first day of a month).

    A linear trend is fitted to the plan's last ``trend_months`` and extrapolated with a damped slope. Once a plan has
    started, unbilled months count as 0, so a retired plan decays to 0. One month of history gives a flat forecast.
    """
    if cutoff.day != 1:
        raise ValueError("A monthly model's cutoff must be the first day of a month.")
    revenue = materialize(aggregate_monthly_revenue(billing, "plan_id"))
    last_month = F.add_months(F.lit(cutoff), -1)
    history = fill_missing_months(
        revenue.filter(F.col("month") < cutoff), ["plan_id"], through=last_month
    )

    month_offset = month_index("month") - month_index(last_month)
    amount = F.col("revenue_usd").cast("double")
    trends = (
        history.filter(month_offset > -trend_months)
        .groupBy("plan_id")
        .agg(
            F.coalesce(F.regr_intercept(amount, month_offset), F.avg(amount)).alias(
                "level"
            ),
            F.zeroifnull(F.regr_slope(amount, month_offset)).alias("slope"),
        )
    )
    damped_months = (
        DAMPING_FACTOR * (1 - F.pow(DAMPING_FACTOR, "ahead")) / (1 - DAMPING_FACTOR)
    )
    forecasts = trends.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_months), F.lit(1)))
    ).select(
        F.add_months(last_month, "ahead").alias("month"),
        "plan_id",
        F.greatest(F.col("level") + F.col("slope") * damped_months, F.lit(0.0)).alias(
            "forecast_usd"
        ),
    )
    with_actuals = null_safe_join(forecasts, revenue, PLAN_MONTH_KEYS, "left")
    return with_actuals.select(
        *PLAN_MONTH_KEYS, usd_or_zero("revenue_usd").alias("actual_usd"), "forecast_usd"
    )
