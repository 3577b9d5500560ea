"""The revenue mart. Revenue is the gross billed amount: failures, refunds and chargebacks are not deducted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.marts.invoices import get_billed_events


def revenue_aggregates() -> list[Column]:
    """Return aggregates for total billed revenue and the mean per invoice (not per customer), ignoring null amounts."""
    return [
        F.sum("amount_usd").alias("revenue_usd"),
        rounded_ratio(F.sum("amount_usd"), F.count("amount_usd"), precision=12).alias(
            "arpu_usd"
        ),
    ]


def revenue_monthly(billing: DataFrame) -> DataFrame:
    """Return billed customers, revenue and mean invoice amount per month and plan. Null plans form their own group."""
    grouped = get_billed_events(billing).groupBy("month", "plan_id")
    return grouped.agg(
        F.count_distinct("customer_id").alias("paying_customers"), *revenue_aggregates()
    )
