"""Billed revenue reports. Every ``invoice_created`` row is included, and null amounts are treated as 0."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio, sum_usd, usd_or_zero
from tallyhouse.functions.times import month_index
from tallyhouse.marts.customers import activity_count_aggregates, get_customer_events
from tallyhouse.marts.invoices import (
    get_billed_events,
    aggregate_payments_by_invoice_month,
)
from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.monthly import fill_missing_months, value_at_month_offset
from tallyhouse.schemas import AMOUNT_TOTAL


def aggregate_monthly_revenue(billing: DataFrame, key: str) -> DataFrame:
    """Return ``revenue_usd`` for each value of ``key`` and each month in which it was billed."""
    return (
        get_billed_events(billing)
        .groupBy("month", key)
        .agg(sum_usd("amount_usd").alias("revenue_usd"))
    )


def executive_kpis(
    billing: DataFrame, payments: DataFrame, product: DataFrame
) -> DataFrame:
    """Return the five all-time headline KPIs as a single row. The two rates are percentages."""
    customers = (
        get_customer_events(billing, payments, product)
        .groupBy("customer_id")
        .agg(*activity_count_aggregates())
    )
    customer_kpis = customers.agg(
        sum_usd("revenue_usd").alias("total_revenue_usd"),
        F.count_if(F.col("invoice_events") > 0).alias("paying_customers"),
        ratio(F.count_if(F.col("cancel_intents") > 0) * 100, F.count("*")).alias(
            "cancel_intent_rate_pct"
        ),
    )
    by_invoice = aggregate_payments_by_invoice_month(payments).groupBy("invoice_id")
    invoices = by_invoice.agg(
        F.count_if("failed").alias("failed_months"),
        F.count_if(F.col("paid") | F.col("failed")).alias("settled_months"),
        F.max("max_attempts").alias("max_attempts"),
    )
    payment_kpis = invoices.agg(
        ratio(F.sum("failed_months") * 100, F.sum("settled_months")).alias(
            "payment_failure_rate_pct"
        ),
        F.avg("max_attempts").alias("avg_payment_attempts"),
    )
    kpi_columns = [
        "total_revenue_usd",
        "paying_customers",
        *payment_kpis.columns,
        "cancel_intent_rate_pct",
    ]
    return union_all([customer_kpis, payment_kpis]).agg(
        *[F.max(name).alias(name) for name in kpi_columns]
    )


def revenue_trend(billing: DataFrame) -> DataFrame:
    """Return monthly revenue, billed customers and month-over-month growth (null if the previous month is missing)."""
    by_month = get_billed_events(billing).groupBy("month")
    paying_customers = F.count_distinct("customer_id").alias("paying_customers")
    return with_revenue_growth(
        by_month.agg(sum_usd("amount_usd").alias("revenue_usd"), paying_customers)
    )


def with_revenue_growth(monthly_revenue: DataFrame) -> DataFrame:
    """Add the previous month's ``revenue_usd`` and the month-over-month growth rate as columns."""
    growth_rate = ratio(
        F.col("revenue_usd") - F.col("previous_revenue_usd"), "previous_revenue_usd"
    )
    previous_revenue = value_at_month_offset("revenue_usd", -1)
    return monthly_revenue.withColumn(
        "previous_revenue_usd", previous_revenue
    ).withColumn("growth_rate", growth_rate)


def revenue_by_plan(billing: DataFrame) -> DataFrame:
    """Return each plan's share of monthly revenue and its revenue change from the previous calendar month."""
    return with_plan_shares(aggregate_monthly_revenue(billing, "plan_id"))


def with_plan_shares(plan_months: DataFrame) -> DataFrame:
    """Add revenue share and month-over-month change columns, given ``revenue_usd`` per month and plan."""
    revenue_change = F.col("revenue_usd") - value_at_month_offset(
        "revenue_usd", -1, ["plan_id"]
    )
    return plan_months.select(
        "*",
        ratio(
            "revenue_usd", F.sum("revenue_usd").over(Window.partitionBy("month"))
        ).alias("revenue_share"),
        revenue_change.cast(AMOUNT_TOTAL).alias("change_usd"),
    )


def revenue_volatility(billing: DataFrame) -> DataFrame:
    """Return the mean, dispersion and least-squares slope of monthly revenue per plan, excluding unbilled months."""
    revenue = F.col("revenue_usd").cast("double")
    mean = ratio(F.sum("revenue_usd"), F.count("*"))
    stddev = F.stddev_samp(revenue)
    by_plan = aggregate_monthly_revenue(billing, "plan_id").groupBy("plan_id")
    return by_plan.agg(
        F.count("*").alias("months"),
        mean.alias("mean_revenue_usd"),
        stddev.alias("stddev_revenue_usd"),
        ratio(stddev, mean).alias("variation"),
        F.regr_slope(revenue, month_index("month")).alias("slope_usd_per_month"),
    )


def build_revenue_bridge(billing: DataFrame) -> DataFrame:
    """Reconcile each month's opening and closing revenue by type of customer movement. Missing months are filled in."""
    current = F.col("revenue_usd")
    previous = F.col("month_before")
    customer_months = aggregate_monthly_revenue(billing, "customer_id").withColumns(
        {
            "month_before": value_at_month_offset("revenue_usd", -1, ["customer_id"]),
            "month_after": value_at_month_offset("revenue_usd", 1, ["customer_id"]),
            "is_first": F.lag("month")
            .over(Window.partitionBy("customer_id").orderBy("month"))
            .isNull(),
        }
    )
    movements = {
        "new_usd": sum_usd(current, F.col("is_first")),
        "returned_usd": sum_usd(current, ~F.col("is_first") & previous.isNull()),
        "expansion_usd": sum_usd(current - previous, current > previous),
        "contraction_usd": sum_usd(current - previous, current < previous),
    }
    monthly_totals = customer_months.groupBy("month").agg(
        *[total.alias(name) for name, total in movements.items()],
        sum_usd(current, F.isnull("month_after")).alias("about_to_lapse"),
        sum_usd(current).alias("closing_usd"),
    )
    return fill_missing_months(monthly_totals).select(
        "month",
        usd_or_zero(value_at_month_offset("closing_usd", -1)).alias("opening_usd"),
        *movements,
        usd_or_zero(-value_at_month_offset("about_to_lapse", -1)).alias("lapsed_usd"),
        "closing_usd",
    )


def cohort_retention(billing: DataFrame) -> DataFrame:
    """Return monthly customer retention and revenue for cohorts defined by first billed month."""
    cohort_months = (
        aggregate_monthly_revenue(billing, "customer_id")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("billed_customers"),
            sum_usd("revenue_usd").alias("revenue_usd"),
        )
    )
    # The unpartitioned window is safe here: there is only one row per (cohort month, month) pair.
    gap_filled = fill_missing_months(
        cohort_months,
        ["cohort_month"],
        through=F.max("month").over(Window.partitionBy()),
    )
    cohort_size = F.max("billed_customers").over(Window.partitionBy("cohort_month"))
    return gap_filled.select(
        "cohort_month",
        (month_index("month") - month_index("cohort_month")).alias("months_since"),
        cohort_size.alias("cohort_customers"),
        "billed_customers",
        "revenue_usd",
        ratio("billed_customers", cohort_size).alias("retention_rate"),
    )
