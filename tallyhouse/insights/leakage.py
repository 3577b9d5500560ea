"""Revenue leakage reports: billed revenue that is not collected, and how much of it is recoverable.

An invoice is lost if it has a ``payment_failed`` event and no ``payment_succeeded`` event.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.entities.cleaning import is_invoice_failed
from tallyhouse.functions.events import has_event_name
from tallyhouse.functions.numbers import ratio, sum_usd
from tallyhouse.functions.times import month_index, utc_date, utc_month
from tallyhouse.marts.invoices import (
    get_billed_events,
    aggregate_payments_by_invoice,
    issued_invoices,
    join_invoices,
    lost_invoices,
    get_lost_billed_events,
)
from tallyhouse.operators.monthly import value_at_month_offset
from tallyhouse.schemas import AMOUNT_TOTAL
from tallyhouse.session import materialize
from tallyhouse.vocabulary import PAYMENT_SUCCEEDED


def _sum_amounts_by_class(class_conditions: dict[str, Column]) -> list[Column]:
    """Return aggregates for the total billed amount and the amount per class. Rows take the first matching class."""
    matched_class = F.coalesce(
        *[F.when(condition, name) for name, condition in class_conditions.items()]
    )
    class_totals = [
        sum_usd("amount_usd", matched_class == name).alias(name)
        for name in class_conditions
    ]
    return [sum_usd("amount_usd").alias("billed_usd"), *class_totals]


def _aggregate_monthly_outcomes(
    billing: DataFrame, payments: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    class_conditions = {
        "paid_first_time_usd": F.col("paid") & (F.zeroifnull("max_attempts") <= 1),
        "paid_after_retry_usd": F.col("paid"),
        "lost_usd": F.col("failed"),
        "open_usd": F.lit(True),
    }
    invoice_outcomes = join_invoices(
        get_billed_events(billing), aggregate_payments_by_invoice(payments), "left"
    )
    return invoice_outcomes.groupBy("month").agg(
        *_sum_amounts_by_class(class_conditions), *extra_aggregates
    )


def split_revenue_by_retry_outcome(
    billing: DataFrame, payments: DataFrame
) -> DataFrame:
    """Split monthly billed revenue into paid on the first attempt, paid after retries, lost and still open."""
    return _aggregate_monthly_outcomes(billing, payments).withColumn(
        "retry_share", ratio("paid_after_retry_usd", "billed_usd")
    )


def attribute_revenue_growth(billing: DataFrame, payments: DataFrame) -> DataFrame:
    """Decompose the change in collected revenue between consecutive invoice months into four additive components.

    Collected revenue = customers * billed amount per customer * (first-attempt share + retry share). The factors are
    updated sequentially in that order, and each is attributed the resulting change. The components are null if
    nothing was billed in the previous month.
    """
    metric_columns = [
        "customers",
        "billed_usd",
        "paid_first_time_usd",
        "paid_after_retry_usd",
        "collected_usd",
    ]
    monthly_metrics = (
        _aggregate_monthly_outcomes(
            billing, payments, F.count_distinct("customer_id").alias("customers")
        )
        .withColumn(
            "collected_usd",
            (F.col("paid_first_time_usd") + F.col("paid_after_retry_usd")).cast(
                AMOUNT_TOTAL
            ),
        )
        .withColumn("now", F.struct(*metric_columns))
        .withColumn("was", value_at_month_offset("now", -1))
    )
    billing_growth = ratio("now.billed_usd", "was.billed_usd")
    customer_growth = F.when(
        billing_growth.isNotNull(), ratio("now.customers", "was.customers")
    )
    previous_collected = F.col("was.collected_usd")

    def compute_rate_effect(paid_column: str) -> Column:
        return (
            F.col(f"now.{paid_column}") - F.col(f"was.{paid_column}") * billing_growth
        )

    return monthly_metrics.select(
        "month",
        "collected_usd",
        (F.col("collected_usd") - previous_collected)
        .cast(AMOUNT_TOTAL)
        .alias("change_usd"),
        (previous_collected * (customer_growth - 1)).alias("from_customers_usd"),
        (previous_collected * (billing_growth - customer_growth)).alias(
            "from_spend_usd"
        ),
        compute_rate_effect("paid_first_time_usd").alias("from_first_attempts_usd"),
        compute_rate_effect("paid_after_retry_usd").alias("from_retries_usd"),
    )


def recoverable_revenue(
    billing: DataFrame, payments: DataFrame, recovery_rate: float = 1.0
) -> DataFrame:
    """Return lost revenue times ``recovery_rate`` per invoice month and plan. A rate of 1 gives the upper bound."""
    if not 0 <= recovery_rate <= 1:
        raise ValueError(
            f"A recovery rate lies between 0 and 1, which {recovery_rate} does not."
        )
    recoverable_amount = sum_usd("amount_usd") * F.lit(Decimal(f"{recovery_rate:.10f}"))
    by_plan_month = get_lost_billed_events(
        get_billed_events(billing), payments
    ).groupBy("month", "plan_id")
    return by_plan_month.agg(
        F.count_distinct("invoice_id").alias("lost_invoices"),
        F.count_distinct("customer_id").alias("affected_customers"),
        recoverable_amount.cast(AMOUNT_TOTAL).alias("recoverable_usd"),
    )


def receivables_aging(billing: DataFrame, payments: DataFrame) -> DataFrame:
    """Return unpaid invoices and amounts paid later by aging bucket and month end, through the last invoice month.

    Invoices are pre-aggregated by issue date and payment month, so only those aggregates are exploded across months.
    """
    successful_payments = payments.filter(has_event_name(PAYMENT_SUCCEEDED))
    paid_invoices = successful_payments.groupBy("invoice_id").agg(
        utc_month(F.min("event_ts")).alias("paid_month")
    )
    daily_totals = materialize(
        issued_invoices(billing, "amount_usd")
        .join(paid_invoices, "invoice_id", "left")
        .groupBy(utc_date("event_ts").alias("day"), "paid_month")
        .agg(F.count("*").alias("invoices"), sum_usd("amount_usd").alias("amount_usd"))
    )
    end_month_index = F.least(
        month_index("paid_month"),
        month_index(daily_totals.agg(F.max("day")).scalar()) + 1,
    )
    age = F.date_diff(F.last_day("month"), "day")
    age_band = (
        F.when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        daily_totals.withColumn("month_ends", end_month_index - month_index("day"))
        .filter("month_ends > 0")
        .withColumn(
            "months_on", F.explode(F.sequence(F.lit(0), F.col("month_ends") - 1))
        )
        .withColumn("month", F.add_months(F.trunc("day", "month"), "months_on"))
        .groupBy("month", age_band.alias("age_band"))
        .agg(
            F.sum("invoices").alias("open_invoices"),
            sum_usd("amount_usd").alias("open_usd"),
            sum_usd("amount_usd", F.isnotnull("paid_month")).alias("paid_later_usd"),
        )
    )


def rank_revenue_losses(billing: DataFrame, payments: DataFrame) -> DataFrame:
    """Rank (plan, failure reason) pairs by lost revenue, with cumulative share of losses and share of total billed."""
    # Rows that are not lost have a null failure reason. Keep them so the same aggregation also gives the billed total.
    is_lost = F.isnotnull("failure_reason")
    lost_invoice_count = F.count_distinct(F.when(is_lost, F.col("invoice_id")))
    totals = materialize(
        join_invoices(get_billed_events(billing), lost_invoices(payments), "left")
        .groupBy("plan_id", "failure_reason")
        .agg(
            lost_invoice_count.alias("lost_invoices"),
            sum_usd("amount_usd").alias("lost_usd"),
        )
    )
    losses = totals.filter(is_lost)
    # Failure reasons are free text with unbounded cardinality, so rank only the distinct totals. This keeps the
    # unpartitioned window small: n distinct totals require losses on the order of n * n cents.
    rank_window = Window.orderBy(F.desc("lost_usd"))
    ranks = (
        losses.groupBy("lost_usd")
        .agg(F.count("*").alias("tied"), F.sum("lost_usd").alias("tied_usd"))
        .select(
            "lost_usd",
            (F.sum("tied").over(rank_window) - F.col("tied") + 1)
            .cast("int")
            .alias("priority"),
            ratio(
                F.sum("tied_usd").over(rank_window),
                F.sum("tied_usd").over(Window.partitionBy()),
            ).alias("share"),
        )
    )
    return losses.join(ranks, "lost_usd").select(
        *losses.columns,
        "priority",
        F.col("share").alias("cumulative_share"),
        ratio("lost_usd", totals.agg(F.sum("lost_usd")).scalar()).alias("billed_share"),
    )


def realized_revenue(invoices: DataFrame) -> DataFrame:
    """Return the invoice file's billed revenue net of failures, chargebacks and refunds, per month and plan."""
    class_conditions = {
        "failed_usd": is_invoice_failed(),
        "chargeback_usd": F.col("chargeback_flag") == 1,
        "refunded_usd": F.col("refund_flag") == 1,
        "realized_usd": F.lit(True),
    }
    columns = [
        "invoice_id",
        "invoice_date",
        "plan_id",
        "amount_usd",
        "final_status",
        "chargeback_flag",
        "refund_flag",
    ]
    return (
        invoices.select(*columns)
        .distinct()
        .groupBy(
            F.trunc("invoice_date", "month").alias("month"),
            F.upper("plan_id").alias("plan_id"),
        )
        .agg(F.count("*").alias("invoices"), *_sum_amounts_by_class(class_conditions))
        .withColumn(
            "leakage_rate",
            ratio(F.col("billed_usd") - F.col("realized_usd"), "billed_usd"),
        )
    )
