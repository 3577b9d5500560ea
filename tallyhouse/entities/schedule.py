"""Generate invoice schedules from subscriptions."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities.cleaning import HistoryWindow
from tallyhouse.functions.identifiers import hashed_id
from tallyhouse.operators.joins import broadcast_if_small, salted_lookup_join
from tallyhouse.schemas import AMOUNT

# Fallback monthly price for plans that are not in the price list.
DEFAULT_PRICE_USD = Decimal("29.00")


def _join_customers(
    subscriptions: DataFrame, customers: DataFrame, how: str
) -> DataFrame:
    distinct_subscriptions = subscriptions.select(
        "subscription_id", "customer_id", "start_date"
    ).distinct()
    customer_lookup = customers.select(
        "customer_id", "plan_id", "country", "channel", F.lit(True).alias("is_known")
    )
    return salted_lookup_join(
        distinct_subscriptions,
        customer_lookup,
        ["customer_id"],
        how,
        spread_by="subscription_id",
    )


def build_invoice_schedule(
    subscriptions: DataFrame,
    customers: DataFrame,
    prices: DataFrame,
    window: HistoryWindow,
    calendar_months: bool = False,
) -> DataFrame:
    """Generate each subscription's first ``window.months`` invoices, keeping those dated within the window.

    Invoices are dated on the first of the month and priced by the customer's plan. The default billing interval is
    30 days, so two invoices can share a month and February can be skipped; set ``calendar_months`` to bill exactly
    once a month. Use ``find_unschedulable_subscriptions`` to list the subscriptions that cannot be billed.
    """
    first_month = F.trunc("start_date", "month")
    period_index = F.col("step")
    due_date = (
        F.add_months(first_month, period_index)
        if calendar_months
        else F.date_add(first_month, period_index * 30)
    )
    return (
        _join_customers(subscriptions, customers, "inner")
        .join(broadcast_if_small(prices), "plan_id", "left")
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(window.months - 1))))
        .select(
            hashed_id("INV-", F.col("subscription_id"), period_index).alias(
                "invoice_id"
            ),
            "subscription_id",
            "step",
            "customer_id",
            F.trunc(due_date, "month").alias("invoice_date"),
            "plan_id",
            "country",
            "channel",
            F.coalesce("price_usd", F.lit(DEFAULT_PRICE_USD))
            .cast(AMOUNT)
            .alias("amount_usd"),
        )
        .filter(F.col("invoice_date").between(window.start, window.as_of))
    )


def find_unschedulable_subscriptions(
    subscriptions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return subscriptions that cannot be invoiced because they lack a start date, a matching customer, or both."""
    flagged = _join_customers(subscriptions, customers, "left").select(
        "subscription_id",
        "customer_id",
        F.isnull("start_date").alias("lacks_start_date"),
        F.isnull("is_known").alias("lacks_customer"),
    )
    return flagged.filter("lacks_start_date OR lacks_customer")
