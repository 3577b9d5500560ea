"""What fixing each kind of payment failure would be worth.

The direct part is the billed amount of the invoices lost for that reason. The indirect part is churn: billed
customer-months with such a failure are compared with failure-free ones of the same month and the same churn rating at
signup, and the customers who left in excess of those peers are valued at their expected further billing. This is an
observational estimate. It adjusts for the calendar and the rating, not for whatever else failing customers share.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities.cleaning import CUSTOMER_BOUNDS
from tallyhouse.functions.events import (
    EVENT_ORDER_COLUMNS,
    event_month,
    gateway_failure_reason,
    has_event_name,
)
from tallyhouse.functions.numbers import ratio, sum_usd, usd_or_zero
from tallyhouse.marts.customers import CUSTOMER_MONTH_KEYS, customer_months
from tallyhouse.marts.invoices import get_billed_events, get_lost_billed_events
from tallyhouse.operators.grouping import first_per_key
from tallyhouse.operators.monthly import value_at_month_offset
from tallyhouse.session import materialize
from tallyhouse.vocabulary import CANCEL_INTENT, PAYMENT_FAILED

# A customer counts as churned when a billed month is followed by this many consecutive unbilled months.
CHURN_MONTHS = 2
NUM_RATING_BANDS = 5

_PEER_GROUP_KEYS = ("month", "rating_band")


def failure_fix_impact(
    billing: DataFrame,
    payments: DataFrame,
    product: DataFrame,
    customers: DataFrame,
    fix_rate: float = 1.0,
    horizon_months: int = 12,
) -> DataFrame:
    """Estimate the impact of preventing ``fix_rate`` of each reason's failures over the period the logs cover.

    ``churn_avoided`` is reported with its standard error. It is negative when the affected customers churned less
    than their peers. It is not clipped at 0, since that would overstate the total across rare reasons.
    """
    if not 0 <= fix_rate <= 1:
        raise ValueError(f"A fix rate lies between 0 and 1, which {fix_rate} does not.")
    losses = (
        get_lost_billed_events(get_billed_events(billing), payments)
        .groupBy("failure_reason")
        .agg(
            F.count_distinct("invoice_id").alias("lost_invoices"),
            sum_usd("amount_usd").alias("lost_usd"),
        )
    )
    peer_comparison = _compare_with_peers(
        materialize(_aggregate_outcomes(billing, payments, product, customers)),
        horizon_months,
    )
    recovered_usd = F.zeroifnull("lost_usd").cast("double") * fix_rate
    retained_usd = F.zeroifnull("future_usd") * fix_rate
    return losses.join(peer_comparison, "failure_reason", "full").select(
        "failure_reason",
        F.zeroifnull("lost_invoices").alias("lost_invoices"),
        usd_or_zero("lost_usd").alias("lost_usd"),
        F.zeroifnull("months").alias("observed_customer_months"),
        ratio("churned", "months").alias("churn_rate"),
        ratio("expected_churn", "months").alias("peer_churn_rate"),
        (F.zeroifnull(F.col("churned") - F.col("expected_churn")) * fix_rate).alias(
            "churn_avoided"
        ),
        (F.sqrt(F.zeroifnull("churn_variance")) * fix_rate).alias(
            "churn_avoided_stderr"
        ),
        (F.zeroifnull("excess_intents") * fix_rate).alias("cancel_intents_avoided"),
        recovered_usd.alias("recovered_usd"),
        retained_usd.alias("future_revenue_kept_usd"),
        (recovered_usd + retained_usd).alias("total_impact_usd"),
    )


def _aggregate_outcomes(
    billing: DataFrame, payments: DataFrame, product: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate billed customer-month outcomes by peer group and the month's first failure reason (null if none)."""
    offsets = range(1, CHURN_MONTHS + 1)
    future_invoices = sum(
        F.zeroifnull(value_at_month_offset("invoice_events", offset, ["customer_id"]))
        for offset in offsets
    )
    intents = F.col("cancel_intents") + F.zeroifnull(
        value_at_month_offset("cancel_intents", 1, ["customer_id"])
    )
    last_observable_month = F.add_months(
        get_billed_events(billing).agg(F.max("month")).scalar(), -CHURN_MONTHS
    )
    billed_months = (
        customer_months(
            billing,
            payments.filter(has_event_name(PAYMENT_FAILED)),
            product.filter(has_event_name(CANCEL_INTENT)),
        )
        .withColumns({"churned": future_invoices == 0, "showed_intent": intents > 0})
        .filter(
            (F.col("invoice_events") > 0) & (F.col("month") <= last_observable_month)
        )
    )
    failed_payments = payments.filter(has_event_name(PAYMENT_FAILED))
    failures = failed_payments.select(
        event_month(), "customer_id", *EVENT_ORDER_COLUMNS, gateway_failure_reason()
    )
    rating = CUSTOMER_BOUNDS["churn_propensity"].enforce("churn_propensity")
    return (
        billed_months.join(
            customers.select("customer_id", "churn_propensity"), "customer_id", "left"
        )
        .join(
            first_per_key(failures, CUSTOMER_MONTH_KEYS, EVENT_ORDER_COLUMNS),
            list(CUSTOMER_MONTH_KEYS),
            "left",
        )
        .groupBy(
            "month",
            F.floor(rating * NUM_RATING_BANDS).alias("rating_band"),
            "failure_reason",
        )
        .agg(
            F.count("*").alias("months"),
            F.count_if("churned").alias("churned"),
            F.count_if("showed_intent").alias("intents"),
            sum_usd("revenue_usd").alias("usd"),
            sum_usd("revenue_usd", F.col("churned")).alias("churned_usd"),
        )
    )


def _compare_with_peers(outcomes: DataFrame, horizon_months: int) -> DataFrame:
    """Compare observed and expected outcomes per failure reason, excluding failures with no failure-free peers."""
    peers = outcomes.filter(F.isnull("failure_reason")).select(
        *_PEER_GROUP_KEYS,
        F.col("months").alias("peer_months"),
        ratio("churned", "months").alias("peer_churn"),
        ratio("intents", "months").alias("peer_intent"),
    )
    months = F.col("months")
    churn = F.col("peer_churn")
    # A retained customer is billed next month and then churns at the peer rate.
    remaining_months = F.coalesce(
        ratio(1 - F.pow(1 - churn, horizon_months), churn), F.lit(horizon_months)
    )
    # Safe to broadcast: the peer table has only a few rows per calendar month.
    joined = outcomes.filter(F.isnotnull("failure_reason")).join(
        F.broadcast(peers), list(_PEER_GROUP_KEYS)
    )
    return joined.groupBy("failure_reason").agg(
        F.sum(months).alias("months"),
        F.sum("churned").alias("churned"),
        F.sum(months * churn).alias("expected_churn"),
        F.sum(months * churn * (1 - churn) * (1 + months / F.col("peer_months"))).alias(
            "churn_variance"
        ),
        F.sum(F.col("intents") - months * F.col("peer_intent")).alias("excess_intents"),
        F.sum((F.col("churned_usd") - F.col("usd") * churn) * remaining_months).alias(
            "future_usd"
        ),
    )
