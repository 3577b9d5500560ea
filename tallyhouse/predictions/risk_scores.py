"""Risk scores for invoices and customers.

Each model is trained only on events before its ``cutoff`` and scores the period that follows. The actual outcome is
returned with each score for evaluation, but never leaks into the features.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.entities.cleaning import CUSTOMER_BOUNDS
from tallyhouse.functions.events import has_event_name, normalise_failure_reason
from tallyhouse.functions.times import hours_between, start_of_day
from tallyhouse.marts.customers import CUSTOMER_MONTH_KEYS, customer_months
from tallyhouse.marts.invoices import (
    get_first_attempts,
    aggregate_payments_by_invoice,
    issued_invoices,
)
from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.joins import find_hot_keys, salted_lookup_join
from tallyhouse.operators.monthly import value_at_month_offset
from tallyhouse.operators.running import with_totals_as_of
from tallyhouse.predictions.classifier import fit_and_score
from tallyhouse.session import materialize
from tallyhouse.vocabulary import FAILED, PAYMENT_ATTEMPTED

_CUSTOMER_KEYS = ["customer_id"]
# The weight of a past decline halves in this many days.
DECLINE_HALF_LIFE_DAYS = 60


def _select_customer_profiles(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "country", "channel", *CUSTOMER_BOUNDS)


def _profile_features() -> dict[str, Column]:
    """Return the customer features known at signup. Unknown customers get the cleaning rules' defaults."""
    cleaned = {
        column: bounds.bounded(column) for column, bounds in CUSTOMER_BOUNDS.items()
    }
    return {
        "country": F.upper("country"),
        "channel": F.lower("channel"),
        "team_size": F.log(cleaned["team_size"]),
        "engagement": cleaned["engagement_score"] / 25,
        "churn_propensity": cleaned["churn_propensity"] * 5,
    }


def _amount_features() -> dict[str, Column]:
    amount = F.greatest(F.col("amount_usd").cast("double"), F.lit(0.0))
    return {"amount": F.log1p(amount), "nothing_to_charge": F.col("amount_usd") <= 0}


def _outcome_label(
    positive_ts: str, negative_ts: str, before: Column | None = None
) -> Column:
    """Return 1 if the positive event occurred, else 0 if the negative event did, else null.

    If ``before`` is given, only events before that time count.
    """
    has_occurred = (
        F.isnotnull if before is None else lambda column: F.col(column) < before
    )
    return F.when(has_occurred(positive_ts), 1).when(has_occurred(negative_ts), 0)


def predict_payment_failure(
    billing: DataFrame, payments: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the failure probability of each invoice created on or after ``cutoff``, as of its creation time."""
    first_decline = F.min(
        F.when(
            has_event_name(PAYMENT_ATTEMPTED) & (F.col("status") == FAILED),
            F.col("event_ts"),
        )
    )
    outcomes = aggregate_payments_by_invoice(
        payments, first_decline.alias("first_declined_ts")
    )
    issued = issued_invoices(billing, "customer_id", "plan_id", "amount_usd")
    invoices = materialize(issued.join(outcomes, "invoice_id", "left"))
    hot_keys = find_hot_keys(invoices, _CUSTOMER_KEYS)
    df = salted_lookup_join(
        _with_payment_history(invoices),
        _select_customer_profiles(customers),
        _CUSTOMER_KEYS,
        "left",
        "invoice_id",
        hot_keys,
    )

    days_since_decline = hours_between("last_decline_ts", "event_ts") / 24
    features = {
        "plan": F.trim("plan_id"),
        "charges": F.log(F.col("charges") + 3),
        "declines": F.log1p("declines"),
        "failures": F.log1p("failures"),
        "recent_decline": F.zeroifnull(
            F.pow(0.5, days_since_decline / DECLINE_HALF_LIFE_DAYS)
        ),
        **_amount_features(),
        **_profile_features(),
    }
    cutoff_ts = F.lit(start_of_day(cutoff))
    label = F.when(
        F.col("event_ts") < cutoff_ts,
        _outcome_label("first_failed_ts", "paid_ts", before=cutoff_ts),
    )
    scored = fit_and_score(
        df, features, label, F.col("event_ts") >= cutoff_ts, "failure_probability"
    )
    failed = _outcome_label("first_failed_ts", "paid_ts").alias("failed")
    return scored.select("invoice_id", "customer_id", failed, "failure_probability")


def _with_payment_history(invoices: DataFrame) -> DataFrame:
    """Add counts of the customer's other charged, declined and failed invoices as of each invoice's creation."""
    timestamp_cols = {
        "charges": "first_attempt_ts",
        "declines": "first_declined_ts",
        "failures": "first_failed_ts",
    }
    # Clock skew can date a payment before its invoice. Clamp it to the invoice's timestamp to prevent target leakage.
    history = union_all(
        invoices.filter(F.isnotnull(ts_col)).select(
            "invoice_id",
            "customer_id",
            F.greatest("event_ts", ts_col).alias("event_ts"),
            F.lit(1).alias(name),
        )
        for name, ts_col in timestamp_cols.items()
    ).withColumn("last_decline_ts", F.when(F.isnotnull("declines"), F.col("event_ts")))
    return with_totals_as_of(
        invoices,
        history,
        _CUSTOMER_KEYS,
        "event_ts",
        list(timestamp_cols),
        ["last_decline_ts"],
    )


def predict_retry_recovery(
    payments: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the probability of eventual payment for invoices declined at first attempt on or after ``cutoff``."""
    invoices = get_first_attempts(
        payments, "customer_id", "attempt_number", "amount_usd", "failure_reason"
    )
    hot_keys = find_hot_keys(payments, _CUSTOMER_KEYS)
    df = salted_lookup_join(
        invoices.filter("declined"),
        _select_customer_profiles(customers),
        _CUSTOMER_KEYS,
        "left",
        "invoice_id",
        hot_keys,
    )
    features = {
        "reason": normalise_failure_reason(F.col("failure_reason")),
        "already_retried": F.col("attempt_number") > 1,
        **_amount_features(),
        **_profile_features(),
    }
    cutoff_ts = F.lit(start_of_day(cutoff))
    label = F.when(
        F.col("first_attempt_ts") < cutoff_ts,
        _outcome_label("paid_ts", "first_failed_ts", before=cutoff_ts),
    )
    return fit_and_score(
        df,
        features,
        label,
        F.col("first_attempt_ts") >= cutoff_ts,
        "recovery_probability",
    ).select(
        "invoice_id",
        "amount_usd",
        _outcome_label("paid_ts", "first_failed_ts").alias("recovered"),
        "recovery_probability",
        (F.col("amount_usd") * F.col("recovery_probability")).alias(
            "expected_recovery_usd"
        ),
    )


def predict_cancel_intent(
    billing: DataFrame,
    payments: DataFrame,
    product: DataFrame,
    customers: DataFrame,
    cutoff: date,
    months: int = 3,
) -> DataFrame:
    """For each active customer-month, the chance of a cancel intent in the month after.

    The scored rows are those whose following month is one of the ``months`` from ``cutoff``, a month's first day, on.
    """
    if cutoff.day != 1:
        raise ValueError("A monthly model's cutoff must be the first day of a month.")
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_month_intents = F.zeroifnull(
        value_at_month_offset("cancel_intents", 1, _CUSTOMER_KEYS)
    )
    df = (
        customer_months(billing, payments, product)
        .withColumn("cancels_next_month", (next_month_intents > 0).cast("int"))
        .join(_select_customer_profiles(customers), "customer_id", "left")
    )
    features = {
        "billed": F.col("invoice_events") > 0,
        "failed": F.col("failure_events") > 0,
        "failed_month_before": F.zeroifnull(
            value_at_month_offset("failure_events", -1, _CUSTOMER_KEYS)
        )
        > 0,
        "retried": F.col("attempt_number_sum") > F.col("attempt_events"),
        "showed_intent": F.col("cancel_intents") > 0,
        "intents_so_far": F.log1p(F.sum("cancel_intents").over(running_window)),
        "failures_so_far": F.log1p(F.sum("failure_events").over(running_window)),
        "months_so_far": F.log(F.count("*").over(running_window)),
        "sessions": F.log1p("sessions"),
        "sessions_month_before": F.log1p(
            F.zeroifnull(value_at_month_offset("sessions", -1, _CUSTOMER_KEYS))
        ),
        **_profile_features(),
    }
    next_month = F.add_months("month", 1)
    label = F.when(next_month < cutoff, F.col("cancels_next_month"))
    should_score = next_month.between(cutoff, F.add_months(F.lit(cutoff), months - 1))
    scored = fit_and_score(df, features, label, should_score, "cancel_probability")
    return scored.select(
        *CUSTOMER_MONTH_KEYS, "cancels_next_month", "cancel_probability"
    )
