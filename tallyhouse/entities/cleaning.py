"""Idempotent cleaning rules for exported customers and invoices.

The rules are dictionaries of column expressions, so the values they change can also be counted in a single pass.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import clamp, nan_to_null
from tallyhouse.functions.parsing import parse_date
from tallyhouse.vocabulary import FAILED, SUCCEEDED, UNKNOWN_REASON

KNOWN_PLANS = ("BASIC", "PRO", "TEAM")
DEFAULT_PLAN = "BASIC"


@dataclass(frozen=True)
class NumericBounds:
    """Constraints for a numeric column: clamp to ``low``..``high``, round half to even, use ``default`` if missing."""

    default: float
    low: float
    high: float
    decimals: int = 0

    def bounded(self, column: str) -> Column:
        return clamp(nan_to_null(column), self.default, self.low, self.high)

    def enforce(self, column: str) -> Column:
        value = F.bround(self.bounded(column), self.decimals)
        return value if self.decimals else value.cast("int")


# Defaults and valid ranges for the numeric attributes.
CUSTOMER_BOUNDS = {
    "team_size": NumericBounds(default=3, low=1, high=200),
    "engagement_score": NumericBounds(default=50, low=0, high=100),
    "churn_propensity": NumericBounds(default=0.25, low=0.02, high=0.75, decimals=4),
}
ATTEMPT_BOUNDS = NumericBounds(default=1, low=1, high=4)


@dataclass(frozen=True)
class HistoryWindow:
    """The dates that a load covers: from the start of the month ``months`` times 30 days back, up to ``as_of``."""

    as_of: date
    months: int = 12

    def __post_init__(self) -> None:
        if self.months < 1:
            raise ValueError("A history window covers at least one month.")

    @property
    def start(self) -> date:
        return (self.as_of - timedelta(days=30 * self.months)).replace(day=1)


def _clean_signup_date(window: HistoryWindow) -> Column:
    return clamp(
        parse_date(F.col("signup_date").cast("string")),
        window.start,
        window.start,
        window.as_of,
    )


def get_customer_cleaning_rules(window: HistoryWindow) -> dict[str, Column]:
    """Return the customer cleaning expressions, keyed by column name."""
    plan = F.regexp_replace(F.upper("plan_id"), r" \z", "")
    return {
        "signup_date": _clean_signup_date(window),
        "plan_id": F.when(plan.isin(*KNOWN_PLANS), plan).otherwise(DEFAULT_PLAN),
        **{
            column: bounds.enforce(column) for column, bounds in CUSTOMER_BOUNDS.items()
        },
    }


def is_invoice_failed() -> Column:
    """Return a predicate matching failed invoices. Any other status, including null, counts as success."""
    return F.lower("final_status").eqNullSafe(FAILED)


def get_invoice_cleaning_rules() -> dict[str, Column]:
    """Return the invoice cleaning expressions, keyed by column name."""
    is_failed = is_invoice_failed()
    return {
        "attempts": ATTEMPT_BOUNDS.enforce("attempts"),
        "final_status": F.when(is_failed, FAILED).otherwise(SUCCEEDED),
        "failure_reason": F.when(
            is_failed, F.coalesce("failure_reason", F.lit(UNKNOWN_REASON))
        ),
        **{
            flag: F.when(is_failed, 0).otherwise(F.zeroifnull(flag))
            for flag in ("refund_flag", "chargeback_flag")
        },
    }


def clamp_signup_dates(customers: DataFrame, window: HistoryWindow) -> DataFrame:
    """Parse ``signup_date`` and clamp it to the window. Unparseable values default to the window start."""
    return customers.withColumn("signup_date", _clean_signup_date(window))


def clean_customers(customers: DataFrame, window: HistoryWindow) -> DataFrame:
    """Fill, clamp and round numeric columns, standardise plan IDs and clamp signup dates to the window."""
    return customers.withColumns(get_customer_cleaning_rules(window))


def repair_invoice_outcomes(invoices: DataFrame) -> DataFrame:
    """Make outcomes consistent: only failed invoices have a reason, and only paid ones have a refund or chargeback."""
    return invoices.withColumns(get_invoice_cleaning_rules())


def count_changed_values(raw_df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the values changed by each column's cleaning rule."""
    count_exprs = [
        F.count_if(
            ~rule.cast(raw_df.schema[column].dataType).eqNullSafe(F.col(column))
        ).alias(column)
        for column, rule in rules.items()
    ]
    return raw_df.agg(*count_exprs).unpivot(
        [], list(rules), "column_name", "changed_values"
    )
