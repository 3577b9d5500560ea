"""Ratio, monetary total and clamping expressions that behave the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.schemas import AMOUNT_TOTAL


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0 or null."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def decimal_ratio(numerator: Column | str, count: Column | str) -> Column:
    """Divide a count or an amount by ``count`` to 18 decimal places. Return null if ``count`` is 0.

    Use this when the result will be rounded. With doubles, 2300 / 160 can fall just below 14.375 and round incorrectly.
    """
    return F.try_divide(_to_column(numerator).cast(AMOUNT_TOTAL), _to_column(count))


def rounded_ratio(
    numerator: Column | str, count: Column | str, precision: int
) -> Column:
    """Return ``decimal_ratio`` rounded half away from zero to two decimal places."""
    return decimal_ratio(numerator, count).cast(DecimalType(precision, 2))


def usd_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``AMOUNT_TOTAL``, replacing null with 0."""
    return F.coalesce(_to_column(amount), F.lit(0)).cast(AMOUNT_TOTAL)


def sum_usd(amount: Column | str, condition: Column | None = None) -> Column:
    """Aggregate: sum the amounts, optionally filtered by ``condition``. Return 0 if there are none."""
    return usd_or_zero(
        F.sum(amount if condition is None else F.when(condition, _to_column(amount)))
    )


def sum_counts(count: Column | str, condition: Column | None = None) -> Column:
    """Aggregate: sum partial counts, optionally filtered by ``condition``. Return 0 if there are none."""
    return F.coalesce(
        F.sum(count if condition is None else F.when(condition, _to_column(count))),
        F.lit(0),
    )


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null in a double column, since the exports use both for missing values."""
    return F.when(~F.isnan(number), _to_column(number))


def clamp(value: Column, default: object, low: object, high: object) -> Column:
    """Fill a null number or date with ``default``, then clamp it to ``low``..``high``."""
    return F.greatest(
        F.lit(low), F.least(F.lit(high), F.coalesce(value, F.lit(default)))
    )
