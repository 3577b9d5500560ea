"""Data quality checks. Each check returns the rows or groups that violate it, and passes if there are none.

To add a check type, subclass ``RowCheck`` for row-level checks and ``Check`` otherwise.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.identifiers import composite_key


class Check(ABC):
    """A check on one table. ``name`` is the check type and ``target`` is what it validates."""

    name: ClassVar[str]
    target: str

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per violation."""

    def labels(self) -> list[Column]:
        """Return the columns that identify the check in a report."""
        return [
            F.lit(self.name).alias("check_name"),
            F.lit(self.target).alias("target"),
        ]


class RowCheck(Check):
    """A check that evaluates each row independently. All row checks on a table share one scan."""

    @abstractmethod
    def is_violated(self) -> Column:
        """Return a predicate that is true for a failing row, and false or null otherwise."""

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_violated())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column has no nulls. Empty strings and NaN pass."""

    name = "not_null"
    target: str

    def is_violated(self) -> Column:
        return F.isnull(self.target)


@dataclass(frozen=True)
class ValueBetween(RowCheck):
    """Check that the column's values are within inclusive bounds. Nulls pass."""

    name = "value_between"
    target: str
    low: float
    high: float

    def is_violated(self) -> Column:
        return ~F.col(self.target).between(self.low, self.high)


class UniqueKeyCheck(Check):
    """A uniqueness check on ``key``. The table's row check violations can be counted in the same aggregation."""

    @abstractmethod
    def key(self) -> Column:
        """Return the key expression that must be unique."""

    def is_repeated(self, key: Column, row_count: Column) -> Column:
        """Return whether a key with ``row_count`` rows counts as a duplicate."""
        return row_count > 1

    def _repeats(self, df: DataFrame, key_col: str, count_col: str) -> DataFrame:
        key_counts = df.groupBy(self.key().alias(key_col)).agg(
            F.count("*").alias(count_col)
        )
        return key_counts.filter(self.is_repeated(F.col(key_col), F.col(count_col)))


@dataclass(frozen=True)
class Unique(UniqueKeyCheck):
    """Check that the column has no duplicate values. Nulls pass."""

    name = "unique"
    target: str

    def key(self) -> Column:
        return F.col(self.target)

    def is_repeated(self, key: Column, row_count: Column) -> Column:
        return key.isNotNull() & (row_count > 1)

    def violations(self, df: DataFrame) -> DataFrame:
        return self._repeats(df, "repeated_id", "occurrences")


@dataclass(frozen=True)
class GrainUnique(UniqueKeyCheck):
    """Check that the columns form a unique composite key. All rows with a null in any of them share one key."""

    name = "grain_unique"
    target = "grain"
    columns: tuple[str, ...]

    def key(self) -> Column:
        return composite_key(*self.columns)

    def violations(self, df: DataFrame) -> DataFrame:
        return self._repeats(df, "grain_key", "cnt")


@dataclass(frozen=True)
class NotConstant(Check):
    """Check that the column has at least two distinct values in each group of a monthly table.

    A constant value suggests broken input data.
    """

    name = "not_flat"
    target: str
    per: str

    def violations(self, df: DataFrame) -> DataFrame:
        group_stats = df.groupBy(self.per).agg(
            F.count("*").alias("months"),
            F.min(self.target).alias("flat_value"),
            F.max(self.target).alias("highest"),
        )
        return group_stats.filter("flat_value <=> highest").drop("highest")


def flag_failing_rows(
    df: DataFrame, checks: list[RowCheck], *keep_cols: Column | str
) -> DataFrame:
    """Return ``check_name``, ``target`` and ``keep_cols`` for each check that a row fails, using a single scan."""
    check_results = [
        F.struct(*check.labels(), check.is_violated().alias("violated"))
        for check in checks
    ]
    failing_rows = df.filter(reduce(or_, [check.is_violated() for check in checks]))
    return (
        failing_rows.select(*keep_cols, F.inline(F.array(*check_results)))
        .filter("violated")
        .drop("violated")
    )
