"""Unions and per-key deduplication. Deduplicating by aggregation lets each task reduce its rows before the shuffle."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating the union replaces a chain of full outer joins with a single shuffle.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. All columns are shuffled, so select only those needed beforehand."""
    return _deduplicate_by_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. All columns are shuffled, so select only those needed beforehand."""
    return _deduplicate_by_key(df, keys, order, F.max)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    # The remaining columns break ties, keeping the result deterministic across task retries.
    sort_columns = [
        name for name in dict.fromkeys([*order, *df.columns]) if name not in keys
    ]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*sort_columns)).alias("_row")
    )
    return deduplicated_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
