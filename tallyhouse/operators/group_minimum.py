"""Per-group minimums for skewed data, where most groups are tiny but a few may be very large."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import HotKeys, salted_lookup_join


def with_group_minimum(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_column: str,
    hot_keys: HotKeys,
    spread_by: str,
) -> DataFrame:
    """Add the minimum ``value`` across rows with the same non-null keys.

    Regular groups use a window, which costs one shuffle. A window would send all rows of a hot key to a single task,
    so the minimums for ``hot_keys`` are aggregated separately and added back with a salted join.
    """
    window_min = F.min(value).over(Window.partitionBy(*keys))
    if not hot_keys:
        return df.withColumn(output_column, window_min)
    hot_df = df.filter(hot_keys.matches())
    hot_min_df = hot_df.groupBy(*keys).agg(F.min(value).alias(output_column))
    regular_df = df.filter(~hot_keys.matches()).withColumn(output_column, window_min)
    return regular_df.unionByName(
        salted_lookup_join(hot_df, hot_min_df, keys, "inner", spread_by, hot_keys)
    )
