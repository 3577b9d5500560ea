"""Exact median durations for groups of any size.

Spark's built-in ``median`` holds every distinct value of a group in one task's memory. This module iteratively
refines a histogram instead: durations are counted in coarse buckets, then only the bucket containing the median is
split into finer ones, down to single microseconds. Counts are partially aggregated before the shuffle, and the number
of counts per group depends on the bucket widths rather than the number of rows.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import is_small, null_safe_join
from tallyhouse.session import materialize

# In microseconds: nearly three hours, a tenth of a second, and the exact value.
BUCKET_WIDTHS = (10**10, 10**5, 1)


def compute_median_duration(
    df: DataFrame, keys: Sequence[str], micros_column: str
) -> DataFrame:
    """Return the keys and ``median_micros`` for each group with at least one non-null duration.

    For an even count the median is the mean of the two middle values. ``df`` is scanned once per bucket width.
    """

    def get_bucket(width: int) -> Column:
        return F.floor(F.col(micros_column) / width)

    durations_df = df.filter(F.isnotnull(micros_column)).select(*keys, micros_column)
    # ``_middle`` is a median position in the sorted group; ``_rank`` is that position within the bucket being refined.
    histogram_df = (
        durations_df.groupBy(*keys, get_bucket(BUCKET_WIDTHS[0]).alias("_bucket"))
        .count()
        .withColumn("_size", F.sum("count").over(Window.partitionBy(*keys)))
        .withColumn(
            "_middle", F.explode(F.expr("sequence((_size + 1) div 2, _size div 2 + 1)"))
        )
        .withColumn("_rank", F.col("_middle"))
    )
    for coarse_width, fine_width in pairwise(BUCKET_WIDTHS):
        targets_df = materialize(_find_bucket_for_rank(histogram_df, keys))
        bucketed_df = durations_df.select(
            *keys,
            get_bucket(coarse_width).alias("_bucket"),
            get_bucket(fine_width).alias("_narrow")
        )
        if is_small(targets_df):
            bucketed_df = bucketed_df.withColumn("count", F.lit(1))
            targets_df = F.broadcast(targets_df)
        else:
            # Pre-aggregate before the shuffle join so even a hot bucket has at most one row per fine bucket.
            bucketed_df = bucketed_df.groupBy(*bucketed_df.columns).count()
        matched_df = null_safe_join(
            bucketed_df, targets_df, [*keys, "_bucket"], "inner"
        )
        by_fine_bucket = matched_df.groupBy(
            *keys, "_middle", "_rank", F.col("_narrow").alias("_bucket")
        )
        histogram_df = by_fine_bucket.agg(F.sum("count").alias("count"))
    return (
        _find_bucket_for_rank(histogram_df, keys)
        .groupBy(*keys)
        .agg(F.avg("_bucket").alias("median_micros"))
    )


def _find_bucket_for_rank(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys, "_middle")
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked_df = histogram_df.withColumn(
        "_rank", F.col("_rank") - F.zeroifnull(F.sum("count").over(preceding_window))
    )
    return ranked_df.filter(F.col("_rank").between(1, F.col("count"))).select(
        *keys, "_middle", "_rank", "_bucket"
    )
