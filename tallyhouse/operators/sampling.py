"""Reproducible fixed-size random sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.running import with_row_numbers

_HASH_RANGE = 2**62


def sample_fixed_size(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform random sample of ``size`` rows, or all rows if there are at most ``size``.

    Each row's unique ``key`` is hashed with the seed and the lowest hashes are selected, so the result is independent
    of input order and partitioning. Only rows below a hash threshold verified to yield enough candidates are
    ranked. ``df`` is scanned several times.
    """
    if size < 0:
        raise ValueError(f"A sample cannot have {size} rows.")
    row_count = df.count()
    if row_count <= size:
        return df
    hashed_df = df.withColumn(
        "_draw", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_RANGE))
    )
    fraction = (size + 6 * math.sqrt(size) + 20) / row_count
    while (
        candidates_df := hashed_df.filter(
            F.col("_draw") < int(min(fraction, 1.0) * _HASH_RANGE)
        )
    ).count() < size:
        fraction *= 2
    ranked_df = with_row_numbers(candidates_df, [], ["_draw", key], "_place")
    return ranked_df.filter(F.col("_place") <= size).drop("_draw", "_place")
