"""Joins that handle skewed or null keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 * 2**20
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000
NUM_SALT_BUCKETS = 2_048
_SAMPLED_ROWS_PER_HOT_KEY = 20


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the key values in ``columns`` that each have too many rows for a single task."""

    columns: Sequence[str]
    hashes: Sequence[int]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        return F.xxhash64(*self.columns).isin(*self.hashes)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> HotKeys:
    """Find the most frequent keys with roughly ``min_rows`` rows or more, in one scan of the key columns.

    Counts are estimated from a small sample, which affects only partitioning and never the results. Any key outside
    the top ``MAX_HOT_KEYS`` has under 0.1% of the rows and does not need salting.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts_df = (
        df.select(*columns)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*columns).alias("key_hash"))
        .count()
    )
    top_keys_df = (
        counts_df.filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return HotKeys(columns, [row.key_hash for row in top_keys_df.collect()])


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a DataFrame is small enough to broadcast, based on its size as JSON."""
    return (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame ``is_small``; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if is_small(df, max_bytes) else df


def salted_lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join facts to a lookup table with one row per key, salting hot keys to distribute them across tasks.

    Equivalent to ``facts_df.join(lookup_df, keys, how)`` for inner and all left joins. Fact rows with a hot key are
    salted by ``spread_by``, a column that varies within the key, and only hot lookup rows are replicated per salt.
    With no hot keys this is a plain join. Pass ``hot_keys`` if they can be found more cheaply than from ``facts_df``.

    Spark's built-in skew join handling is not enough: it does not apply when a side is aggregated on the join key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows.")
    if any(
        facts_df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys
    ):
        raise TypeError(
            "Keys of different types hash differently, so the two sides would not be salted alike."
        )
    if hot_keys is None:
        hot_keys = find_hot_keys(facts_df, keys)
    if not hot_keys:
        return facts_df.join(lookup_df, list(keys), how)
    num_salts = F.when(hot_keys.matches(), NUM_SALT_BUCKETS).otherwise(1)
    salted_df = facts_df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join with null-safe key equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
