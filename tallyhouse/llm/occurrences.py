"""Group occurrences of hashed content under heavy skew, where most keys are unique and a few are very frequent."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import materialize

HOT_KEY_ROWS = 2_000
MAX_HOT_KEYS = 100_000
MAX_SALTS = 4_096
_SAMPLED_ROWS_PER_SALT = 20


def salt_hot_keys(
    texts: DataFrame,
    extract_occurrences: Callable[[DataFrame], DataFrame],
    key: str,
    position_cols: Sequence[str],
) -> DataFrame:
    """Return ``extract_occurrences(texts)`` with a ``salt`` column that splits hot keys and is null for other keys.

    Key frequencies are estimated from a small sample of the texts, which avoids materialising or recomputing the
    occurrences. The sample only affects partitioning. At most ``MAX_HOT_KEYS`` hashes are broadcast; every other key
    has a smaller share of the rows than any of those.
    """
    sample = extract_occurrences(
        texts.sample(min(1.0, _SAMPLED_ROWS_PER_SALT / HOT_KEY_ROWS), seed=0)
    )
    key_counts = (
        sample.groupBy(key).count().filter(F.col("count") > _SAMPLED_ROWS_PER_SALT)
    )
    num_salts = F.least(
        F.ceil(F.col("count") / _SAMPLED_ROWS_PER_SALT), F.lit(MAX_SALTS)
    )
    hot_keys = (
        key_counts.orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, num_salts.alias("salts"))
    )
    occurrences = extract_occurrences(texts).join(F.broadcast(hot_keys), key, "left")
    return occurrences.withColumn(
        "salt", F.pmod(F.xxhash64(*position_cols), F.col("salts"))
    ).drop("salts")


def find_duplicate_occurrences(
    salted: DataFrame,
    key: str,
    position_cols: Sequence[str],
    content: Sequence[str] = (),
) -> DataFrame:
    """Return the position of each duplicate (``here``) and of its first occurrence (``first``), as structs.

    Occurrences are duplicates if they match on the hash ``key`` and the ``content`` columns. The first occurrence is
    found per salt bucket, and only those rows are compared to find the global first.
    """
    salt_window = (
        Window.partitionBy(key, "salt", *content)
        .orderBy(*position_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_first = F.col("here") == F.col("first")
    is_salted = F.col("salt").isNotNull()
    keep_conditions = {key: is_salted} | dict.fromkeys(content, is_first)
    with_local_first = materialize(
        salted.withColumn(
            "first",
            F.struct(
                *[F.first(name).over(salt_window).alias(name) for name in position_cols]
            ),
        )
        .withColumn("here", F.struct(*position_cols))
        .filter(is_salted | ~is_first)
        .select(
            "here",
            "first",
            *[
                F.when(condition, F.col(name)).alias(name)
                for name, condition in keep_conditions.items()
            ],
        )
    )
    first_per_salt = (
        with_local_first.filter(is_first).select(key, *content, "first").distinct()
    )
    global_first = (
        F.min("first").over(Window.partitionBy(key, *content)).alias("overall")
    )
    local_to_global = materialize(
        first_per_salt.select(key, "first", global_first).filter("overall != first")
    )
    with_global_first = with_local_first.join(
        broadcast_if_small(local_to_global), [key, "first"], "left"
    )
    return with_global_first.select(
        "here", F.coalesce("overall", "first").alias("first")
    ).filter(~is_first)
