"""Skew-resistant running totals, row numbers and as-of lookups.

A plain window sorts all rows of a key in a single task. These operators range-partition the rows by (keys, order)
into evenly sized blocks, so a hot key spans many blocks. Running totals are computed within each block, then combined
with the key's totals from preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.session import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, up to and including the current row.

    ``order`` should be unique within a key, since tied rows cannot be split across partitions. ``keys`` may be empty.
    Nulls are ignored, and a sum over no values is 0.
    """
    maxima = maxima or {}
    aggregates = {
        **{name: F.sum(name) for name in sums},
        **{name: F.max(name) for name in maxima},
    }
    partitioned_df = df.withColumns({**sums, **maxima}).repartitionByRange(
        *keys, *order
    )
    # Range boundaries are sampled. Materialize so both consumers below, and any retried task, see the same blocks.
    blocks_df = materialize(partitioned_df.withColumn("_block", F.spark_partition_id()))

    running_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Use one task per block (each file holds one block). Hash partitioning would assign several blocks to some tasks.
    repartitioned_df = blocks_df.repartitionById(
        max(len(blocks_df.inputFiles()), 1), "_block"
    )
    local_totals_df = repartitioned_df.withColumns(
        {name: agg.over(running_window) for name, agg in aggregates.items()}
    )
    # Safe to broadcast: at most two rows per shuffle partition, regardless of data size.
    offsets_df = F.broadcast(_compute_block_offsets(blocks_df, keys, aggregates))
    return (
        null_safe_join(local_totals_df, offsets_df, ["_block", *keys], "left")
        .withColumns(
            {
                name: F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}")
                for name in sums
            }
        )
        .withColumns({name: F.greatest(name, f"_carried.{name}") for name in maxima})
        .drop("_block", "_carried")
    )


def _compute_block_offsets(
    blocks_df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute totals over preceding blocks for each block's first and last key, the only keys that can span blocks."""
    totals_df = blocks_df.groupBy("_block", *keys).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    entry = F.struct(*keys, *aggregates)
    boundaries_df = totals_df.groupBy("_block").agg(
        F.array_distinct(F.array(F.min(entry), F.max(entry))).alias("ends")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *[agg.over(preceding_window).alias(name) for name, agg in aggregates.items()]
    )
    return boundaries_df.select("_block", F.inline("ends")).select(
        "_block", *keys, offsets.alias("_carried")
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add consecutive row numbers starting at 1 for each key, or globally if ``keys`` is empty."""
    return with_running_totals(df, keys, order, {output_column: F.lit(1).cast("long")})


def with_totals_as_of(
    probe_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
    inclusive: bool = False,
) -> DataFrame:
    """Add to each probe row the sums and maxima of its key's history before its time (at or before if ``inclusive``).

    The inputs are unioned into one timeline rather than joined, so the cost is linear in their rows with no join
    fan-out. Both should include a column, such as an id, that distinguishes rows with the same timestamp.
    """
    timeline_df = union_all(
        [
            probe_df.select(
                "*", F.lit(True).alias("_is_probe"), F.hash("*").alias("_tie")
            ),
            history_df.select(
                *keys,
                time_column,
                *sums,
                *maxima,
                F.lit(False).alias("_is_probe"),
                F.hash("*").alias("_tie"),
            ),
        ]
    )
    order = [
        time_column,
        F.asc("_is_probe") if inclusive else F.desc("_is_probe"),
        "_tie",
    ]
    totals_df = with_running_totals(
        timeline_df,
        keys,
        order,
        {name: F.col(name) for name in sums},
        {name: F.col(name) for name in maxima},
    )
    return totals_df.filter("_is_probe").drop("_is_probe", "_tie")


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, if any. ``order`` must have no ties."""
    df = materialize(df)
    history_df = df.select(*keys, order, F.struct(order, *columns).alias("previous"))
    return with_totals_as_of(df, history_df, keys, order, sums=[], maxima=["previous"])
