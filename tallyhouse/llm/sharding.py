"""Assign rows to size-balanced shards using longest-processing-time (LPT) scheduling.

Groups are processed in descending size order, and each is assigned to the least loaded shard. Groups of equal size are
interchangeable, so the schedule needs only the group count per size. A total of B bytes has at most sqrt(2B) distinct
sizes. Only those counts are streamed through the heap; the scheduler never collects groups or rows.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import unpack_row_struct
from tallyhouse.llm.work import stored, with_row_ids
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.operators.running import with_row_numbers
from tallyhouse.session import materialize


def assign_shards(
    df: DataFrame, size: str, group: str, order: str, shards: int
) -> DataFrame:
    """Add each row's ``shard`` and its contiguous, zero-based ``slot`` in it. Rows in a ``group`` share a shard.

    Shard loads differ by at most the size of the largest group. A group's rows get consecutive slots sorted by
    ``order``, and duplicate rows each get their own. Null is treated as a regular group, a null or negative size counts
    as 0, and ties go to the lower shard id. Existing ``shard`` or ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    rows_with_ids = with_row_ids(df)
    row = F.col("row")
    members = rows_with_ids.select(
        "row_id",
        # A hash collision is harmless: it only puts both groups in the same shard.
        F.xxhash64(row[group]).alias("group"),
        F.greatest(row[size].cast("long"), F.lit(0)).alias("size"),
        row[order].alias("order"),
    )
    return unpack_row_struct(
        rows_with_ids.join(_assign_shard_slots(members, shards), "row_id"),
        {"shard": F.col("shard"), "slot": F.col("slot")},
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def allocate_to_least_loaded(
    load_heap: list[tuple[int, int]], size: int, count: int
) -> list[int]:
    """Allocate ``count`` equal-sized groups, updating the (load, shard) heap in place, and return the count per shard."""
    allocations = [0] * len(load_heap)
    while count:
        # Shards within one group of the minimum load are filled round-robin, so whole rounds can be allocated at once.
        candidates = [heapq.heappop(load_heap)]
        while (
            load_heap
            and len(candidates) < count
            and load_heap[0] < (candidates[0][0] + size, candidates[0][1])
        ):
            candidates.append(heapq.heappop(load_heap))
        n_rounds = count // len(candidates)
        if load_heap and size:
            n_rounds = max(
                1, min(n_rounds, (load_heap[0][0] - candidates[-1][0]) // size)
            )
        for load, shard in candidates:
            allocations[shard] += n_rounds
            heapq.heappush(load_heap, (load + n_rounds * size, shard))
        count -= n_rounds * len(candidates)
    return allocations


@stored
def _assign_shard_slots(members: DataFrame, shards: int) -> DataFrame:
    groups = materialize(members.groupBy("group").agg(F.sum("size").alias("size")))
    size_counts = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    schedule = size_counts.mapInArrow(
        partial(_schedule_groups, shards), "size long, last_ranks array<long>"
    )

    ranked = materialize(with_row_numbers(groups, ["size"], ["group"], "rank"))
    shard = F.size(F.filter("last_ranks", lambda last_rank: last_rank < F.col("rank")))
    assignments = salted_lookup_join(
        ranked, schedule, ["size"], "inner", "group"
    ).select("group", shard.alias("shard"))
    sharded = salted_lookup_join(
        members.drop("size"), assignments, ["group"], "inner", "row_id"
    )
    numbered = with_row_numbers(
        sharded, ["shard"], ["group", "order", "row_id"], "number"
    )
    return numbered.select("row_id", "shard", (F.col("number") - 1).alias("slot"))


def _schedule_groups(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each group size, yield the inclusive upper bound of the group ranks assigned to each shard."""
    load_heap = [(0, shard) for shard in range(shards)]
    for batch in batches:
        size_counts = zip(batch["size"].to_pylist(), batch["count"].to_pylist())
        last_ranks = [
            list(accumulate(allocate_to_least_loaded(load_heap, size, count)))
            for size, count in size_counts
        ]
        yield pa.record_batch(
            {
                "size": batch["size"],
                "last_ranks": pa.array(last_ranks, pa.list_(pa.int64())),
            }
        )
