import heapq
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    assign_shards,
    allocate_to_least_loaded,
    write_shards,
)
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    extra_columns_preserved,
    load_documents,
    collect_records,
)


def reference_shard_loads(sizes, num_shards):
    loads = [(0, shard) for shard in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(loads, (loads[0][0] + size, loads[0][1]))
    return sorted(loads)


def assert_valid_schedule(rows, group_keys, num_shards):
    group_sizes = Counter()
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row, group_key in zip(rows, group_keys):
        group_sizes[group_key] += row["size"] or 0
        loads[row["shard"]] += row["size"] or 0
        shards_by_group[group_key].add(row["shard"])
        slots_by_shard[row["shard"]].append(row["slot"])
    assert sorted(
        (loads[shard], shard) for shard in range(num_shards)
    ) == reference_shard_loads(group_sizes.values(), num_shards)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(
    st.dictionaries(st.integers(0, 300), st.integers(1, 60), max_size=12),
    st.integers(1, 9),
)
def test_batched_allocation_matches_per_item_allocation(counts_by_size, num_shards):
    loads = [(0, shard) for shard in range(num_shards)]
    for size, count in sorted(counts_by_size.items(), reverse=True):
        assert sum(allocate_to_least_loaded(loads, size, count)) == count
    assert sorted(loads) == reference_shard_loads(
        Counter(counts_by_size).elements(), num_shards
    )


def test_document_shard_loads_match_single_heap_reference(spark, small_data):
    texts = dict(load_documents(small_data))
    actual = collect_records(queries.document_shards(spark, small_data))
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in actual
    ) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sorted(texts.items())
    ]
    assert_valid_schedule(actual, [texts[row["doc_id"]] for row in actual], 16)


def test_edge_case_rows_and_large_group_are_written_in_slot_order(
    spark, cluster_like, tmp_path
):
    rows = EDGE_CASE_DOCUMENTS + [(1, "the same row")] * 200
    sized_df = documents(spark, rows).withColumns(
        {"size": F.length("text"), "shard": F.lit("replaced")}
    )
    sharded_df = assign_shards(sized_df, "size", "text", "doc_id", 3)
    actual = collect_records(sharded_df)
    assert len(actual) == len(rows) and extra_columns_preserved(actual)
    assert_valid_schedule(actual, [row["text"] for row in actual], 3)

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, count in Counter(row["shard"] for row in actual).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(count))


def test_empty_table(spark):
    assert (
        collect_records(
            assign_shards(documents(spark, []), "doc_id", "text", "doc_id", 4)
        )
        == []
    )
