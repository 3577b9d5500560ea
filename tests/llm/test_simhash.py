import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyhouse.llm import anchors
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    extra_columns_preserved,
    generate_text,
    collect_records,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_component_labels(fingerprints, labels, max_distance):
    values = np.array(fingerprints).view(np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while (
        (propagated_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
        != labels
    ).any():
        labels = propagated_labels
    return labels.tolist()


def test_near_duplicate_groups_match_all_pairs_comparison(spark, mixed_documents):
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in mixed_documents], np.uint64
    )
    ids = [doc_id for doc_id, _ in mixed_documents]
    components = reference_component_labels(
        fingerprints, [10**9 if doc_id is None else doc_id for doc_id in ids], 4
    )
    actual = collect_records(
        find_near_duplicate_groups(documents(spark, mixed_documents))
    )
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), components)
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)


@pytest.mark.parametrize("distance", [1, 4])
def test_anchors_preserve_connectivity_of_pairs_chains_and_dense_clusters(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(anchors, "RESIDENTS_PER_BLOCK", 8)
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    seeds = [rng.getrandbits(64) for _ in range(600)]
    fingerprints = seeds + [
        flip_random_bits(seed, distance + i % 2) for i, seed in enumerate(seeds)
    ]
    fingerprints += [flip_random_bits(seeds[0], rng.randint(1, 3)) for _ in range(400)]
    for _ in range(40):
        fingerprints.append(flip_random_bits(fingerprints[-1], distance))
    nodes = np.unique(np.array(fingerprints, np.uint64)).view(np.int64)

    edges_df = anchors.near_links(
        spark.createDataFrame(pa.table({"fingerprint": nodes})), distance
    )
    parents = {
        row["node"]: row["parent"]
        for row in collect_records(connected_components(edges_df))
    }
    assert [
        parents.get(node, node) for node in nodes.tolist()
    ] == reference_component_labels(nodes, nodes, distance)
    assert edges_df.count() < 3 * len(nodes)


def test_components_of_long_shuffled_paths(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    paths = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    actual = collect_records(
        connected_components(spark.createDataFrame(edges, "node long, parent long"))
    )
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert sorted((row["node"], row["parent"]) for row in actual) == sorted(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(50, 3_000)
    rows = EDGE_CASE_DOCUMENTS + [
        (3, text),
        (2, text.replace("a", "A")),
        (4, f"{text} more"),
    ]
    actual = collect_records(drop_near_duplicates(documents(spark, rows)))
    assert sorted(row["doc_id"] for row in actual) == [
        -5,
        2,
        9001,
        9004,
        9005,
        9006,
        9007,
        9008,
        9009,
        9010,
        9010,
    ]
    assert extra_columns_preserved(actual)


def test_empty_table(spark):
    assert collect_records(find_near_duplicate_groups(documents(spark, []))) == []
