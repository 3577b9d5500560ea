import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.collisions import (
    CollisionSettings,
    TopKSearch,
    SortedProjectionIndex,
)
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tests.llm.samples import collect_records

SCHEMA = "vec_id long, embedding array<float>, shard string"


def exact_neighbour_pairs(ids, vectors, query_mask, k):
    scores = np.where(
        ids[query_mask, None] == ids, -np.inf, vectors[query_mask] @ vectors.T
    )
    return {
        (query_id, neighbour_id)
        for query_id, row in zip(ids[query_mask], scores)
        for neighbour_id in ids[np.lexsort((ids, -row))[:k]]
    }


def test_sorted_index_collision_counts_match_brute_force():
    rng = np.random.default_rng(1)
    projected = rng.normal(size=(101, 9))
    centres = rng.normal(size=(7, 9))
    radii = rng.random(7)
    expected = (np.abs(projected - centres[:, None]) <= radii[:, None, None]).sum(
        axis=2
    )
    assert (
        SortedProjectionIndex(projected).collisions(centres, radii) == expected
    ).all()


@pytest.mark.parametrize(
    ("dimensions", "length_spread", "projections", "verified_share"),
    [
        (64, 0.0, 128, 0.3),
        (64, 1.0, 128, 0.3),
        (3, 0.3, 128, 0.3),
        (300, 0.1, 128, 0.8),
        (300, 0.1, 1_204, 0.3),
    ],
)
def test_recall_is_high_and_projections_prune_candidates(
    dimensions, length_spread, projections, verified_share
):
    rng = np.random.default_rng(2)
    ids = np.arange(8_000)
    vectors = rng.normal(size=(len(ids), dimensions))
    vectors *= (
        rng.lognormal(0, length_spread, len(ids)) / np.linalg.norm(vectors, axis=1)
    )[:, None]
    search = TopKSearch(ids[:100], vectors[:100], 20, CollisionSettings(projections))
    search.scan(ids, vectors)
    actual = {
        (query_id, neighbour_id)
        for query_id, row in enumerate(search.ids)
        for neighbour_id in row
    }
    assert (
        len(actual & exact_neighbour_pairs(ids, vectors, ids < 100, 20)) >= 0.95 * 2_000
    )
    assert search.verified < verified_share * 100 * len(ids)


def test_recall_scores_and_ranks_on_the_embeddings(spark, large_data):
    table = pq.read_table(f"{large_data}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = exact_neighbour_pairs(ids, vectors, ids % 20 == 0, 20)
    embeddings_df = spark.read.parquet(f"{large_data}/embeddings.parquet")
    multi_task_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 20, rows_per_task=90
    )
    for actual in collect_records(
        queries.embedding_neighbours(spark, large_data)
    ), collect_records(multi_task_df):
        assert len(actual) == len(expected)
        assert len(
            {(row["query_id"], row["vec_id"]) for row in actual} & expected
        ) >= 0.9 * len(expected)
        actual.sort(key=lambda row: (row["query_id"], -row["score"], row["vec_id"]))
        assert [row["rank"] for row in actual] == list(range(1, 21)) * (
            len(actual) // 20
        )
        for row in actual:
            query_index, neighbour_index = np.searchsorted(
                ids, [row["query_id"], row["vec_id"]]
            )
            assert row["score"] == pytest.approx(
                vectors[query_index] @ vectors[neighbour_index], abs=1e-12
            )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (2, [2, 1]),
        (1, [2, -1]),
        (3, [-5, 0]),
        (4, [1, 0]),
        (4, [9, 9]),
        (5, [1]),
    ]
    rows = [
        (vec_id, list(map(float, vector)), "extra") for vec_id, vector in valid_rows
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows += [
        (20 * (n + 1), vector, None) for n, vector in enumerate(invalid_vectors)
    ] + [(None, [7.0, 7.0], None)]
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    actual = collect_records(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20
        ).orderBy("rank")
    )
    assert [tuple(row.values()) for row in actual] == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 4, 1.0),
        (0, 4, 3, -5.0),
    ]


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert collect_records(find_nearest_neighbours(empty_df, empty_df, 5)) == []
