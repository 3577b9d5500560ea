"""Approximate nearest neighbour search by inner product.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task runs the search in
``collisions`` on a (shard, block) pair, and the results for each query are merged across shards.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.collisions import CollisionSettings, TopKSearch
from tallyhouse.llm.work import stored

_CELL_KEY = ["dimensions", "shard", "block"]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: CollisionSettings = CollisionSettings(),
    rows_per_task: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` results per query: query_id, 1-based rank, vec_id and the exact inner product as ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id or a
    vector of a different dimension; if fewer than ``k`` vectors are eligible, all are returned. Ties go to the smaller
    id. Rows are skipped if the id is null or the vector is null, zero or has a null or non-finite component. Rows are
    deduplicated by id, keeping the vector that sorts first.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    vectors, queries = _clean_vectors(vectors), _clean_vectors(queries)
    num_shards, num_blocks = (
        max(1, math.ceil(rows.count() / rows_per_task)) for rows in (vectors, queries)
    )

    def assign_cells(rows: DataFrame, shard: Column, block: Column) -> DataFrame:
        cell_key = [
            F.size("embedding").alias("dimensions"),
            shard.alias("shard"),
            block.alias("block"),
        ]
        return rows.select("vec_id", "embedding", *cell_key)

    grouped_vectors = assign_cells(
        vectors, _hash_bucket(num_shards), _explode_buckets(num_blocks)
    ).groupBy(*_CELL_KEY)
    grouped_queries = assign_cells(
        queries, _explode_buckets(num_shards), _hash_bucket(num_blocks)
    ).groupBy(*_CELL_KEY)
    search = partial(_search_cell, k, settings)
    candidates = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@stored
def _clean_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _search_cell(
    k: int, settings: CollisionSettings, vectors: pa.Table, queries: pa.Table
) -> pa.Table:
    if not len(vectors) or not len(queries):
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    query_ids = queries["vec_id"].to_numpy()
    search = TopKSearch(query_ids, _to_embedding_matrix(queries), k, settings)
    search.scan(vectors["vec_id"].to_numpy(), _to_embedding_matrix(vectors))
    query_idx, rank_idx = np.nonzero(np.isfinite(search.scores))
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": search.ids[query_idx, rank_idx],
            "score": search.scores[query_idx, rank_idx],
        }
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
