"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.work import stored
from tallyhouse.operators.joins import find_hot_keys, salted_lookup_join
from tallyhouse.session import materialize


@stored
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from ``node`` to a smaller ``parent``.

    The minimum node itself has no output row. Large-star and small-star steps alternate until the graph is a star
    forest, which takes a number of iterations logarithmic in the component size (Kiveris et al., SoCC 2014).
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(edges))
    return edges


def contract_local_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to at most one per node, pointing to the minimum node of its local component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    has_parent = parent != np.arange(len(nodes))
    return nodes[has_parent], nodes[parent[has_parent]]


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.filter("least < node AND degree > 1").count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    neighbours = _symmetrise_edges(edges)
    hot_keys = find_hot_keys(neighbours, ["node"])

    def join_min_neighbour(pairs: DataFrame, adjacency: DataFrame) -> DataFrame:
        min_neighbours = adjacency.groupBy("node").agg(
            F.least(F.min("other"), "node").alias("least")
        )
        return salted_lookup_join(
            pairs, min_neighbours, ["node"], "inner", "other", hot_keys
        )

    # Large-star: link each node's larger neighbours to the minimum of the node and its neighbours.
    large_star_edges = join_min_neighbour(
        neighbours.filter("other > node"), neighbours
    ).selectExpr("other AS node", "least AS other")
    # Small-star: link each node and its smaller neighbours to their minimum.
    node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        join_min_neighbour(large_star_edges, large_star_edges)
        .select(node.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )
