"""Query-aware LSH with collision counting: the search each task runs on its shard of the vectors.

Each random projection of the vectors is stored as a sorted array. A vector collides with a query if it falls in a
window centred on the query's projection, and vectors that reach the collision threshold are scored exactly. Virtual
rehashing widens the windows over the same arrays until the radius covers the k-th best vector found. See Huang et al.,
"Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search", VLDB 2015.

Maximum inner product search is reduced to nearest neighbour search by scaling a block of vectors of similar norm into
the unit ball and adding a dimension that places them on the unit sphere.
"""

import math
from dataclasses import dataclass

import numpy as np

_VECTORS_PER_BLOCK = 1_024
_QUERIES_PER_BLOCK = 1_024
_VERIFY_BATCH_VALUES = 2**16
_CALIBRATION_TRIALS = 4_096


@dataclass(frozen=True)
class CollisionSettings:
    """LSH parameters. A window's half-width is ``width`` times the radius, which is multiplied by ``growth`` per step.

    The collision threshold is calibrated so that a vector exactly at the search radius is missed with probability
    ``miss_rate``. Closer vectors are missed less often. More ``projections`` mean fewer false positives to verify.
    """

    projections: int = 128
    width: float = 1.2
    first_radius: float = 0.25
    growth: float = 1.5
    miss_rate: float = 0.05
    seed: int = 0


class RandomProjections:
    """Block-orthogonal random directions and their calibrated collision threshold. Both are data-independent."""

    def __init__(self, dimensions: int, settings: CollisionSettings) -> None:
        rng = np.random.default_rng(settings.seed)
        basis_size = min(dimensions, settings.projections)
        bases = np.linalg.qr(
            rng.normal(
                size=(
                    math.ceil(settings.projections / basis_size),
                    dimensions,
                    basis_size,
                )
            )
        ).Q
        self.directions = np.hstack(bases)[:, : settings.projections] * math.sqrt(
            dimensions
        )
        # At this radius and above, the windows cover the whole unit sphere.
        self.widest_radius = 2.01 * math.sqrt(dimensions) / settings.width
        samples = _l2_normalise(rng.normal(size=(_CALIBRATION_TRIALS, dimensions)))
        collision_counts = (np.abs(samples @ self.directions) <= settings.width).sum(
            axis=1
        )
        self.threshold = int(
            np.quantile(collision_counts, settings.miss_rate, method="lower")
        )


class SortedProjectionIndex:
    """Sorted projections of a block. Every array prefix is stored as a bitmap, so a window is the XOR of two bitmaps."""

    def __init__(self, projected: np.ndarray) -> None:
        order = np.argsort(projected.T, axis=1)
        self._values = np.take_along_axis(projected.T, order, axis=1).copy()
        num_projections, self._size = order.shape
        bits = np.zeros(
            (num_projections, self._size + 1, 8 * math.ceil(self._size / 64)), np.uint8
        )
        bits[
            np.arange(num_projections)[:, None],
            np.arange(1, self._size + 1),
            order // 8,
        ] = (
            128 >> order % 8
        )
        self._prefixes = np.bitwise_or.accumulate(bits.view(np.uint64), axis=1)

    def collisions(self, centres: np.ndarray, half_width: np.ndarray) -> np.ndarray:
        """Count, per query and vector, the projections where the vector is within ``half_width`` of the query."""
        counts = np.zeros(
            (len(centres), self._size), np.min_scalar_type(len(self._values))
        )
        for values, prefixes, centre in zip(self._values, self._prefixes, centres.T):
            low = np.searchsorted(values, centre - half_width)
            high = np.searchsorted(values, centre + half_width, "right")
            counts += np.unpackbits(
                (prefixes[high] ^ prefixes[low]).view(np.uint8),
                axis=1,
                count=self._size,
            )
        return counts


class TopKSearch:
    """Tracks the running top ``k`` vectors per query in ``ids`` and ``scores``. Empty slots have a score of -inf."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        settings: CollisionSettings,
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._settings = settings
        self._lengths = np.linalg.norm(queries, axis=1)
        self._projections = RandomProjections(queries.shape[1] + 1, settings)
        self._centres = _l2_normalise(queries) @ self._projections.directions[:-1]
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.verified = 0

    def scan(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search the vectors in blocks by descending norm, so that early results narrow the later windows."""
        norms = np.linalg.norm(vectors, axis=1)
        for block in _split_into_blocks(np.lexsort((ids, -norms)), _VECTORS_PER_BLOCK):
            max_norm = norms[block[0]]
            augmented = np.column_stack(
                [vectors[block] / max_norm, np.sqrt(1 - (norms[block] / max_norm) ** 2)]
            )
            index = SortedProjectionIndex(augmented @ self._projections.directions)
            for query_idx in _split_into_blocks(
                np.arange(len(self._queries)), _QUERIES_PER_BLOCK
            ):
                self._widen_until_done(
                    query_idx, index, ids[block], vectors[block], max_norm
                )

    def _widen_until_done(
        self,
        query_idx: np.ndarray,
        index: SortedProjectionIndex,
        ids: np.ndarray,
        vectors: np.ndarray,
        max_norm: float,
    ) -> None:
        max_radius = self._projections.widest_radius
        seen = self._query_ids[query_idx, None] == ids
        target_radius = self._distance_of_last(query_idx, max_norm)
        radius = np.where(
            np.isfinite(target_radius), target_radius, self._settings.first_radius
        )
        while len(query_idx):
            counts = index.collisions(
                self._centres[query_idx], radius * self._settings.width
            )
            is_candidate = (counts >= self._projections.threshold) & ~seen
            local_query_idx, vector_idx = np.nonzero(is_candidate)
            self._verify(query_idx[local_query_idx], vector_idx, ids, vectors)
            target_radius = np.minimum(
                self._distance_of_last(query_idx, max_norm), max_radius
            )
            is_active = radius < target_radius
            radius = np.minimum(radius * self._settings.growth, target_radius)[
                is_active
            ]
            query_idx = query_idx[is_active]
            seen = (seen | is_candidate)[is_active]

    def _distance_of_last(self, query_idx: np.ndarray, max_norm: float) -> np.ndarray:
        """Convert each query's k-th best score to a distance on the block's sphere, plus a rounding tolerance."""
        cosine = self.scores[query_idx, -1] / (self._lengths[query_idx] * max_norm)
        return np.sqrt(np.maximum(2 - 2 * cosine, 0)) + 1e-6

    def _verify(
        self,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        self.verified += len(query_idx)
        scores = np.empty(len(query_idx))
        for batch in _split_into_blocks(
            np.arange(len(query_idx)), max(1, _VERIFY_BATCH_VALUES // vectors.shape[1])
        ):
            scores[batch] = (
                self._queries[query_idx[batch]] * vectors[vector_idx[batch]]
            ).sum(axis=1)

        meets_cutoff = scores >= self.scores[query_idx, -1]
        updated_idx = np.unique(query_idx[meets_cutoff])
        k = self.scores.shape[1]
        query_idx = np.concatenate([np.repeat(updated_idx, k), query_idx[meets_cutoff]])
        scores = np.concatenate(
            [self.scores[updated_idx].ravel(), scores[meets_cutoff]]
        )
        candidate_ids = np.concatenate(
            [self.ids[updated_idx].ravel(), ids[vector_idx[meets_cutoff]]]
        )
        order = np.lexsort((candidate_ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            scores[top_k],
            candidate_ids[top_k],
        )


def _split_into_blocks(indices: np.ndarray, block_size: int) -> list[np.ndarray]:
    return [
        indices[start : start + block_size]
        for start in range(0, len(indices), block_size)
    ]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
