"""MinHash signatures for all passages of a text at once, and verification of the resulting candidate pairs.

In the Cartesian tree of a text's token hashes, each node is the minimum hash of the range its subtree covers. Every
passage within that range that contains the node has it as its MinHash, so the triple (left, centre, right), called a
compact window, represents all of them. Only about 2n / (t + 1) nodes cover t or more tokens. See Peng, Wang and
Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation", SIGMOD 2023.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm import arrays

# Hashing uses many times the memory of its input, so words are hashed in small batches.
_HASH_BATCH_BYTES = 2**15


@dataclass(frozen=True)
class PassageSettings:
    """Passages of ``min_words`` words match if the Jaccard similarity of their shingles is at least ``similarity``.

    A pair becomes a candidate if all ``band_size`` MinHashes agree in any of the LSH ``bands``. Identical passages are
    always candidates; with the defaults, recall is 98% for an isolated pair at the minimum length and similarity.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 4
    band_size: int = 2

    def __post_init__(self) -> None:
        if not (1 <= self.span <= 7_000 and 1 <= self.bands <= 60):
            raise ValueError(
                "A passage must hold 1 to 7,000 shingles, and there must be 1 to 60 bands."
            )

    @property
    def span(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


class Shingles:
    """Concatenated word shingle hashes for a batch of texts. Each shingle is indexed by its first word's position."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        data, self.byte_offsets = arrays.flatten_to_bytes(texts)
        self.word_starts, self.word_ends = arrays.find_word_bounds(
            data, self.byte_offsets
        )
        word_hashes = np.zeros(len(self.word_starts) + width - 1, np.uint64)
        for batch in arrays.slice_by_size(
            self.word_ends - self.word_starts, _HASH_BATCH_BYTES
        ):
            starts = self.word_starts[batch]
            ends = self.word_ends[batch]
            word_hashes[batch] = arrays.RollingHash(data[starts[0] : ends[-1]]).between(
                starts - starts[0], ends - starts[0]
            )
        self.hashes = arrays.RollingHash(word_hashes).windows(width)
        self.offsets = np.searchsorted(self.word_starts, self.byte_offsets)
        # Positions between a text's end and the next text's offset do not start a complete shingle.
        self.ends = np.maximum(self.offsets[1:] - width + 1, self.offsets[:-1])

    def room(self) -> np.ndarray:
        """Return, for each position, the number of complete shingles remaining in its text."""
        return np.repeat(self.ends, np.diff(self.offsets)) - np.arange(len(self.hashes))


def find_compact_windows(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, span: int
) -> np.ndarray:
    """Return rows left, centre and right (exclusive) for the Cartesian tree nodes covering at least ``span`` values.

    Builds one tree per (start, end) range, processing all trees level by level. On ties the leftmost value is the
    ancestor; a chain of ties is built in one step, so repetitive text does not inflate the iteration count.
    """
    candidates = _find_half_span_minima(values, span)
    nodes = [np.empty((3, 0), np.int64)]
    while (covers_span := ends - starts >= span).any():
        starts = np.sort(starts[covers_span])
        ends = np.sort(ends[covers_span])
        first = np.searchsorted(candidates, starts)
        counts = np.searchsorted(candidates, ends) - first
        positions = candidates[arrays.expand_ranges(first, counts)]
        offsets = arrays.lengths_to_offsets(counts)
        level_values = values[positions]
        roots = np.flatnonzero(
            level_values
            == np.repeat(np.minimum.reduceat(level_values, offsets[:-1]), counts)
        )
        subtree = arrays.find_segment_indices(offsets, roots)
        centre = positions[roots]
        is_chain_start = arrays.is_run_start(subtree)
        left = np.where(is_chain_start, starts[subtree], np.roll(centre, 1) + 1)
        right = ends[subtree]
        nodes.append(np.stack([left, centre, right])[:, right - left >= span])
        starts = np.concatenate([left, centre[np.roll(is_chain_start, -1)] + 1])
        ends = np.concatenate([centre, ends])
    windows = np.concatenate(nodes, axis=1)
    return windows[:, np.argsort(windows[1])]


def compute_band_signatures(
    shingles: Shingles, band: int, settings: PassageSettings
) -> tuple[np.ndarray, ...]:
    """Compute a band's signatures by joining the compact windows of its hash functions on passage start.

    Returns the signature, first start, last start and anchor of each run of passages with the same MinHashes. The
    anchor is the position of the first MinHash and is used to align the run with a matching run in another text.
    """
    span, windows = settings.span, []
    seeds = arrays.splitmix64_mix(
        np.arange(1, settings.band_size + 1, dtype=np.uint64)
        + np.uint64(band * settings.band_size)
    )
    for seed in seeds:
        hashes = ((shingles.hashes * (seed | np.uint64(1))) >> np.uint64(32)).astype(
            np.uint32
        )
        left, centre, right = find_compact_windows(
            hashes, shingles.offsets[:-1], shingles.ends, span
        )
        windows.append(
            np.stack(
                [
                    np.maximum(left, centre - span + 1),
                    np.minimum(centre, right - span),
                    centre,
                ]
            )
        )

    first = np.sort(np.concatenate([window[0] for window in windows]))
    first = first[arrays.is_run_start(first)]
    _, last_starts, centres = np.stack(
        [
            window[:, arrays.find_segment_indices(window[0], first)]
            for window in windows
        ],
        axis=1,
    )
    signature = np.full(len(first), seeds[0])
    for centre in centres:
        signature = arrays.splitmix64_mix(signature ^ shingles.hashes[centre])
    return signature.view(np.int64), first, last_starts.min(axis=0), centres[0]


def find_self_repeat_shifts(
    shingles: Shingles,
    signature: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    anchor: np.ndarray,
    span: int,
) -> np.ndarray:
    """Return each run's distance to its signature's previous occurrence in the text if the words match, otherwise 0."""
    text_idx = arrays.find_segment_indices(shingles.offsets, anchor)
    order = np.argsort(signature, kind="stable")
    repeat_idx = np.flatnonzero(~arrays.is_run_start(signature[order]))
    run_idx = order[repeat_idx]
    lag = anchor[run_idx] - anchor[order[repeat_idx - 1]]
    in_same_text = (lag > 0) & (
        first[run_idx] - lag >= shingles.offsets[text_idx[run_idx]]
    )
    run_idx = run_idx[in_same_text]
    lag = lag[in_same_text]

    hasher = arrays.RollingHash(shingles.hashes)
    start = first[run_idx]
    end = last[run_idx] + span
    shift = np.zeros(len(signature), np.int64)
    shift[run_idx] = np.where(
        hasher.between(start, end) == hasher.between(start - lag, end - lag), lag, 0
    )
    return shift


def verify_excerpt_pairs(
    later: np.ndarray,
    earlier: np.ndarray,
    offsets: np.ndarray,
    may_overlap: np.ndarray,
    settings: PassageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Verify candidate excerpt pairs and return the matching runs in ``later`` (see ``find_matching_runs``).

    Excerpts are given as shingle hashes delimited by ``offsets``. Each passage is compared with the passage at the
    same position in the other excerpt.
    """
    later_idx, earlier_idx = _align_shingles(
        later, earlier, offsets, np.repeat(may_overlap, np.diff(offsets)), settings.span
    )
    return find_matching_runs(later_idx, earlier_idx, offsets, settings)


def find_matching_runs(
    later_idx: np.ndarray,
    earlier_idx: np.ndarray,
    offsets: np.ndarray,
    settings: PassageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last shingle of each matching run, given the positions of aligned shingle pairs.

    Overlapping matching passages are merged into a run. Each run is trimmed to its outermost shared shingles and kept
    only if it still meets the minimum length.
    """
    span, size = settings.span, offsets[-1]
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    num_shared = _count_range_coverage(
        np.maximum(np.maximum(later_idx, earlier_idx) - span + 1, 0),
        np.minimum(later_idx, earlier_idx) + 1,
        size,
    )
    matches = np.flatnonzero(
        (remaining >= span)
        & (num_shared >= settings.similarity * (2 * span - num_shared))
    )
    starts, ends = arrays.find_true_runs(
        _count_range_coverage(matches, matches + span, size) > 0, offsets
    )

    later_idx = np.sort(later_idx)
    first = later_idx[np.searchsorted(later_idx, starts)]
    last = later_idx[np.searchsorted(later_idx, ends) - 1]
    meets_min_length = last - first + 1 >= span
    return first[meets_min_length], last[meets_min_length]


def _find_half_span_minima(values: np.ndarray, span: int) -> np.ndarray:
    """Return positions that are the minimum over half a span on one side. Only these nodes can cover a full span."""
    minima = arrays.sliding_minimum(values, span // 2 + 1)
    is_candidate = np.zeros(len(values), bool)
    for side in slice(len(minima)), slice(len(values) - len(minima), None):
        is_candidate[side] |= values[side] == minima
    return np.flatnonzero(is_candidate)


def _align_shingles(
    later: np.ndarray,
    earlier: np.ndarray,
    offsets: np.ndarray,
    may_overlap: np.ndarray,
    span: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Match equal shingles one-to-one: first at the same position, then those shifted by an insertion or deletion."""
    is_aligned = later == earlier
    # Skip overlapping excerpts of the same text, where a shifted shingle could match itself.
    unmatched_idx = np.flatnonzero(~is_aligned & ~may_overlap)
    excerpt_salt = arrays.splitmix64_mix(
        arrays.find_segment_indices(offsets, unmatched_idx).astype(np.uint64)
    )
    _, later_idx, earlier_idx = np.intersect1d(
        later[unmatched_idx] ^ excerpt_salt,
        earlier[unmatched_idx] ^ excerpt_salt,
        return_indices=True,
    )
    later_idx = unmatched_idx[later_idx]
    earlier_idx = unmatched_idx[earlier_idx]
    aligned_idx = np.flatnonzero(is_aligned)
    within_span = np.abs(later_idx - earlier_idx) < span
    return np.concatenate([aligned_idx, later_idx[within_span]]), np.concatenate(
        [aligned_idx, earlier_idx[within_span]]
    )


def _count_range_coverage(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the ranges that cover each position."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )[:size]
