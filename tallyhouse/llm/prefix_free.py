"""Prefix-free parsing, and suffix sorting based on the resulting dictionary and parse.

A rolling hash selects some windows of the text as triggers, and each phrase extends to the end of a trigger. A text
suffix is then a phrase suffix followed by a parse suffix. Phrase suffixes with the same trigger are prefix-free, so
text suffixes sort by phrase suffix, with the parse suffix only breaking ties. Each distinct phrase is sorted once,
regardless of how often it occurs. See Boucher et al., "Prefix-Free Parsing for Building Big BWTs", 2019.

Suffixes are compared up to a fixed ``depth``, so only that much of the parse is needed after each phrase.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm import arrays

TRIGGER_SPACING = 64
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def parse_phrases(
    texts: pa.Array, depth: int, window_size: int
) -> dict[str, np.ndarray]:
    """Split texts of at least ``depth`` bytes into phrases, each with the run of suffixes that start in it.

    One in ``TRIGGER_SPACING`` windows is selected as a trigger by hash. Each suffix is assigned to the first trigger
    in its first ``depth`` bytes, falling back to the window with the minimum hash in that range. Suffixes that share
    those bytes therefore share a trigger.
    Returns each phrase's ``row``, ``trigger`` hash, ``start``, ``phrase_length`` and number of ``suffixes``.
    """
    data, offsets = arrays.flatten_to_bytes(texts)
    hashes = arrays.RollingHash(data).windows(window_size)
    # Clamp all triggers to the same minimum key. The position in the low 32 bits breaks ties in favour of the first.
    window_keys = (
        np.maximum(hashes, np.uint64(2**64 // TRIGGER_SPACING)) & ~_LOW_32_BITS_MASK
    )
    window_keys |= np.arange(len(window_keys), dtype=np.uint64)
    window_keys = arrays.sliding_minimum(window_keys, depth - window_size + 1)

    suffix_ends = offsets[1:] - depth + 1
    boundaries = np.unique(
        np.concatenate(
            [
                np.flatnonzero(arrays.is_run_start(window_keys)),
                offsets[:-1],
                suffix_ends,
            ]
        )
    )
    row = arrays.find_segment_indices(offsets, boundaries[:-1])
    in_bounds = boundaries[:-1] < suffix_ends[row]
    row = row[in_bounds]
    start = boundaries[:-1][in_bounds]
    trigger_positions = (window_keys[start] & _LOW_32_BITS_MASK).astype(np.int64)
    return {
        "row": row,
        "trigger": hashes[trigger_positions].view(np.int64),
        "start": start - offsets[row],
        "phrase_length": trigger_positions + window_size - start,
        "suffixes": np.diff(boundaries)[in_bounds],
    }


def compute_suffix_sort_keys(
    contexts: pa.Array, phrase_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Compute suffix sort keys. Each context is a phrase plus enough of the following parse to cover its last suffix.

    For suffixes with the same trigger, keys are ordered by the first ``depth`` bytes and are equal if and only if
    those bytes are equal.
    """
    data, offsets = arrays.flatten_to_bytes(contexts)
    starts = offsets[:-1]
    suffix_counts = np.diff(offsets) - depth + 1
    phrase_indices = np.repeat(np.arange(len(starts)), suffix_counts)
    suffix_offsets = arrays.expand_ranges(np.zeros_like(starts), suffix_counts)

    dictionary_ranks, entry_offsets = _rank_dictionary_suffixes(
        data, starts, phrase_lengths, suffix_counts
    )
    parse_ranks, ranks_by_depth = _rank_parse_suffixes(
        data, starts + phrase_lengths, np.diff(offsets) - phrase_lengths
    )
    remaining_depth = depth - phrase_lengths[phrase_indices] + suffix_offsets
    primary_ranks = dictionary_ranks[entry_offsets[phrase_indices] + suffix_offsets]
    secondary_ranks = ranks_by_depth[parse_ranks[phrase_indices], remaining_depth]
    return primary_ranks * len(ranks_by_depth) + secondary_ranks


def _rank_dictionary_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, suffix_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse suffix array of the distinct phrases and each input phrase's offset into it."""
    _, unique_indices, entry_ids = _sort_strings(data, starts, lengths)
    max_suffix_counts = np.zeros(len(unique_indices), np.int64)
    np.maximum.at(max_suffix_counts, entry_ids, suffix_counts)
    positions = arrays.expand_ranges(starts[unique_indices], max_suffix_counts)
    _, _, ranks = _sort_strings(
        data,
        positions,
        np.repeat((starts + lengths)[unique_indices], max_suffix_counts) - positions,
    )
    return ranks, arrays.lengths_to_offsets(max_suffix_counts)[entry_ids]


def _rank_parse_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each parse suffix's rank and a table mapping (rank, depth) to the rank of its first ``depth`` bytes."""
    sorted_suffixes, _, ranks = _sort_strings(data, starts, lengths)
    common_prefix_lengths = (sorted_suffixes[1:] != sorted_suffixes[:-1]).argmax(axis=1)
    ranks_by_depth = np.zeros((len(sorted_suffixes), lengths.max() + 1), np.int32)
    np.cumsum(
        common_prefix_lengths[:, None] < np.arange(ranks_by_depth.shape[1]),
        axis=0,
        out=ranks_by_depth[1:],
    )
    return ranks, ranks_by_depth


def _sort_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct strings as byte rows, their first-occurrence indices and each input string's rank."""
    # Rows are zero-padded and end with their length, which distinguishes padding from zero bytes in the text.
    width = int(lengths.max()) + 2
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.tri(width, k=-1, dtype=np.uint8)[lengths]
    rows[:, -2], rows[:, -1] = np.divmod(lengths, 256)
    sorted_strings, unique_indices, ranks = np.unique(
        rows.view(f"S{width}").ravel(), return_index=True, return_inverse=True
    )
    return sorted_strings.view(np.uint8).reshape(-1, width), unique_indices, ranks
