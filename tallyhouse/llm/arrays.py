"""Texts as flat numpy arrays, for work inside tasks that treats a whole batch at once."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive runs whose sizes add up to no more than ``limit`` and one more row."""
    cuts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // limit))
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(sizes)]))


def slice_by_text_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Runs of rows with about ``max_bytes`` of text, which bound a task's memory whatever the size of a batch."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between consecutive offsets, which count its elements, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and last their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the run that each position lies in."""
    return np.searchsorted(offsets, positions, "right") - 1


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return changes


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of true flags that cross none of the offsets."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1] = flags[1:] & flags[:-1]
    joined[offsets] = False
    return np.flatnonzero(flags & ~joined[:-1]), np.flatnonzero(flags & ~joined[1:]) + 1


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from every position that has so many left."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the words of flat texts. Words are separated by ASCII white space."""
    return find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class RollingHash:
    """Karp-Rabin hashes of the ranges of a sequence, each in constant time. Equal ranges hash alike anywhere."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * powers[:-1], out=self._sums[1:])
        self._inverse_powers = powers[::-1] * np.uint64(
            pow(_HASH_BASE, -len(powers), 2**64)
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """The hashes of the given ranges."""
        return splitmix64_mix(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` values from every position that has so many left."""
        return self.between(slice(None, -width), slice(width, None))
