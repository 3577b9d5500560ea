"""Compare each excerpt with all earlier ones in its group, pruning pairs that cannot change the result.

An inverted index maps each shingle to a posting list of the excerpts that contain it. An excerpt is compared with the
first posting of each of its shingles, then the next two, the next four and so on. Once a shingle's posting list is
exhausted, no remaining candidate shares that shingle. The search therefore stops when even a candidate containing all
the other shingles would match no new words. For most excerpts this takes at most one round.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm import arrays
from tallyhouse.llm.compact_windows import (
    PassageSettings,
    Shingles,
    find_matching_runs,
    verify_excerpt_pairs,
)
from tallyhouse.llm.corpus import DOCUMENT_KEY

_BATCH_BYTES = 2**20
_SHINGLES_PER_BATCH = 2**18


def matches_in_groups(
    settings: PassageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges that match an earlier excerpt, each with its ``source``.

    Input rows must be sorted by ``group``, earliest first. An excerpt's ``text`` starts at byte ``origin`` of its
    document and at word ``place`` in the group's aligned coordinates. Only the ``words`` words after the first ``lead``
    are checked; the surrounding context is there only for later excerpts to match against.
    """
    for batch in _rebatch_by_group(batches):
        yield from _PassageMatcher(batch, settings).matches()


class _PassageMatcher:
    """Match excerpts in a batch of complete groups using an inverted shingle index, tracking the matched words."""

    def __init__(self, batch: pa.RecordBatch, settings: PassageSettings) -> None:
        self.settings = settings
        self.shingles = Shingles(batch["text"], settings.shingle_words)
        self.keys = {name: batch[name].to_numpy() for name in DOCUMENT_KEY}
        self.place = batch["place"].to_numpy()
        self.origin = batch["origin"].to_numpy()
        self.starts = self.shingles.offsets[:-1] + batch["lead"].to_numpy()
        self.counts = np.maximum(
            batch["words"].to_numpy() - settings.shingle_words + 1, 0
        )
        self.row = np.repeat(
            np.arange(len(batch), dtype=np.int32), np.diff(self.shingles.offsets)
        )
        self.matched = np.zeros(len(self.row), bool)

        shingle_keys = (
            self.shingles.hashes ^ batch["group"].to_numpy().view(np.uint64)[self.row]
        )
        order = np.argsort(shingle_keys, kind="stable")
        is_new_key = arrays.is_run_start(shingle_keys[order])
        is_new_posting = is_new_key | arrays.is_run_start(self.row[order])
        posting_indices = np.cumsum(is_new_posting, dtype=np.int32) - 1
        # ``holders`` stores the posting lists. The earlier rows with a shingle are ``holders[head : head + earlier]``.
        self.holders = self.row[order[is_new_posting]]
        self.head, self.earlier = np.empty((2, len(order)), np.int32)
        self.head[order] = np.maximum.accumulate(
            np.where(is_new_key, posting_indices, 0)
        )
        self.earlier[order] = posting_indices
        self.earlier -= self.head

    def matches(self) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.slice_by_size(self.counts, _SHINGLES_PER_BATCH):
            rows = np.arange(chunk.start, chunk.stop)
            num_visited = 0
            while len(probes := self._promising(rows, num_visited)):
                for later_rows, earlier_rows in self._pairs(probes, num_visited):
                    yield self._compare(later_rows, earlier_rows)
                rows = np.unique(self.row[probes])
                num_visited = 2 * num_visited + 1

    def _promising(self, rows: np.ndarray, num_visited: int) -> np.ndarray:
        """Return the shingle positions whose postings beyond the first ``num_visited`` could still match new words."""
        positions = arrays.expand_ranges(self.starts[rows], self.counts[rows])
        pending = np.flatnonzero(self.earlier[positions] > num_visited)
        first, last = find_matching_runs(
            pending,
            pending,
            arrays.lengths_to_offsets(self.counts[rows]),
            self.settings,
        )
        has_new_words = self._adds_words(positions[first], positions[last])
        probes = arrays.expand_ranges(
            positions[first[has_new_words]], (last - first + 1)[has_new_words]
        )
        return probes[self.earlier[probes] > num_visited]

    def _pairs(
        self, probes: np.ndarray, num_visited: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each probe's row with the next ``num_visited + 1`` earlier rows in the probe's posting list."""
        counts = np.minimum(self.earlier[probes] - num_visited, num_visited + 1)
        for chunk in arrays.slice_by_size(counts, _SHINGLES_PER_BATCH):
            later_rows = np.repeat(self.row[probes[chunk]], counts[chunk]).astype(
                np.int64
            )
            earlier_rows = self.holders[
                arrays.expand_ranges(
                    self.head[probes[chunk]] + num_visited, counts[chunk]
                )
            ]
            later_rows, earlier_rows = np.divmod(
                np.unique(later_rows * len(self.place) + earlier_rows), len(self.place)
            )
            for pair_chunk in arrays.slice_by_size(
                self.counts[later_rows], _SHINGLES_PER_BATCH
            ):
                yield later_rows[pair_chunk], earlier_rows[pair_chunk]

    def _compare(
        self, later_rows: np.ndarray, earlier_rows: np.ndarray
    ) -> pa.RecordBatch:
        """Verify row pairs, then record and return the runs that match new words."""
        shingles = self.shingles
        counts = self.counts[later_rows]
        later_positions = arrays.expand_ranges(self.starts[later_rows], counts)
        offsets = arrays.lengths_to_offsets(counts)
        aligned_starts = (
            self.starts[later_rows]
            - shingles.offsets[later_rows]
            + self.place[later_rows]
            - self.place[earlier_rows]
        )
        earlier_positions = arrays.expand_ranges(
            shingles.offsets[earlier_rows] + aligned_starts, counts
        )
        paired_rows = np.repeat(earlier_rows, counts)
        in_bounds = (earlier_positions >= shingles.offsets[paired_rows]) & (
            earlier_positions < shingles.ends[paired_rows]
        )
        later_hashes = shingles.hashes[later_positions]
        earlier_hashes = np.where(
            in_bounds,
            shingles.hashes.take(earlier_positions, mode="clip"),
            ~later_hashes,
        )
        same_text = np.logical_and.reduce(
            [key[later_rows] == key[earlier_rows] for key in self.keys.values()]
        )
        first, last = verify_excerpt_pairs(
            later_hashes, earlier_hashes, offsets, same_text, self.settings
        )

        source = paired_rows[first]
        first = later_positions[first]
        last = later_positions[last]
        _, run_indices = np.unique(first * len(self.row) + last, return_index=True)
        run_indices = run_indices[
            self._adds_words(first[run_indices], last[run_indices])
        ]
        source = source[run_indices]
        first = first[run_indices]
        last = last[run_indices] + self.settings.shingle_words - 1
        self.matched[arrays.expand_ranges(first, last - first + 1)] = True

        row = self.row[first]
        base_offset = self.origin[row] - shingles.byte_offsets[row]
        return pa.record_batch(
            {
                **{name: key[row] for name, key in self.keys.items()},
                "start": base_offset + shingles.word_starts[first],
                "end": base_offset + shingles.word_ends[last],
                "source": self.keys["doc"][source],
            }
        )

    def _adds_words(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return whether each run of shingles contains an unmatched word."""
        word_counts = last - first + self.settings.shingle_words
        return ~np.logical_and.reduceat(
            self.matched[arrays.expand_ranges(first, word_counts)],
            arrays.lengths_to_offsets(word_counts)[:-1],
        )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into small batches that end only at group boundaries."""
    buffered = []
    for batch in batches:
        for chunk in arrays.slice_by_text_bytes(batch["text"], _BATCH_BYTES):
            rows = batch[chunk]
            groups = rows["group"].to_numpy()
            last_group_start = int(np.argmax(groups == groups[-1]))
            if last_group_start or (
                buffered and buffered[-1]["group"][0].as_py() != groups[0]
            ):
                yield pa.concat_batches([*buffered, rows[:last_group_start]])
                buffered = []
            buffered.append(rows[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
