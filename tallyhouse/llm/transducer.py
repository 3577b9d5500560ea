"""SentencePiece encoding as the shortest path through weighted finite-state transducers.

The input text is composed with three transducers over the tropical semiring: weights are summed along a path, and the
path with the lowest total is selected.

- The normaliser applies the model's character map, rewrites spaces and adds a leading space.
- The lexicon is a trie that maps characters to pieces, with a byte-fallback arc for any out-of-vocabulary character.
  For a unigram model, an arc's weight is the piece's negative log-probability. In a model without byte fallback, the
  fallback arc emits the unknown piece, once per run of such characters.
- A BPE model's scores are merge ranks, so summing them is meaningless. Instead, a sequence is a valid encoding if and
  only if re-encoding each adjacent pair yields the same pair (Berglund et al., "Constructing a BPE Tokenization
  DFA", 2024). The BPE acceptor gives those pairs weight 0 and all others infinite weight.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm import arrays
from tallyhouse.llm.normaliser import Normaliser
from tallyhouse.llm.piece_model import PieceType, PieceModel

_CODE_POINT_BITS = 21
_TABLE_BITS = 21
_NO_OUTPUT = -1
# A unigram model scores an unknown character as its minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
# Below this many lattices, relaxing arcs sequentially is faster than vectorising.
_SMALL_LATTICE_BATCH_SIZE = 24


class PieceTrie:
    """A trie of vocabulary pieces. The ``fallback`` output is a placeholder for the bytes of one input character."""

    def __init__(self, pieces: dict[str, int], fallback: int = _NO_OUTPUT) -> None:
        prefixes = [
            "",
            *sorted({text[:end] for text in pieces for end in range(1, len(text) + 1)}),
        ]
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # The n-th transition leads to state n + 1.
        self._transitions = pd.Index(
            [
                states[text[:-1]] << _CODE_POINT_BITS | ord(text[-1])
                for text in prefixes[1:]
            ]
        )
        self._outputs = np.array(
            [pieces.get(prefix, _NO_OUTPUT) for prefix in prefixes], np.int32
        )
        self._fallback = fallback
        self.longest = max(map(len, pieces))
        bigrams = np.array(
            [list(map(ord, pair)) for text in pieces for pair in pairwise(text)],
            np.int32,
        )
        self._may_join = np.zeros(2**_TABLE_BITS, bool)
        self._may_join[_hash_to_slots(*bigrams.reshape(-1, 2).T)] = True

    def cuts(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return positions that no piece can span. Every path visits them, so they delimit independent segments."""
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[
            _hash_to_slots(code_points[:-1], code_points[1:])
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def isolate(
        self, code_points: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Adjust the boundaries so that each leftmost-longest piece match is its own segment."""
        ends = np.zeros(len(code_points), np.int32)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        match_end = 0
        for start, end, _ in self.compose(code_points, offsets):
            ends[start] = end
        is_boundary[boundaries] = True
        for start in np.flatnonzero(ends).tolist():
            if start >= match_end:
                match_end = ends[start]
                is_boundary[start:match_end] = False
                is_boundary[start] = is_boundary[match_end] = True
        return np.flatnonzero(is_boundary)

    def compose(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the inputs' lattice arcs as arrays with rows (start, end, output), one array per arc length."""
        limits = np.repeat(offsets[1:], np.diff(offsets))
        start = np.arange(len(code_points), dtype=np.int32)
        state = np.zeros(len(code_points), np.int64)
        length = 0
        while len(start):
            state = (
                self._transitions.get_indexer(
                    state << _CODE_POINT_BITS | code_points[start + length]
                )
                + 1
            )
            output, length = self._outputs[state], length + 1
            if length == 1:
                output[output < 0] = self._fallback
            matches = np.flatnonzero(output >= 0)
            yield np.stack([start[matches], start[matches] + length, output[matches]])
            active = np.flatnonzero((state > 0) & (start + length < limits[start]))
            start, state = start[active], state[active]


class BpeAcceptor:
    """An acceptor for valid BPE encodings. Its state is the previous piece; arcs are computed lazily and cached."""

    def __init__(self, model: PieceModel) -> None:
        self._texts = [piece.text for piece in model.pieces]
        self._scores = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        self._cached_arcs = np.full(2**_TABLE_BITS, -1)

    def merged(self, text: str) -> list[str]:
        """Apply BPE: merge the highest-scoring adjacent pair, leftmost on ties, until no merge is possible."""
        symbols = list(text)
        while scores := [
            self._scores.get(left + right, -math.inf)
            for left, right in pairwise(symbols)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols

    def weights(self, states: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the arc weight for each (state, piece) pair: 0 if allowed, otherwise infinity."""
        # Each cache entry packs the state and piece, with an "allowed" flag in the lowest bit.
        keys = states.astype(np.int64) << 32 | pieces << 1
        slots = _hash_to_slots(states, pieces)
        arcs = self._cached_arcs[slots]
        if len(cache_misses := np.flatnonzero(arcs & ~1 != keys)):
            new_arcs, inverse = np.unique(keys[cache_misses], return_inverse=True)
            new_arcs |= np.array(
                [
                    self.allows(key >> 32, (key & 0xFFFFFFFF) >> 1)
                    for key in new_arcs.tolist()
                ]
            )
            arcs[cache_misses] = self._cached_arcs[slots[cache_misses]] = new_arcs[
                inverse
            ]
        return np.where(arcs & 1, 0.0, np.inf)

    def allows(self, state: int, piece: int) -> bool:
        """Return whether ``piece`` may follow ``state``. Always true for the first piece or next to a byte fallback."""
        if max(state, piece) >= len(self._texts):
            return True
        pair = [self._texts[state], self._texts[piece]]
        return self.merged("".join(pair)) == pair


class Transducer:
    """The compiled finite-state encoder for one SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        normal, user_defined, byte_ids = map(
            model.ids_of, (PieceType.NORMAL, PieceType.USER_DEFINED, PieceType.BYTE)
        )
        self._fallback = len(model.pieces)
        self._grammar = BpeAcceptor(model) if model.is_bpe else None
        if self._grammar:
            normal = {
                text: piece_id
                for text, piece_id in normal.items()
                if self._grammar.merged(text) == [text]
            }
            self._weights = np.ones(self._fallback + 1)
        else:
            min_score = min(
                model.pieces[piece_id].score for piece_id in normal.values()
            )
            self._weights = -np.array(
                [*(piece.score for piece in model.pieces), min_score - _UNKNOWN_PENALTY]
            )
        self._normaliser, self._lexicon = Normaliser(model), PieceTrie(
            normal | user_defined, self._fallback
        )
        self._user_defined = PieceTrie(user_defined) if user_defined else None
        self._unknown = model.unknown_id
        self._has_byte_fallback = model.has_byte_fallback
        self._byte_ids = np.array(
            [byte_ids.get(f"<0x{byte:02X}>", self._unknown) for byte in range(256)],
            np.int32,
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Duplicate segments are encoded only once."""
        code_points, offsets = self._normaliser.apply(texts)
        boundaries = self._lexicon.cuts(code_points, offsets)
        if self._user_defined:
            # User-defined pieces never merge. In its own segment, such a piece's single arc is the shortest path.
            boundaries = self._user_defined.isolate(code_points, offsets, boundaries)
        segments = arrays.to_binary_array(code_points, boundaries).dictionary_encode()
        distinct_segments, byte_offsets = arrays.flatten_to_bytes(segments.dictionary)
        encoded = self._encode_parts(
            distinct_segments.view(np.int32), byte_offsets // code_points.itemsize
        )
        ids, byte_offsets = arrays.flatten_to_bytes(encoded.take(segments.indices))
        ids = ids.view(np.int32)
        offsets = (
            byte_offsets[np.searchsorted(boundaries, offsets)]
            // self._byte_ids.itemsize
        )
        return (
            (ids, offsets)
            if self._has_byte_fallback
            else self._merge_unknown_runs(ids, offsets)
        )

    def _merge_unknown_runs(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keep_mask = ids != self._unknown
        run_starts, _ = arrays.find_true_runs(~keep_mask, offsets)
        keep_mask[run_starts] = True
        return ids[keep_mask], arrays.lengths_to_offsets(keep_mask)[offsets]

    def _encode_parts(self, code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
        backpointers, output = self._shortest_paths(code_points, offsets)
        on_path = np.zeros(len(code_points) + 1, bool)
        position = offsets[1:]
        segment_start = offsets[:-1]
        while len(position):
            on_path[position] = True
            position = backpointers[position]
            position, segment_start = (
                position[position > segment_start],
                segment_start[position > segment_start],
            )

        ends = np.flatnonzero(on_path)
        is_fallback = output[ends] == self._fallback
        fallback_chars = code_points[ends[is_fallback] - 1]
        widths = np.ones(len(ends), np.int64)
        widths[is_fallback] += np.searchsorted(
            [0x80, 0x800, 0x10000], fallback_chars, "right"
        )
        ids = np.repeat(output[ends], widths)
        utf8_bytes = fallback_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == self._fallback] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return arrays.to_binary_array(
            ids,
            arrays.lengths_to_offsets(widths)[np.searchsorted(ends, offsets, "right")],
        )

    def _shortest_paths(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and output of the last arc on the shortest path to each position.

        The lattices are acyclic and are relaxed as a batch, one character of depth at a time. One best path per
        position is enough, as the BPE acceptor has at most one live state there. Ties go to the longer arc.
        """
        depth = arrays.expand_ranges(
            np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
        )
        depth = depth.astype(np.min_scalar_type(depth.max(initial=0)))
        arcs = np.concatenate(
            [np.empty((3, 0), np.int32), *self._lexicon.compose(code_points, offsets)],
            axis=1,
        )
        levels = depth[arcs[1] - 1]
        arcs = arcs.take(np.argsort(levels, kind="stable"), axis=1)

        distance = np.full(len(code_points) + 1, np.inf)
        backpointers, output = np.zeros((2, len(code_points) + 1), np.int32)
        batched_levels = np.count_nonzero(
            np.bincount(depth) >= _SMALL_LATTICE_BATCH_SIZE
        )
        level_offsets = arrays.lengths_to_offsets(
            np.bincount(levels)[: max(batched_levels, self._lexicon.longest)]
        ).tolist()
        for level_start, level_end in pairwise(level_offsets):
            start, end, piece = arcs[:, level_start:level_end]
            has_predecessor = depth[start] > 0
            cost = (
                np.where(has_predecessor, distance[start], 0.0) + self._weights[piece]
            )
            if self._grammar:
                cost += self._grammar.weights(
                    np.where(has_predecessor, output[start], self._fallback), piece
                )
            np.minimum.at(distance, end, cost)
            best = np.flatnonzero(cost == distance[end])
            backpointers[end[best]], output[end[best]] = start[best], piece[best]
        self._relax_in_turn(
            arcs[:, level_offsets[-1] :],
            *map(memoryview, (distance, backpointers, output)),
        )
        return backpointers, output

    def _relax_in_turn(
        self,
        arcs: np.ndarray,
        distance: memoryview,
        backpointers: memoryview,
        output: memoryview,
    ) -> None:
        """Sequentially relax the remaining arcs of the few longest lattices, e.g. a megabyte of text with no spaces."""
        is_allowed = (
            lru_cache(2**16)(self._grammar.allows) if self._grammar else lambda *_: True
        )
        weights = self._weights.tolist()
        for start, end, piece in zip(*map(memoryview, arcs)):
            cost = distance[start] + weights[piece]
            if cost <= distance[end] and is_allowed(output[start], piece):
                distance[end], backpointers[end], output[end] = cost, start, piece


def _hash_to_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map pairs of 32-bit integers to hash table slots."""
    mixed = left.astype(np.uint32) * np.uint32(0x9E3779B1) ^ right.astype(np.uint32)
    return mixed * np.uint32(0x85EBCA6B) >> np.uint32(32 - _TABLE_BITS)
