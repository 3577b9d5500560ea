"""SentencePiece text normalisation, implemented as two chained deterministic transducers."""

import numpy as np
import pyarrow as pa

from tallyhouse.llm import arrays
from tallyhouse.llm.piece_model import PieceModel

SPACE_SYMBOL = "▁"


class CharacterMap:
    """Applies the model's normalisation rules (e.g. NFKC) by longest match, leaving unmatched text unchanged.

    The model file stores the transducer as a double-array trie over UTF-8 bytes, followed by the replacement strings.
    """

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._is_final = units & 0x100 > 0
        # The next state is the current base XOR the input byte. A final state's output is stored at its base.
        self._bases = np.arange(len(units)) ^ (units >> 10) << ((units & 0x200) >> 6)
        self._outputs = units & 0x7FFFFFFF
        self._replacements = charsmap[4 + trie_size :]

    def apply(self, texts: list[str]) -> list[str]:
        """Return the texts with the normalisation rules applied."""
        data, offsets = arrays.flatten_to_bytes(pa.array(texts, pa.large_string()))
        starts, ends, outputs = self._longest_matches(data, offsets)
        parts = [[] for _ in texts]
        cursors = offsets.tolist()
        matches = np.column_stack(
            [arrays.find_segment_indices(offsets, starts), starts, ends, outputs]
        )
        for row, start, end, output in matches.tolist():
            if start >= cursors[row]:
                replacement = self._replacements[
                    output : self._replacements.index(0, output)
                ]
                parts[row] += [data[cursors[row] : start], replacement]
                cursors[row] = end
        return [
            b"".join([*part, data[start:end]]).decode()
            for part, start, end in zip(parts, cursors, offsets[1:])
        ]

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Traverse the trie from all positions at once and return the start, end and output of each longest match."""
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        ends, outputs = np.zeros((2, len(data)), np.int64)
        start = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        length = 0
        while len(start):
            byte, length = data[start + length], length + 1
            state = self._bases[state] ^ byte
            has_transition = self._labels[state] == byte
            is_final = has_transition & self._is_final[state]
            ends[start[is_final]], outputs[start[is_final]] = (
                start[is_final] + length,
                self._outputs[self._bases[state[is_final]]],
            )
            is_active = has_transition & (start + length < text_ends[start])
            start, state = start[is_active], state[is_active]
        starts = np.flatnonzero(ends)
        return starts, ends[starts], outputs[starts]


class Normaliser:
    """Applies the model's character map, followed by its whitespace normalisation."""

    def __init__(self, model: PieceModel) -> None:
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._adds_prefix = model.adds_prefix
        self._squeezes_spaces = model.squeezes_spaces

    def apply(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points of the normalised texts and their offsets."""
        normalised = self._character_map.apply(texts) if self._character_map else texts
        if self._squeezes_spaces:
            texts = normalised = [
                " ".join(filter(None, text.split(" "))).rstrip(" " + SPACE_SYMBOL)
                for text in normalised
            ]
        if self._adds_prefix:
            normalised = [
                " " + result if text else "" for text, result in zip(texts, normalised)
            ]
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), np.int32)
        return np.where(
            code_points == ord(" "), np.int32(ord(SPACE_SYMBOL)), code_points
        ), arrays.lengths_to_offsets(list(map(len, normalised)))
