"""Parse SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

# Protobuf field numbers for the model, piece, trainer and normaliser messages, in that order.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary with optional byte fallback, and its text normalisation settings."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    has_byte_fallback: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_surface: str

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Return a text-to-id mapping for pieces of the given type."""
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == piece_type
        }

    @property
    def unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)


def read_piece_model(path: str) -> PieceModel:
    """Read a ``.model`` file. Features the transducer does not support raise ValueError and are never approximated."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer, normaliser = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALISER)
    )
    pieces = tuple(
        _parse_piece(dict(_iter_protobuf_fields(value)))
        for field_number, value in fields
        if field_number == _PIECE
    )
    piece_types = {piece.kind for piece in pieces}
    is_bpe = trainer.get(_ALGORITHM) == _BPE
    unsupported = {
        "a word or character model": trainer.get(_ALGORITHM, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "unescaped or trailing spaces": trainer.get(_SPACE_AS_SUFFIX)
        or not normaliser.get(_ESCAPE_SPACES, True),
        "unused pieces": PieceType.UNUSED in piece_types,
        "user-defined pieces in a unigram model": PieceType.USER_DEFINED in piece_types
        and not is_bpe,
        "user-defined pieces beside a character map": PieceType.USER_DEFINED
        in piece_types
        and normaliser.get(_CHARACTER_MAP),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"{path} is not supported: it has {' and '.join(found)}.")
    return PieceModel(
        pieces,
        is_bpe=is_bpe,
        has_byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
        character_map=normaliser.get(_CHARACTER_MAP, b""),
        adds_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
        squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. Non-varint values are left as raw bytes."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            value, shift, position = (
                value | (byte & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
