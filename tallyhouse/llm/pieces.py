"""Encode and decode columns with SentencePiece. Both are narrow transformations and need no shuffle."""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.normaliser import SPACE_SYMBOL
from tallyhouse.llm.piece_model import PieceType, Piece, PieceModel, read_piece_model
from tallyhouse.llm.shipping import distribute_library
from tallyhouse.llm.transducer import Transducer

_BATCH_BYTES = 2**20
_BATCH_IDS = 2**19
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceCodec:
    """Encoder and decoder for a model file. The model is broadcast, and its size scales with the vocabulary."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        distribute_library(spark)
        self._model = spark.sparkContext.broadcast(read_piece_model(model_path))

    def encode(self, text: Column) -> Column:
        """Encode text as piece ids without truncation. Empty text returns an empty array and null returns null.

        Out-of-vocabulary characters are encoded as bytes. Without byte fallback, a run of them becomes one unknown
        piece. Rows are encoded independently, so row ids, duplicate rows and other columns have no effect.
        """
        model = self._model

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (ids for _, ids in _encode_batches(model.value, batches))

        return _apply_text_udf(encode_texts, "array<int>", text)

    def encode_checked(self, text: Column) -> Column:
        """Return a struct of ``ids`` and ``round_trip``, which is true if decoding reproduces the text exactly.

        This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` would use two.
        """
        model = self._model

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(model.value)
            for texts, ids in _encode_batches(model.value, batches):
                round_trip = pc.equal(decoder.decode(ids), texts).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, round_trip], ["ids", "round_trip"]
                )

        return _apply_text_udf(
            encode_texts, "struct<ids: array<int>, round_trip: boolean>", text
        )

    def decode(self, ids: Column) -> Column:
        """Decode piece ids to the normalised form of the original text. Null returns null.

        Control pieces produce no output, null or unknown ids produce the model's unknown placeholder, and each invalid
        UTF-8 byte is replaced with U+FFFD.
        """
        model = self._model

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(model.value)
            for batch in batches:
                for chunk in arrays.slice_by_size(
                    pc.list_value_length(batch).fill_null(0).to_numpy(), _BATCH_IDS
                ):
                    yield decoder.decode(batch[chunk])

        return F.arrow_udf(decode_ids, "string")(ids)


class Decoder:
    """The inverse transducer. It has one arc per piece, so decoding needs no path search."""

    def __init__(self, model: PieceModel) -> None:
        def get_surface_bytes(piece: Piece) -> bytes:
            if piece.kind == PieceType.BYTE:
                return bytes.fromhex(piece.text[3:5])
            special_surfaces = {
                PieceType.CONTROL: "",
                PieceType.UNKNOWN: model.unknown_surface,
            }
            return special_surfaces.get(
                piece.kind, piece.text.replace(SPACE_SYMBOL, " ")
            ).encode()

        self._model = model
        self._surfaces = pa.array(
            map(get_surface_bytes, model.pieces), pa.large_binary()
        )
        self._is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in model.pieces]
        )
        self._unknown = model.unknown_id

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, byte_offsets = arrays.flatten_to_bytes(self._surfaces.take(ids))
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).tolist()
        texts = []
        for start, end in pairwise(offsets):
            # Split at control pieces so that a multi-byte character cannot span one.
            boundaries = byte_offsets[
                [start, *start + np.flatnonzero(self._is_control[ids[start:end]]), end]
            ]
            boundaries = np.maximum(
                boundaries, boundaries[0] + self._added_spaces(ids[start:end])
            )
            texts.append(
                "".join(
                    _decode_utf8(data[left:right].tobytes())
                    for left, right in pairwise(boundaries)
                )
            )
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces added by the normaliser."""
        model, count = self._model, 0
        for piece in (model.pieces[piece_id] for piece_id in ids):
            if piece.kind == PieceType.CONTROL:
                continue
            count += (
                model.adds_prefix or model.squeezes_spaces
            ) and piece.text.startswith(SPACE_SYMBOL)
            if not (model.squeezes_spaces and piece.text == SPACE_SYMBOL):
                break
        return count


def _apply_text_udf(func: Callable, return_type: str, text: Column) -> Column:
    # Mark this expensive UDF as nondeterministic so the optimiser does not inline it into every use of its result.
    return F.arrow_udf(func, return_type).asNondeterministic()(F.make_valid_utf8(text))


def _encode_batches(
    model: PieceModel, batches: Iterator[pa.Array]
) -> Iterator[tuple[pa.Array, pa.Array]]:
    transducer = _get_transducer(model)
    for batch in batches:
        for chunk in arrays.slice_by_text_bytes(batch, _BATCH_BYTES):
            texts = batch[chunk]
            ids, offsets = transducer.encode(texts.fill_null("").to_pylist())
            yield texts, pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids, mask=texts.is_null()
            )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


@lru_cache(maxsize=1)
def _get_transducer(model: PieceModel) -> Transducer:
    """Compile the model once per Python worker and cache it across tasks."""
    return Transducer(model)
