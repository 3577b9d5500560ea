"""Pack tokenised examples into training sequences using vector bin packing.

Each sequence has three limits: total tokens, pieces (segments) that attention must keep separate, and tokens that
contribute to the loss. The dot-product heuristic fills one sequence at a time, always choosing the piece whose demand
vector best matches the remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

import math
import struct
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import evaluate_once, unpack_row_struct
from tallyhouse.llm.tokens import ID_BYTES, encode_token_ids
from tallyhouse.llm.work import stored, with_row_ids
from tallyhouse.operators.running import with_row_numbers, with_running_totals
from tallyhouse.session import materialize


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2_048
    segments: int = 128
    loss_tokens: int = 2_048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def tokenise_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenise each row's text, append ``end_id`` and split the ids into pieces that fit in a sequence.

    Each piece has doc_id, doc_tokens, start, length, loss_tokens, ``ids`` (32 bits per token) and ``loss_mask`` (one
    byte per token). All tokens contribute to the loss. Null or empty text produces only the end id. Null and duplicate
    doc ids pass through, duplicate rows are each packed, and extra columns are ignored.
    """
    ids = _append_end_id(
        encode_token_ids(docs.sparkSession, F.col("text"), tokenizer_path), end_id
    )
    spans = docs.select("doc_id", ids.alias("ids")).withColumns(
        {
            "doc_tokens": _count_tokens("ids"),
            "start": F.lit(0),
            "loss_before": F.lit(0),
            "bears_loss": F.lit(True),
        }
    )
    return _split_at_limits(spans, ["doc_id", "doc_tokens"], limits).drop("piece")


def tokenise_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Tokenise instruction data (conv_id, turn, role, text) into pieces, with loss only on ``trained_role`` turns.

    Turns are concatenated in order, each followed by ``end_id``, and a conversation is split only where it reaches a
    limit. Null turns sort first, ties are broken by role and ids, and rows with a null conv_id form one conversation.
    """
    ids = _append_end_id(
        encode_token_ids(turns.sparkSession, F.col("text"), tokenizer_path), end_id
    )
    is_trained_role = F.col("role").eqNullSafe(trained_role)
    encoded = materialize(
        turns.select(
            "conv_id",
            "turn",
            "role",
            is_trained_role.alias("bears_loss"),
            ids.alias("ids"),
        )
    )
    turn_counts = {
        "start": _count_tokens("ids"),
        "loss_before": _count_tokens("ids") * F.col("bears_loss").cast("long"),
    }
    totals = with_running_totals(
        encoded, ["conv_id"], ["turn", "role", "ids"], turn_counts
    )
    parts = _split_at_limits(
        totals.withColumns(
            {name: F.col(name) - count for name, count in turn_counts.items()}
        ),
        ["conv_id"],
        limits,
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("start", "ids", "loss_mask")))
    pieces = parts.groupBy("conv_id", "piece").agg(
        F.min("start").alias("start"),
        *[F.sum(name).alias(name) for name in ("length", "loss_tokens")],
        *[
            _concat_binary(sorted_parts[name]).alias(name)
            for name in ("ids", "loss_mask")
        ],
    )
    return pieces.drop("piece")


def pack_pieces(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 4_096
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``, based on its ``length`` and ``loss_tokens``.

    Pieces are shuffled by hash into pools of ``pool_size``, which are packed independently. Sequence ids are unique
    but not consecutive. Nulls are treated as 0, and a piece that exceeds a limit gets its own sequence.
    """
    pieces_with_ids = with_row_ids(pieces)
    demands = pieces_with_ids.select(
        "row_id",
        F.xxhash64(F.col("row").cast("string")).alias("hash"),
        *[
            F.zeroifnull(F.col(f"row.{name}")).cast("long").alias(name)
            for name in ("length", "loss_tokens")
        ],
    )
    assigned = pieces_with_ids.join(
        _assign_sequence_offsets(demands, limits, pool_size), "row_id"
    )
    return unpack_row_struct(
        assigned, {"sequence_id": F.col("sequence_id"), "offset": F.col("offset")}
    )


def build_sequences(
    packed: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per sequence: ``ids`` and ``loss_mask`` padded to the token limit, plus ``segment_lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    )
    pad_length = (limits.tokens - F.sum("length")).cast("int")
    return packed.groupBy("sequence_id").agg(
        F.concat(
            _concat_binary(sorted_pieces["ids"]),
            _repeat_binary(F.lit(struct.pack("<I", pad_id)), pad_length),
        ).alias("ids"),
        F.concat(
            _concat_binary(sorted_pieces["loss_mask"]),
            _repeat_binary(F.lit(b"\0"), pad_length),
        ).alias("loss_mask"),
        sorted_pieces["length"].alias("segment_lengths"),
    )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items (columns of ``demands``). Return each item's bin id (the index of the bin's first item) and offset."""
    num_items = demands.shape[1]
    bin_ids = np.full(num_items, -1)
    offsets = np.zeros(num_items, np.int64)
    while len(candidates := np.flatnonzero(bin_ids < 0)):
        remaining_capacity, bin_id = capacity, None
        while len(candidates):
            candidate_demands = demands.take(candidates, axis=1)
            # Normalise both the demands and the remaining capacity by the total capacity.
            best = int(
                np.argmax((remaining_capacity / capacity**2) @ candidate_demands)
            )
            item = candidates[best]
            bin_id = item if bin_id is None else bin_id
            bin_ids[item], offsets[item] = bin_id, capacity[0] - remaining_capacity[0]
            remaining_capacity = remaining_capacity - candidate_demands[:, best]
            fits = (candidate_demands <= remaining_capacity[:, None]).all(axis=0)
            fits[best] = False
            candidates = candidates[fits]
    return bin_ids, offsets


@stored
def _assign_sequence_offsets(
    demands: DataFrame, limits: SequenceLimits, pool_size: int
) -> DataFrame:
    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        pool_demands = np.stack(
            [
                pool["length"].to_numpy(),
                np.ones(len(pool)),
                pool["loss_tokens"].to_numpy(),
            ]
        )
        bin_ids, offsets = pack_bins(pool_demands, np.array(astuple(limits), float))
        return pa.table(
            {
                "row_id": pool["row_id"],
                "sequence_id": pool["number"].take(bin_ids),
                "offset": offsets,
            }
        )

    num_pools = max(1, math.ceil(demands.count() / pool_size))
    numbered = with_row_numbers(demands, [], ["hash", "row_id"], "number").withColumn(
        "pool", F.col("number") % num_pools
    )
    return numbered.groupBy("pool").applyInArrow(
        pack_pool, "row_id long, sequence_id long, offset long"
    )


def _split_at_limits(
    spans: DataFrame, passthrough_cols: list[str], limits: SequenceLimits
) -> DataFrame:
    """Split token spans wherever the example's running token or loss token count reaches a multiple of its limit.

    Each span carries both counts as of its start. Parts with the same ``piece`` lie between the same two split points.
    """
    num_tokens = _count_tokens("ids")
    loss_weight = F.col("bears_loss").cast("long")

    def get_limit_boundaries(offset_col: str, limit: int) -> Column:
        return F.sequence(-(F.col(offset_col) % limit), num_tokens, F.lit(limit))

    def to_ranges(boundaries: Column) -> Column:
        ends = F.slice(boundaries, 2, F.size(boundaries))
        return F.transform(
            ends,
            lambda end, i: F.struct(
                boundaries[i].alias("skip"), (end - boundaries[i]).alias("length")
            ),
        )

    loss_boundaries = F.transform(
        get_limit_boundaries("loss_before", limits.loss_tokens),
        lambda boundary: boundary * loss_weight,
    )
    candidates = F.concat(
        F.array(F.lit(0), num_tokens),
        get_limit_boundaries("start", limits.tokens),
        loss_boundaries,
    )
    boundaries = F.sort_array(
        F.array_distinct(F.filter(candidates, lambda boundary: boundary >= 0))
    )
    part_offset = F.col("skip")
    length = F.col("length")
    start = F.col("start") + part_offset
    loss_before = F.col("loss_before") + part_offset * loss_weight
    # Exploding a plain column uses codegen, which avoids copying a long text's ids for each of its parts.
    parts = spans.withColumn("parts", evaluate_once(boundaries, to_ranges)).select(
        "*", F.inline_outer("parts")
    )
    return parts.select(
        *passthrough_cols,
        (
            F.floor(start / limits.tokens) + F.floor(loss_before / limits.loss_tokens)
        ).alias("piece"),
        start.alias("start"),
        length,
        (length * loss_weight).alias("loss_tokens"),
        F.substring("ids", part_offset * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
        _repeat_binary(F.char(loss_weight), length.cast("int")).alias("loss_mask"),
    )


def _append_end_id(ids: Column, end_id: int) -> Column:
    return F.concat(ids, F.lit(struct.pack("<I", end_id)))


def _count_tokens(ids_col: str) -> Column:
    return F.floor(F.length(ids_col) / ID_BYTES)


def _concat_binary(parts: Column) -> Column:
    """Concatenate binary values. Casting between binary and string preserves the bytes."""
    return F.concat_ws("", parts.cast("array<string>")).cast("binary")


def _repeat_binary(value: Column, times: Column) -> Column:
    return F.repeat(value.cast("string"), times).cast("binary")
