import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries, tokens
from tallyhouse.llm.packing import (
    SequenceLimits,
    build_sequences,
    tokenise_conversations,
    tokenise_documents,
    pack_bins,
    pack_pieces,
)
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    load_documents,
    collect_records,
)

FRAGMENTS = [
    *" \n\t\x00\x85\u00a0\u2003\u3000",
    "  ",
    "a",
    "The",
    "'s",
    "é",
    "漢",
    "🙂",
    "12",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return tokens.resolve_vocabulary_path(queries.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_encoder(path):
    return tokens.WordEncoder(Tokenizer.from_file(path))


def numbers(data):
    return np.frombuffer(data, "<u4").tolist()


def pack_within_limits(limits, pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        sequences[piece["sequence_id"]].append(piece)
    for segments in sequences.values():
        assert len(segments) <= limits.segments
        assert sum(piece["length"] for piece in segments) <= limits.tokens
        assert sum(piece["loss_tokens"] for piece in segments) <= limits.loss_tokens
    return sequences


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, ids_of, texts):
    assert list(
        map(numbers, word_encoder.encode(pa.array(texts, pa.string())).to_pylist())
    ) == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    tokenizer_path = tokens.resolve_vocabulary_path("word_bpe_49k.json")
    docs_df = documents(spark, [(1, "Two  Words, é")])
    (row,) = collect_records(
        docs_df.select(
            tokens.encode_token_ids(spark, docs_df["text"], tokenizer_path).alias("ids")
        )
    )
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text())
    assert (
        numbers(row["ids"])
        == tokenizer.encode("Two  Words, é", add_special_tokens=False).ids
    )


def test_pack_bins_pairs_complementary_items_and_isolates_oversized_item():
    demands = np.array(
        [[5, 1, 5], [5, 1, 5], [5, 1, 0], [5, 1, 0], [11, 1, 0]], float
    ).T
    bin_ids, offsets = pack_bins(demands, np.array([10.0, 4, 5]))
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 1, 0, 1, 4], [0, 0, 5, 5, 0])


def test_packing_preserves_all_tokens_with_little_padding(spark, small_data, ids_of):
    actual = collect_records(queries.packed_documents(spark, small_data))
    expected = []
    for doc_id, text in load_documents(small_data):
        ids = np.array([*ids_of(text), 1], "<u4")
        for start in range(0, len(ids), 2_048):
            piece = ids[start : start + 2_048]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
            )
    assert sorted(tuple(row.values())[:5] for row in actual) == sorted(expected)
    assert sum(row["length"] for row in actual) > 0.99 * 2_048 * len(
        pack_within_limits(SequenceLimits(), actual)
    )


def test_edge_case_documents_round_trip_through_packing(spark, path, ids_of):
    limits = SequenceLimits(tokens=512, segments=3, loss_tokens=512)
    packed_df = pack_pieces(
        tokenise_documents(documents(spark, EDGE_CASE_DOCUMENTS), path, 1, limits),
        limits,
        pool_size=50,
    )
    pieces = collect_records(packed_df)
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(build_sequences(packed_df, 7, limits))
    }
    for sequence_id, segments in pack_within_limits(limits, pieces).items():
        ids = [token_id for piece in segments for token_id in numbers(piece["ids"])]
        assert numbers(sequences[sequence_id]["ids"]) == ids + [7] * (512 - len(ids))
        assert sequences[sequence_id]["loss_mask"] == b"\1" * len(ids) + b"\0" * (
            512 - len(ids)
        )
        assert sequences[sequence_id]["segment_lengths"] == [
            piece["length"] for piece in segments
        ]
    packed_tokens = Counter(
        (row["doc_id"], *indexed_token)
        for row in pieces
        for indexed_token in enumerate(numbers(row["ids"]), row["start"])
    )
    assert packed_tokens == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for indexed_token in enumerate([*ids_of(text), 1])
    )


def test_conversation_packing_preserves_loss_mask_and_respects_limits(
    spark, small_data, path, ids_of
):
    source_df = spark.read.parquet(f"{small_data}/conversations.parquet").select(
        "conv_id", "turn", "role", "text"
    )
    # Synthetic turns: a null conversation id, role or text, and an assistant response longer than one sequence.
    edge_case_turns = [
        (None, 0, None, "hello"),
        (-1, None, "user", None),
        (-1, 1, "assistant", "word " * 3_000),
    ]
    turns_df = source_df.union(
        spark.createDataFrame(
            edge_case_turns, "conv_id long, turn long, role string, text string"
        )
    )
    limits = SequenceLimits(tokens=1_024, segments=4, loss_tokens=700)
    pieces = collect_records(
        pack_pieces(tokenise_conversations(turns_df, path, 1, limits), limits)
    )

    expected = defaultdict(list)
    actual = defaultdict(list)
    for turn in sorted(collect_records(turns_df), key=lambda turn: turn["turn"] or 0):
        expected[turn["conv_id"]] += [
            (token_id, turn["role"] == "assistant")
            for token_id in [*ids_of(turn["text"]), 1]
        ]
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert (piece["start"], piece["loss_tokens"]) == (
            len(actual[piece["conv_id"]]),
            sum(piece["loss_mask"]),
        )
        actual[piece["conv_id"]] += zip(numbers(piece["ids"]), piece["loss_mask"])
    assert actual == expected
    min_sequences = max(
        sum(row["length"] for row in pieces) / 1_024,
        sum(row["loss_tokens"] for row in pieces) / 700,
    )
    assert len(pack_within_limits(limits, pieces)) < 1.1 * min_sequences


def test_empty_table(spark):
    assert (
        collect_records(
            pack_pieces(queries.tokenise_with_checksums(documents(spark, [])))
        )
        == []
    )
