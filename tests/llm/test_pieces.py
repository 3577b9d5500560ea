import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm.piece_model import PieceType, read_piece_model
from tallyhouse.llm.pieces import Decoder, PieceCodec
from tallyhouse.llm.tokens import resolve_vocabulary_path
from tallyhouse.llm.transducer import Transducer
from tests.comparison import get_physical_plan
from tests.llm.samples import documents, collect_records

FRAGMENTS = [
    *" \n\t\x00▁abcé漢🙂\U0010ffff-=",
    "  ",
    " " * 17,
    "the",
    "ing",
    "----",
    "1234",
    "<s>",
    "<0x41>",
    "при",
]
FRAGMENTS += ["ａ", "ﬁ", "e", "\u0301", "\u00a0", "\u200b", "㍿", "¨", "\x01"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)
UNIGRAM, BPE, WORDS = 1, 2, 3
OVERLAPPING_PIECES = [
    "\n",
    "\n\n",
    "▁▁",
    "▁▁▁▁▁",
    "--",
    "-=",
    "the",
    "he",
    "ea",
    "bc",
    "🙂a",
]
SYNTHETIC_MODELS = {
    "unigram": {},
    "unigram with NFKC": {"rules": "nmt_nfkc"},
    "unigram without bytes": {"rules": "nmt_nfkc", "byte_fallback": 0},
    "BPE without bytes": {"algorithm": BPE, "byte_fallback": 0},
    "BPE with user-defined pieces": {
        "algorithm": BPE,
        "user_defined": OVERLAPPING_PIECES,
        "squeezes": False,
    },
}


def encode_protobuf_field(field_number, value):
    """Encode a protobuf field. Only small field numbers and short values are supported."""
    wire_type = {int: 0, bytes: 2, float: 5}[type(value)]
    tag = field_number << 3 | wire_type
    encoders = {
        0: lambda: bytes([value]),
        2: lambda: bytes([len(value)]) + value,
        5: lambda: struct.pack("<f", value),
    }
    return (
        bytes([tag]) if tag < 128 else bytes([tag & 127 | 128, tag >> 7])
    ) + encoders[wire_type]()


def make_synthetic_model(
    algorithm=UNIGRAM, byte_fallback=1, rules="identity", user_defined=(), squeezes=True
):
    """Build a serialised SentencePiece model with a synthetic vocabulary and random scores."""
    rng = random.Random(0)
    texts = {
        rng.choice(["", "▁"]) + "".join(rng.sample("abct", rng.randint(1, 4)))
        for _ in range(60)
    } | set("▁abc")
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256) if byte_fallback
    ]
    pieces += [
        (text, -rng.randint(100, 900) / 64, PieceType.NORMAL)
        for text in sorted(texts - set(user_defined))
    ]
    pieces += [(text, 0.0, PieceType.USER_DEFINED) for text in user_defined]
    entries = [
        encode_protobuf_field(1, text.encode())
        + encode_protobuf_field(2, score)
        + encode_protobuf_field(3, int(piece_type))
        for text, score, piece_type in pieces
    ]
    trainer_spec = encode_protobuf_field(
        2,
        encode_protobuf_field(3, algorithm) + encode_protobuf_field(35, byte_fallback),
    )
    whitespace_options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": squeezes,
    }
    normaliser_spec = SentencePieceNormalizer(
        rule_name=rules, **whitespace_options
    ).serialized_model_proto()
    return b"".join(
        [
            *(encode_protobuf_field(1, entry) for entry in entries),
            trainer_spec,
            normaliser_spec,
        ]
    )


@pytest.fixture(scope="module", params=["BPE", *SYNTHETIC_MODELS])
def machines(request, tmp_path_factory):
    path = resolve_vocabulary_path(queries.PIECE_MODEL_FILE)
    if request.param in SYNTHETIC_MODELS:
        path = tmp_path_factory.mktemp("model") / "made_up.model"
        path.write_bytes(make_synthetic_model(**SYNTHETIC_MODELS[request.param]))
    model = read_piece_model(str(path))
    return (
        Transducer(model),
        Decoder(model),
        SentencePieceProcessor(model_file=str(path)),
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_shortest_path_encoding_matches_sentencepiece(machines, texts):
    transducer, _, reference = machines
    ids, offsets = transducer.encode(texts)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(reference.encode, texts))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 295) | st.integers(0, 2), max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(machines, sequences):
    _, decoder, reference = machines
    sequences = [[token_id % len(reference) for token_id in ids] for ids in sequences]
    assert decoder.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids) for ids in sequences
    ]


def test_codec_round_trips_regular_and_edge_case_documents(spark, mixed_documents):
    path = resolve_vocabulary_path(queries.PIECE_MODEL_FILE)
    codec = PieceCodec(spark, path)
    reference = SentencePieceProcessor(path)
    docs_df = documents(spark, mixed_documents)
    encoded_df = docs_df.select("text", codec.encode(docs_df["text"]).alias("ids"))
    for row in collect_records(
        encoded_df.withColumn("decoded", codec.decode(encoded_df["ids"]))
    ):
        assert row["ids"] == (
            None if row["text"] is None else reference.encode(row["text"])
        )
        assert row["decoded"] == row["text"]
    empty_df = documents(spark, [])
    assert collect_records(empty_df.select(codec.encode(empty_df["text"]))) == []


def test_query_round_trips_without_a_shuffle(spark, small_data):
    encodings_df = queries.piece_encodings(spark, small_data)
    assert all(
        row["round_trip"] and row["n_ids"] == len(row["ids"])
        for row in collect_records(encodings_df)
    )
    assert "Exchange" not in get_physical_plan(encodings_df)


def test_encoding_long_mixed_texts_matches_sentencepiece(machines):
    transducer, _, reference = machines
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=2_000)) for seed in range(10)
    ]
    assert transducer.encode(texts)[0].tolist() == [
        token_id for text in texts for token_id in reference.encode(text)
    ]


@pytest.mark.parametrize(
    ("features", "reason"),
    [
        ({"algorithm": WORDS}, "word or character model"),
        ({"user_defined": ["--"]}, "in a unigram model"),
        (
            {"algorithm": BPE, "user_defined": ["--"], "rules": "nmt_nfkc"},
            "beside a character map",
        ),
    ],
)
def test_rejects_unsupported_model(tmp_path, features, reason):
    (tmp_path / "plain.model").write_bytes(make_synthetic_model(**features))
    with pytest.raises(ValueError, match=reason):
        read_piece_model(str(tmp_path / "plain.model"))
