"""Scalability tests on megabyte-sized texts, which are too long for any quadratic-time algorithm to finish."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm.line_dedup import remove_repeated_chunks
from tallyhouse.llm.passage_dedup import remove_repeated_passages
from tallyhouse.llm.pieces import PieceCodec
from tallyhouse.llm.quality import compute_text_statistics
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.suffix_dedup import remove_repeated_strings
from tallyhouse.llm.tokens import resolve_vocabulary_path
from tests.llm.samples import documents, generate_text, collect_records

TEXT_WITHOUT_WHITESPACE = "abc" * 100_000


@pytest.fixture(scope="module")
def book():
    return generate_text(70, 250_000, per_line=4)


@pytest.fixture(scope="module")
def docs(spark, book):
    return documents(
        spark, [(1, book), (2, book), (3, TEXT_WITHOUT_WHITESPACE)]
    ).select("doc_id", "text")


def collect_ordered_by_id(df, column):
    return [
        row["value"]
        for row in collect_records(
            df.select("doc_id", column.alias("value")).orderBy("doc_id")
        )
    ]


def test_removes_duplicates(docs, book):
    assert collect_ordered_by_id(remove_repeated_chunks(docs), F.length("text")) == [
        len(book),
        0,
        len(TEXT_WITHOUT_WHITESPACE),
    ]
    assert collect_ordered_by_id(remove_repeated_passages(docs), F.length("text")) == [
        len(book),
        0,
        len(TEXT_WITHOUT_WHITESPACE),
    ]
    assert collect_ordered_by_id(remove_repeated_strings(docs), F.length("text")) == [
        len(book),
        0,
        3,
    ]
    assert collect_ordered_by_id(
        find_near_duplicate_groups(docs), F.col("component_id")
    ) == [1, 1, 3]


def test_every_word_is_counted(docs):
    (row,) = collect_records(
        docs.filter("doc_id = 1").select(
            compute_text_statistics(F.concat_ws(" ", "text", "text")).alias("counts")
        )
    )
    assert row["counts"]["n_words"] == row["counts"]["n_repeat_words"] == 500_000


def test_encoding_and_splitting_preserve_all_tokens(spark, docs):
    path = resolve_vocabulary_path(queries.PIECE_MODEL_FILE)
    for row in collect_records(
        docs.filter("doc_id > 1").withColumn(
            "ids", PieceCodec(spark, path).encode(docs["text"])
        )
    ):
        assert row["ids"] == SentencePieceProcessor(path).encode(row["text"])
    lengths_df = (
        queries.tokenise_with_checksums(docs)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("total"))
    )
    assert [
        row["total"] == row["doc_tokens"] > 50_000
        for row in collect_records(lengths_df)
    ] == [True] * 3
