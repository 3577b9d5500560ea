import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.llm import queries, robust_covariance
from tallyhouse.llm.quality import (
    evaluate_document_quality,
    filter_documents_by_quality,
    compute_text_statistics,
)
from tallyhouse.llm.robust_covariance import McdSettings, fit_mcd
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    extra_columns_preserved,
    generate_text,
    collect_records,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark, mixed_documents):
    rows = mixed_documents + [
        (1, "x x x x x"),
        (2, "x x x x x x"),
        (3, "a\na\r\na\n \n \n<b>"),
    ]
    for row in collect_records(
        documents(spark, rows).select(
            "text", compute_text_statistics(F.col("text")).alias("counts")
        )
    ):
        assert tuple(row["counts"][name] for name in COUNT_COLUMNS) == reference_counts(
            row["text"]
        )


def test_mcd_estimates_are_robust_to_one_third_outliers(spark, monkeypatch):
    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_MODELS", 0)
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 2.0]])
    clean = rng.multivariate_normal([3, -1], covariance, 6_000)
    contaminated = np.vstack([clean[:4_000], rng.normal([12, -9], 1.5, (2_000, 2))])
    table = pa.table(
        {
            "group": [1] * 6_000 + [2] * 6_000 + [3],
            "x": [*clean.tolist(), *contaminated.tolist(), [5.0, 5.0]],
        }
    )
    models = {
        row["group"]: row
        for row in collect_records(
            fit_mcd(spark.createDataFrame(table), McdSettings([0.01, 0.01]))
        )
    }

    a, b, c = models[1]["factor"]
    assert np.allclose([[a * a, a * b], [a * b, b * b + c * c]], covariance, atol=0.25)
    assert np.allclose([models[1]["centre"], models[2]["centre"]], [3, -1], atol=0.15)
    assert np.allclose(models[3]["centre"] + models[3]["factor"], [5, 5, 0.01, 0, 0.01])


def test_quality_predictions_agree_with_held_out_labels(spark, small_data):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{small_data}/labels.parquet").to_pylist()
    }
    actual = collect_records(queries.document_quality(spark, small_data))
    for row in actual:
        assert row["base_failed"] == (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
        assert row["kept"] is False or not row["base_failed"]
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["kept"])
        for row in actual
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_outliers_are_detected_per_source(spark):
    prose_rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(100, 200)]
    tabular_rows = [
        (doc_id, generate_text(doc_id, 200).replace(" ", " | "))
        for doc_id in (*range(200, 240), 1)
    ]
    repeated_words_row = (
        2,
        " ".join(f"{word} {word}" for word in split_words(generate_text(80, 15))),
    )
    rows = [*prose_rows, *tabular_rows, repeated_words_row, *EDGE_CASE_DOCUMENTS]
    docs_df = documents(spark, rows).withColumn(
        "source", F.when(F.col("doc_id").between(200, 299), "tables")
    )
    filtered_df = filter_documents_by_quality(docs_df)
    actual = collect_records(filtered_df)
    expected = [*range(100, 240), 9008, 9009, 9009, 9010, 9010, -5, None]
    assert Counter(row["doc_id"] for row in actual) == Counter(expected)
    assert filtered_df.columns == docs_df.columns and extra_columns_preserved(actual)


def test_empty_table(spark):
    assert collect_records(evaluate_document_quality(documents(spark, []))) == []
