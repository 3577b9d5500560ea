import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import prefix_free, queries, suffix_dedup
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    extra_columns_preserved,
    load_documents,
    sort_in_corpus_order,
    generate_text,
    collect_records,
)


def reference_suffix_dedup(rows, min_length):
    """Return each document's retained bytes and number of removed spans, computed by brute force."""
    seen, results = set(), {}
    for row in sort_in_corpus_order(rows):
        data = (row[1] or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        span_count = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        results[row] = (
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            span_count,
        )
    return results


def assert_matches_reference(spark, rows, min_length):
    expected = reference_suffix_dedup(rows, min_length)
    actual = collect_records(
        suffix_dedup.remove_repeated_strings(documents(spark, rows), min_length)
    )
    assert Counter(
        (row["doc_id"], row["kept_bytes"] or b"", len(row["removed_spans"]))
        for row in actual
    ) == Counter((row[0], *expected[row]) for row in rows)
    return actual


def test_summary_matches_brute_force(spark, small_data):
    expected = {
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            span_count,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, span_count) in reference_suffix_dedup(
            load_documents(small_data), 100
        ).items()
    }
    assert {
        tuple(row.values())
        for row in collect_records(queries.repeated_string_summary(spark, small_data))
    } == expected


def test_edge_case_rows_and_repeats_just_below_min_length(spark):
    shared = generate_text(7, 60).encode("ascii", "ignore").decode()
    boundary_rows = [
        (1, f"<{shared[:99]}>"),
        (2, f"[{shared[:99]}]"),
        (3, f"é{shared[100:200]}é"),
        (4, f"©{shared[100:200]}x"),
    ]
    actual = assert_matches_reference(spark, EDGE_CASE_DOCUMENTS + boundary_rows, 100)
    texts = {row["doc_id"]: row["text"] for row in actual}
    assert (texts[2], texts[4], texts[9001], texts[9006]) == (
        boundary_rows[1][1],
        "�x",
        None,
        "a",
    )
    assert extra_columns_preserved(actual)


def test_frequent_triggers_are_split_without_changing_the_result(
    spark, eager_salting, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "BUCKET_PHRASES", 16)
    rng = random.Random(0)

    def generate_noise() -> str:
        return "".join(rng.choices("ab\x00", k=rng.randint(0, 14)))

    rows = [
        (doc_id, f"{generate_noise()} a common line {generate_noise()}")
        for doc_id in range(150)
    ]
    assert_matches_reference(
        spark,
        rows
        + [(doc_id, "one text with very many copies") for doc_id in range(200, 300)],
        20,
    )


def test_empty_table(spark):
    assert_matches_reference(spark, [], 100)


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", min_size=9, max_size=60), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_prefix_free_parse_sort_keys_preserve_suffix_order(texts, window):
    depth, data = 9, [text.encode() for text in texts]
    parsed = prefix_free.parse_phrases(pa.array(data), depth, window)
    phrase_spans = list(zip(parsed["row"], parsed["start"], parsed["suffixes"]))
    contexts = [
        data[row][start : start + count + depth - 1]
        for row, start, count in phrase_spans
    ]
    suffixes = [
        context[offset : offset + depth]
        for context in contexts
        for offset in range(len(context) - depth + 1)
    ]
    assert suffixes == [
        text[start : start + depth]
        for text in data
        for start in range(len(text) - depth + 1)
    ]

    keys = prefix_free.compute_suffix_sort_keys(
        pa.array(contexts), parsed["phrase_length"], depth
    )
    triggers = np.repeat(parsed["trigger"], parsed["suffixes"])
    assert (
        len(set(keys)) == len(set(suffixes)) == len(set(zip(triggers, keys, suffixes)))
    )
    assert [row[::2] for row in sorted(zip(triggers, keys, suffixes))] == sorted(
        zip(triggers, suffixes)
    )
