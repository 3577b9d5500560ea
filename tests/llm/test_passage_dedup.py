import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import passage_dedup, queries
from tallyhouse.llm.compact_windows import (
    PassageSettings,
    Shingles,
    compute_band_signatures,
    find_compact_windows,
)
from tallyhouse.llm.passage_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    extra_columns_preserved,
    load_documents,
    generate_text,
    collect_records,
    split_words,
)


def hash_word_windows(text, width):
    words = split_words(text)
    return [
        hash(tuple(words[start : start + width]))
        for start in range(len(words) - width + 1)
    ]


def surround_with_filler(seed, passage):
    return f"{generate_text(seed, 70)} start{seed} {passage} end{seed} {generate_text(-seed - 10**6, 70)}"


@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 8))
def test_each_long_passage_is_in_exactly_one_compact_window_centred_on_its_minimum(
    values, min_length
):
    windows = find_compact_windows(
        np.array(values), np.array([0]), np.array([len(values)]), min_length
    ).T
    for start in range(len(values)):
        for end in range(start + min_length, len(values) + 1):
            centres = [
                centre
                for left, centre, right in windows
                if left <= start <= centre < end <= right
            ]
            assert centres == [start + int(np.argmin(values[start:end]))]


def test_signature_recall_is_high_at_minimum_length_and_similarity():
    def compute_signatures(words):
        shingles = Shingles(pa.array([" ".join(words)]), 5)
        return {
            value
            for band in range(4)
            for value in compute_band_signatures(shingles, band, PassageSettings())[0]
        }

    passages = [split_words(generate_text(seed, 50)) for seed in range(300)]
    assert (
        sum(
            bool(
                compute_signatures(words)
                & compute_signatures([*words[:25], "x", *words[26:]])
            )
            for words in passages
        )
        >= 285
    )


def test_removes_injected_duplicates_and_preserves_other_text(spark, eager_salting):
    common = generate_text(20, 50)
    short = generate_text(21, 49)
    long = split_words(generate_text(22, 1_500))
    edited = " ".join(
        [
            *long[:200],
            "changed",
            *long[201:700],
            "two more",
            *long[700:1_100],
            *long[1_101:],
        ]
    )
    rows = [
        (doc_id, surround_with_filler(doc_id, common)) for doc_id in range(100, 200)
    ]
    rows += [
        (201, surround_with_filler(201, short)),
        (202, surround_with_filler(202, short)),
    ]
    rows += [
        (203, surround_with_filler(203, " ".join(long))),
        (204, surround_with_filler(204, edited)),
    ]
    rows += [
        (205, surround_with_filler(205, "to and fro " * 4)),
        (206, surround_with_filler(206, common.replace(" ", "\n  "))),
    ]
    actual = collect_records(
        remove_repeated_passages(documents(spark, rows + EDGE_CASE_DOCUMENTS))
    )

    # A 50-word passage still meets the similarity threshold with one word changed or deleted.
    # Two inserted words put it below the threshold, so they are retained.
    remaining_text = dict.fromkeys([*range(101, 200), 206], "") | {204: " two more "}
    expected = [
        (
            doc_id,
            (
                surround_with_filler(doc_id, remaining_text[doc_id])
                if doc_id in remaining_text
                else text
            ),
        )
        for doc_id, text in rows
    ]
    first_occurrences = {
        9005: dict(EDGE_CASE_DOCUMENTS)[9005][:24] + " ",
        9007: "again and  ",
    }
    expected += [
        (doc_id, first_occurrences.get(doc_id, text) if doc_id else text and "")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert extra_columns_preserved(actual)


def test_earlier_partial_match_does_not_mask_duplicate(spark):
    rows, expected = [], {}
    for doc_id in range(1_000, 1_300, 3):
        words = split_words(generate_text(doc_id + 10**5, 50))
        partial_passage = " ".join(
            words[: 40 + doc_id % 9] if doc_id % 2 else words[1 + doc_id % 9 :]
        )
        rows += [
            (doc_id, partial_passage),
            *(
                (copy_id, surround_with_filler(copy_id, " ".join(words)))
                for copy_id in (doc_id + 1, doc_id + 2)
            ),
        ]
        expected |= dict(rows[-3:]) | {doc_id + 2: surround_with_filler(doc_id + 2, "")}
    assert {
        row["doc_id"]: row["text"]
        for row in collect_records(remove_repeated_passages(documents(spark, rows)))
    } == expected


def reference_passage_dedup(texts):
    """Return the words retained in each text after a brute-force comparison with every earlier text at every shift."""
    retained_words = []
    for text_index, text in enumerate(texts):
        shingles, removed = hash_word_windows(text, 5), set()
        for earlier_shingles in (
            hash_word_windows(earlier_text, 5) for earlier_text in texts[:text_index]
        ):
            matches = [
                (i, i - j)
                for i, a in enumerate(shingles)
                for j, b in enumerate(earlier_shingles)
                if a == b
            ]
            for shift in {shift for _, shift in matches}:
                matched_positions = {
                    i for i, match_shift in matches if match_shift == shift
                }
                overlaps = (
                    matched_positions & set(range(start, start + 46))
                    for start in range(len(shingles) - 45)
                )
                run = set().union(
                    *(
                        overlap
                        for overlap in overlaps
                        if len(overlap) / (92 - len(overlap)) >= 0.8
                    )
                )
                if run and max(run) - min(run) >= 45:
                    removed.update(range(min(run), max(run) + 5))
        retained_words.append(
            [word for i, word in enumerate(split_words(text)) if i not in removed]
        )
    return retained_words


@pytest.fixture(scope="module")
def hidden_near_copies():
    """Build near-duplicates preceded by partial matches, template variants, or a source that is itself a near-duplicate."""

    def replace_words(words, positions, replacement):
        return [replacement if i in positions else word for i, word in enumerate(words)]

    texts, expected = [], []
    for seed in range(45):
        words = split_words(generate_text(seed + 2 * 10**5, 60))
        earlier_passages = [
            [words[:49], words[-49:]],
            [replace_words(words, (12, 47), f"variant{i}") for i in range(10)],
            [replace_words(words, (20,), "original")],
        ][seed % 3]
        passages = [*earlier_passages, words, replace_words(words, (30,), "changed")]
        related_texts = [
            surround_with_filler(doc_id, " ".join(passage))
            for doc_id, passage in enumerate(passages, len(texts))
        ]
        texts += related_texts
        expected += reference_passage_dedup(related_texts)
        assert expected[-1] == split_words(surround_with_filler(len(texts) - 1, ""))
    return list(enumerate(texts)), dict(enumerate(expected))


def test_earlier_signature_matches_do_not_mask_near_duplicates(
    spark, hidden_near_copies
):
    rows, expected = hidden_near_copies
    actual = collect_records(remove_repeated_passages(documents(spark, rows)))
    assert {row["doc_id"]: split_words(row["text"]) for row in actual} == expected


def test_splitting_a_group_into_blocks_preserves_all_pairs(
    spark, hidden_near_copies, monkeypatch
):
    monkeypatch.setattr(passage_dedup, "BLOCK_BYTES", 2_000)
    rows, expected = hidden_near_copies
    actual = collect_records(remove_repeated_passages(documents(spark, rows)))
    assert {row["doc_id"]: split_words(row["text"]) for row in actual} == expected


def test_match_reports_byte_offsets_and_source_id(spark):
    passage = generate_text(30, 60)
    rows = [(2, f"é {passage} ü"), (1, surround_with_filler(31, passage))]
    actual = collect_records(find_repeated_passages(documents(spark, rows)))
    assert actual == [
        {"doc_id": 2, "start": 3, "end": 3 + len(passage.encode()), "source_id": 1}
    ]


def test_removes_all_exact_duplicates_and_preserves_original_documents(
    spark, small_data
):
    actual = {
        row["doc_id"]: row
        for row in collect_records(queries.without_repeated_passages(spark, small_data))
    }
    seen_passages, seen_shingles = set(), set()
    for doc_id, text in sorted(load_documents(small_data)):
        assert not seen_passages & set(hash_word_windows(actual[doc_id]["text"], 50))
        doc_shingles = hash_word_windows(text, 5)
        if len(doc_shingles) - len(set(doc_shingles) - seen_shingles) < 41:
            assert actual[doc_id]["text"] == text
        seen_passages.update(hash_word_windows(text, 50))
        seen_shingles.update(doc_shingles)


def test_empty_table(spark):
    assert collect_records(remove_repeated_passages(documents(spark, []))) == []
