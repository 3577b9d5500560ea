from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm.line_dedup import extract_line_chunks, remove_repeated_chunks
from tallyhouse.llm.occurrences import find_duplicate_occurrences
from tests.llm.samples import (
    documents,
    extra_columns_preserved,
    sort_in_corpus_order,
    generate_text,
    collect_records,
    split_words,
)


def collect_chunks_by_text(spark, rows):
    records = collect_records(
        documents(spark, rows).select(
            "text", extract_line_chunks(F.col("text")).alias("chunks")
        )
    )
    return {row["text"]: row["chunks"] for row in records}


def reference_line_dedup(rows):
    """Return each document's id, deduplicated text and removed span count by scanning line pairs in corpus order."""
    seen, expected = {}, {}
    for document in sort_in_corpus_order(rows):
        doc_id, text = document
        lines = (text or "").split("\n")
        boundaries = [i for i, line in enumerate(lines) if split_words(line)] + [
            len(lines)
        ]
        removed = set()
        for first, second, end in zip(boundaries, boundaries[1:], boundaries[2:]):
            earliest_end = seen.setdefault(
                tuple(lines[first : second + 1]), (document, second)
            )
            if earliest_end != (document, second):
                removed.update(
                    range(second if earliest_end == (document, first) else first, end)
                )
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        expected[document] = (
            doc_id,
            text and deduped_text,
            sum(i - 1 not in removed for i in removed),
        )
    return expected


def test_matches_reference_implementation(spark, mixed_documents, eager_salting):
    block = generate_text(40, 150, 5)
    rows = mixed_documents + [
        (doc_id, f"{generate_text(doc_id, doc_id % 30, 6)}\n{block}")
        for doc_id in range(5_000, 5_100)
    ]
    expected = reference_line_dedup(rows)

    actual = collect_records(remove_repeated_chunks(documents(spark, rows)))
    assert Counter(
        (row["doc_id"], row["text"], row["n_removed_chunks"]) for row in actual
    ) == Counter(expected[row] for row in rows)
    assert sum(block in (row["text"] or "") for row in actual) == 1
    assert extra_columns_preserved(actual)


def test_fully_removes_duplicate_short_blocks_and_runs_of_identical_lines(spark):
    def surround_with_filler(seed, *lines):
        return "\n".join(
            [generate_text(seed, 18, 6), *lines, generate_text(seed + 1_000, 18, 6)]
        )

    cases = {
        1: (
            surround_with_filler(1, *["same"] * 40),
            surround_with_filler(1, "same", "same"),
        ),
        2: (surround_with_filler(2, *["same"] * 5), surround_with_filler(2)),
        3: (surround_with_filler(3, "same"), surround_with_filler(3, "same")),
        4: ("last\n\nlines", "last\n\nlines"),
        5: (surround_with_filler(5, "last", "", "lines", ""), surround_with_filler(5)),
    }
    for doc_id in range(100, 140):
        block = generate_text(doc_id + 2_000, 6 * (2 + doc_id % 5), 6)
        cases[doc_id] = surround_with_filler(doc_id, block), surround_with_filler(
            doc_id, block
        )
        cases[doc_id + 100] = surround_with_filler(
            doc_id + 100, block
        ), surround_with_filler(doc_id + 100)
    actual = collect_records(
        remove_repeated_chunks(
            documents(spark, [(doc_id, text) for doc_id, (text, _) in cases.items()])
        )
    )
    assert {row["doc_id"]: row["text"] for row in actual} == {
        doc_id: expected for doc_id, (_, expected) in cases.items()
    }


def test_chunks_are_shift_invariant_and_span_multiple_lines(spark):
    block = generate_text(41, 600, 3)
    texts = [
        block,
        *(f"{generate_text(shift, 3 * shift, 3)}\n{block}" for shift in range(1, 8)),
    ]
    chunks = collect_chunks_by_text(spark, enumerate(texts))
    assert len(chunks[block]) == block.count("\n")
    for text in texts:
        assert set(chunks[block]) <= set(chunks[text])
        assert all("\n" in chunk for chunk in chunks[text])


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    rows = [
        (7, None, 1, "a"),
        (7, None, 2, "b"),
        (7, None, 3, "a"),
        (8, 0, 4, "a"),
        (8, 1, 5, "b"),
        (8, 2, 6, "b"),
    ]
    salted_df = spark.createDataFrame(
        rows, "hash long, salt long, place long, chunk string"
    )
    duplicates_df = find_duplicate_occurrences(salted_df, "hash", ["place"], ["chunk"])
    assert sorted(
        (row["here"]["place"], row["first"]["place"])
        for row in collect_records(duplicates_df)
    ) == [(3, 1), (6, 5)]


def test_empty_table(spark):
    assert collect_records(remove_repeated_chunks(documents(spark, []))) == []
