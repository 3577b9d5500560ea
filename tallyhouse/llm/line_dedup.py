"""Deduplicate runs of lines across the corpus using overlapping chunks.

Each pair of adjacent lines forms a chunk. A duplicate run of any length consists of duplicate chunks, so it is detected
in full regardless of the surrounding text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    to_keyed_rows,
    to_keyed_texts,
    evaluate_once,
    unpack_row_struct,
)
from tallyhouse.llm.occurrences import find_duplicate_occurrences, salt_hot_keys
from tallyhouse.llm.spans import merge_spans
from tallyhouse.llm.work import stored
from tallyhouse.operators.joins import broadcast_if_small

# Blank lines are attached to the preceding line, so paragraph spacing does not count towards a chunk's lines.
_LINE_BREAK_PATTERN = r"\n(?=[^\S\n]*+\S)"
_TWO_LINES_PATTERN = r"\S[^\S\n]*+\n\s*+\S"
_POSITION_COLUMNS = [*DOCUMENT_KEY, "line"]


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Remove each run of two or more lines that is byte-identical to an earlier run in the corpus or the same text.

    Returns all rows with the deduplicated ``text`` and ``n_removed_chunks``, the number of contiguous spans removed. A
    single repeated line is not a chunk and is kept; for a run of identical lines, the first two in the corpus are kept.
    Null, empty and single-line texts are unchanged, and a fully duplicated text loses all its words. See ``corpus`` for
    how null ids, duplicate ids and extra columns are handled.
    """
    spans = F.col("spans")

    def remove_spans(lines: Column) -> Column:
        removed_indices = F.flatten(
            F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
        )
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    text = F.col("row.text")
    deduped_text = F.when(spans.isNull(), text).otherwise(
        evaluate_once(F.split(text, _LINE_BREAK_PATTERN), remove_spans)
    )
    joined = to_keyed_rows(docs).join(
        broadcast_if_small(_find_repeated_lines(docs)), DOCUMENT_KEY, "left"
    )
    return unpack_row_struct(
        joined,
        {
            "text": deduped_text,
            "n_removed_chunks": F.zeroifnull(F.array_size(spans)).cast("long"),
        },
    )


def extract_line_chunks(text: Column) -> Column:
    """Return a chunk for each line except the last, from its start to the end of the next non-blank line."""

    def build_chunks(lines: Column) -> Column:
        def build_chunk(next_line: Column, index: Column) -> Column:
            return F.concat_ws(
                "\n", lines[index], F.substring_index(next_line, "\n", 1)
            )

        return F.transform(F.slice(lines, 2, F.size(lines)), build_chunk)

    return F.when(
        text.isNotNull(),
        evaluate_once(F.split(text, _LINE_BREAK_PATTERN), build_chunks),
    )


@stored
def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the ``spans`` of line numbers to remove from each document."""

    def explode_chunks(texts: DataFrame) -> DataFrame:
        chunks = F.posexplode_outer(extract_line_chunks(F.col("text"))).alias(
            "line", "chunk"
        )
        multiline_chunks = texts.select(*DOCUMENT_KEY, chunks).filter(
            F.col("chunk").rlike(_TWO_LINES_PATTERN)
        )
        return multiline_chunks.withColumn("chunk_hash", F.xxhash64("chunk"))

    occurrences = salt_hot_keys(
        to_keyed_texts(docs), explode_chunks, "chunk_hash", _POSITION_COLUMNS
    )
    duplicates = find_duplicate_occurrences(
        occurrences, "chunk_hash", _POSITION_COLUMNS, content=["chunk"]
    )
    line = F.col("here.line")
    # In a run of identical lines, a chunk can overlap its own first occurrence, which must be kept intact.
    overlaps_first = F.col("here").withField("line", line - 1) == F.col("first")
    start = line + overlaps_first.cast("int")
    end = line + 2
    return merge_spans(
        duplicates.select(
            "here.doc", "here.text_hash", start.alias("start"), end.alias("end")
        )
    )
