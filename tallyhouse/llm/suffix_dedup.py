"""Exact substring deduplication: use suffix sorting to remove long byte strings that occur earlier in the corpus.

Suffixes that share their first ``min_bytes`` bytes are adjacent in the corpus's suffix order, and share a trigger in a
prefix-free parse. The sort can therefore be distributed by trigger:

1. Parse the texts and shuffle only the phrase positions. A trigger that occurs once cannot produce a duplicate.
2. Join the remaining phrases to their bytes and group them into small buckets, where
   ``prefix_free.compute_suffix_sort_keys`` ranks them.
3. Split any trigger too frequent for one bucket and sort each part separately. Reparse the first occurrences in each
   part with longer triggers to reduce the skew, and repeat until no trigger needs splitting.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import arrays, prefix_free
from tallyhouse.llm.corpus import DOCUMENT_KEY, to_keyed_texts, unpack_row_struct
from tallyhouse.llm.occurrences import salt_hot_keys
from tallyhouse.llm.spans import remove_spans, merge_spans
from tallyhouse.llm.work import stored
from tallyhouse.operators.grouping import union_all

BUCKET_PHRASES = 1_024
_SUFFIXES_PER_FRAGMENT = 4_096
_BATCH_BYTES = 2**17
_FRAGMENT_KEY = [*DOCUMENT_KEY, "offset"]
_POSITION_COLUMNS = [*_FRAGMENT_KEY, "start"]


def remove_repeated_strings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Substrings may overlap their earlier occurrence, never cross document boundaries and are matched against the
    original input. Returns all rows with ``kept_bytes``, the maximal ``removed_spans``, the byte count ``n_removed``,
    and the kept bytes decoded as ``text``, with partially removed characters replaced by U+FFFD. Null and short texts
    are unchanged. See ``corpus`` for how null ids, duplicate ids and extra columns are handled.
    """
    if not 1 <= min_bytes <= _SUFFIXES_PER_FRAGMENT:
        raise ValueError(f"min_bytes must be between 1 and {_SUFFIXES_PER_FRAGMENT}.")
    output_columns = {
        "text": F.make_valid_utf8(F.col("kept").cast("string")),
        "kept_bytes": F.col("kept"),
        "removed_spans": F.col("spans"),
        "n_removed": F.col("n_removed"),
    }
    return unpack_row_struct(
        remove_spans(docs, _find_repeated_spans(docs, min_bytes)), output_columns
    )


@stored
def _find_repeated_spans(docs: DataFrame, depth: int) -> DataFrame:
    fragments = _split_into_fragments(to_keyed_texts(docs), depth)
    window = math.ceil(depth / 3)
    repeated_spans = []
    while True:
        runs = _find_repeated_suffix_runs(fragments, depth, window)
        repeated_spans.append(
            runs.filter("undecided IS NULL").select(*DOCUMENT_KEY, "start", "end")
        )
        undecided = runs.filter("undecided IS NOT NULL")
        if undecided.isEmpty():
            return merge_spans(union_all(repeated_spans))
        fragments = undecided.selectExpr(
            *DOCUMENT_KEY, "start AS offset", "undecided AS data"
        )
        # Once a trigger spans the whole substring, each part carries one suffix forward, so the loop converges quickly.
        window = min(depth, window + math.ceil(depth / 2))


def _split_into_fragments(texts: DataFrame, depth: int) -> DataFrame:
    """Split texts into bounded, overlapping fragments so that each ``depth``-byte substring is in exactly one."""
    eligible_texts = texts.filter(F.octet_length("text") >= depth).selectExpr(
        *DOCUMENT_KEY, "binary(text) AS data"
    )
    offsets = F.sequence(
        F.lit(0).cast("long"), F.length("data") - depth, F.lit(_SUFFIXES_PER_FRAGMENT)
    )
    fragment = F.substring(
        "data", F.col("offset") + 1, _SUFFIXES_PER_FRAGMENT + depth - 1
    )
    return eligible_texts.withColumn("offset", F.explode(offsets)).select(
        *_FRAGMENT_KEY, fragment.alias("data")
    )


@stored
def _find_repeated_suffix_runs(
    fragments: DataFrame, depth: int, window: int
) -> DataFrame:
    """Return the byte ranges of repeated and undecided suffix runs. The latter carry their bytes in ``undecided``."""
    contexts = _fetch_phrase_contexts(fragments, depth, window)
    n_buckets = max(1, contexts.count() // BUCKET_PHRASES)
    bucketed = contexts.withColumn("part", F.pmod("part", F.lit(n_buckets))).groupBy(
        "part"
    )
    schema = "doc long, text_hash long, start long, end long, undecided binary"
    return bucketed.applyInArrow(lambda bucket: _sort_bucket(bucket, depth), schema)


@stored
def _fetch_phrase_contexts(fragments: DataFrame, depth: int, window: int) -> DataFrame:
    """Join each candidate phrase to its ``context``: the bytes from its start through the end of its last suffix."""
    phrases = _find_phrases_with_shared_trigger(fragments, depth, window)
    return phrases.join(fragments.dropDuplicates(_FRAGMENT_KEY), _FRAGMENT_KEY).select(
        "part",
        *DOCUMENT_KEY,
        (F.col("offset") + F.col("start")).alias("start"),
        "is_split",
        "phrase_length",
        F.substring("data", F.col("start") + 1, F.col("suffixes") + depth - 1).alias(
            "context"
        ),
    )


@stored
def _find_phrases_with_shared_trigger(
    fragments: DataFrame, depth: int, window: int
) -> DataFrame:
    """Return phrases that may contain a duplicate. ``part`` identifies each one's sort partition within its trigger."""

    def extract_phrases(df: DataFrame) -> DataFrame:
        columns = [*_FRAGMENT_KEY, "trigger", "start", "phrase_length", "suffixes"]
        return df.mapInArrow(
            partial(_parse_batches, depth, window),
            ", ".join(f"{name} long" for name in columns),
        )

    trigger_window = Window.partitionBy("trigger", "salt").orderBy(*_POSITION_COLUMNS)
    unbounded_window = trigger_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = salt_hot_keys(
        fragments, extract_phrases, "trigger", _POSITION_COLUMNS
    ).withColumns(
        {
            "peers": F.count("*").over(unbounded_window),
            "number": F.row_number().over(trigger_window),
            "rank": F.rank().over(trigger_window),
        }
    )
    # ``number = rank`` deduplicates documents that appear in several rows: the two differ for every copy but the first.
    return numbered.filter("(peers > 1 OR salt IS NOT NULL) AND number = rank").select(
        *_POSITION_COLUMNS,
        "phrase_length",
        "suffixes",
        F.xxhash64("trigger", "salt", F.ceil(F.col("number") / BUCKET_PHRASES)).alias(
            "part"
        ),
        (F.col("salt").isNotNull() | (F.col("peers") > BUCKET_PHRASES)).alias(
            "is_split"
        ),
    )


def _parse_batches(
    depth: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.slice_by_text_bytes(batch["data"], _BATCH_BYTES):
            phrases = prefix_free.parse_phrases(batch["data"][chunk], depth, window)
            row_indices = phrases.pop("row")
            yield pa.record_batch(
                {name: batch[name][chunk].take(row_indices) for name in _FRAGMENT_KEY}
                | phrases
            )


def _sort_bucket(bucket: pa.Table, depth: int) -> pa.Table:
    sorted_bucket = bucket.sort_by(
        [(name, "ascending") for name in [*DOCUMENT_KEY, "start"]]
    )
    (phrases,) = sorted_bucket.combine_chunks().to_batches()
    sort_keys = prefix_free.compute_suffix_sort_keys(
        phrases["context"], phrases["phrase_length"].to_numpy(), depth
    )
    suffix_array = np.argsort(sort_keys, kind="stable")
    is_first = np.zeros(len(sort_keys), bool)
    is_first[suffix_array] = arrays.is_run_start(sort_keys[suffix_array])

    data, byte_offsets = arrays.flatten_to_bytes(phrases["context"])
    suffix_counts = np.diff(byte_offsets) - depth + 1
    suffix_offsets = arrays.lengths_to_offsets(suffix_counts)
    is_split = np.repeat(
        phrases["is_split"].to_numpy(zero_copy_only=False), suffix_counts
    )
    undecided = arrays.find_true_runs(is_first & is_split, suffix_offsets)
    repeated = arrays.find_true_runs(~is_first, suffix_offsets)
    run_starts, run_ends = map(np.concatenate, zip(undecided, repeated))
    row_indices = arrays.find_segment_indices(suffix_offsets, run_starts)
    relative_starts = run_starts - suffix_offsets[row_indices]
    span_lengths = run_ends - run_starts + depth - 1

    undecided_ranges = zip(
        (byte_offsets[row_indices] + relative_starts)[: len(undecided[0])].tolist(),
        span_lengths.tolist(),
    )
    fragments = [
        data[start : start + size].tobytes() for start, size in undecided_ranges
    ] + [None] * len(repeated[0])
    span_starts = phrases["start"].to_numpy()[row_indices] + relative_starts
    keys = {name: phrases[name].take(row_indices) for name in DOCUMENT_KEY}
    return pa.table(
        keys
        | {
            "start": span_starts,
            "end": span_starts + span_lengths,
            "undecided": pa.array(fragments, pa.binary()),
        }
    )
