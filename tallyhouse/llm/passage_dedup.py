"""Find and remove exact and near-duplicate passages.

1. Compute a MinHash signature per band for every run of passages, using compact windows.
2. Link each run to the first run in the corpus with the same signature. A passage that occurs in a million documents
   produces a million links rather than all pairs.
3. Group the links by the chunk of text they point to. Each group then contains every occurrence of its signatures,
   aligned to that text. Merge a document's links with the same alignment into one candidate.
4. Fetch only the candidates' words. Detect exact duplicates within a group using a 128-bit digest.
5. Compare each remaining candidate with all earlier ones in its group, because a signature's first occurrence may
   match only part of a passage that later occurrences share in full.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays, compact_windows
from tallyhouse.llm.compact_windows import PassageSettings, Shingles
from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    decode_doc_id,
    to_keyed_texts,
    unpack_row_struct,
)
from tallyhouse.llm.occurrences import find_duplicate_occurrences, salt_hot_keys
from tallyhouse.llm.passage_groups import matches_in_groups
from tallyhouse.llm.spans import remove_spans, merge_spans
from tallyhouse.llm.work import stored
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import materialize

# Large groups are split into blocks of this size. A task holds two blocks at a time.
BLOCK_BYTES = 2**23
_BATCH_BYTES = 2**20
# Long matches are verified in chunks whose anchors lie within this many words, which bounds the candidate size.
_CANDIDATE_WORDS = 512
# Each run is bit-packed into one integer, with fields given as (lowest bit, width). The last two fields are the
# distances from the anchor back to the starts of the run's first and last passages.
_RUN_BIT_FIELDS = {
    "anchor": (32, 31),
    "band": (26, 6),
    "to_first": (13, 13),
    "to_last": (0, 13),
}
_POSITION_COLUMNS = [*DOCUMENT_KEY, "run"]
_CANDIDATE_KEY = ["group", *DOCUMENT_KEY, "shift"]


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove duplicate passages within and across documents, keeping the first occurrence.

    Returns all rows with the deduplicated ``text``, ``removed_spans`` as UTF-8 byte ranges of the original, and the
    ``n_removed`` byte count. Whitespace around a passage is preserved. Null texts and texts shorter than a passage are
    unchanged. See ``corpus`` for how null ids, duplicate ids and extra columns are handled.
    """
    output_cols = {
        "text": F.col("kept").cast("string"),
        "removed_spans": F.col("spans"),
        "n_removed": F.col("n_removed"),
    }
    return unpack_row_struct(
        remove_spans(docs, merge_spans(_find_matches(docs, settings))), output_cols
    )


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return the byte ranges (doc_id, start, end) that would be removed, each with the ``source_id`` it duplicates."""
    matches = (
        _find_matches(docs, settings)
        .groupBy(*DOCUMENT_KEY, "start", "end")
        .agg(F.min("source").alias("source"))
    )
    return matches.select(
        decode_doc_id("doc").alias("doc_id"),
        "start",
        "end",
        decode_doc_id("source").alias("source_id"),
    )


@stored
def _find_matches(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    excerpts = _fetch_excerpts(to_keyed_texts(docs), settings)
    exact_duplicates = _find_exact_duplicates(excerpts)
    distinct_excerpts = excerpts.join(
        exact_duplicates.select(*_CANDIDATE_KEY), _CANDIDATE_KEY, "left_anti"
    )
    groups = _split_large_groups(distinct_excerpts).select(
        *_CANDIDATE_KEY, "place", "lead", "words", "origin", "text"
    )
    sorted_groups = groups.repartition("group").sortWithinPartitions(*_CANDIDATE_KEY)
    schema = "doc long, text_hash long, start long, end long, source long"
    verified = sorted_groups.mapInArrow(partial(matches_in_groups, settings), schema)
    return verified.unionByName(exact_duplicates.select(*verified.columns))


@stored
def _find_exact_duplicates(excerpts: DataFrame) -> DataFrame:
    """Find candidates identical to an earlier one in their group, including context, and so redundant to compare."""
    position_cols = [*_CANDIDATE_KEY, "start", "end"]
    salted = salt_hot_keys(
        excerpts,
        lambda df: df.withColumn("kind", F.xxhash64("digest")),
        "kind",
        position_cols,
    )
    return find_duplicate_occurrences(salted, "kind", position_cols, ["digest"]).select(
        "here.*", F.col("first.doc").alias("source")
    )


def _split_large_groups(excerpts: DataFrame) -> DataFrame:
    """Split large groups into blocks and create a group per block pair, so that all excerpt pairs are still covered."""
    block_counts = excerpts.groupBy("group").agg(
        F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("blocks")
    )
    large_groups = broadcast_if_small(materialize(block_counts.filter("blocks > 2")))
    block_id = F.pmod(F.xxhash64(*_CANDIDATE_KEY), F.col("blocks"))
    other_block_ids = F.array_remove(
        F.sequence(F.lit(0), F.col("blocks") - 1), block_id
    )
    paired = excerpts.join(large_groups, "group", "left").withColumn(
        "other", F.explode_outer(other_block_ids)
    )
    return paired.withColumn(
        "group",
        F.xxhash64("group", F.least(block_id, "other"), F.greatest(block_id, "other")),
    )


@stored
def _generate_candidates(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the word range to fetch for each group member, offset by ``shift`` words from the group's first text."""

    def compute_runs(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_compute_run_signatures, settings),
            "doc long, text_hash long, signature long, run long",
        )

    links = find_duplicate_occurrences(
        salt_hot_keys(texts, compute_runs, "signature", _POSITION_COLUMNS),
        "signature",
        _POSITION_COLUMNS,
    )
    anchor = _extract_run_field("first", "anchor")
    overlap = 2 * settings.span
    # Chunks overlap so that adjacent passages share a chunk and matches are not truncated at chunk boundaries.
    chunk_ids = F.sequence(
        *[
            F.floor(F.greatest(anchor - lookback, F.lit(0)) / _CANDIDATE_WORDS)
            for lookback in (overlap, 0)
        ]
    )
    aligned_links = (
        links.withColumn("part", F.explode(chunk_ids))
        .select(
            F.xxhash64("first.doc", "first.text_hash", "part").alias("group"),
            F.col("here").dropFields("run").alias("later"),
            F.col("first").dropFields("run").alias("earlier"),
            (_extract_run_field("here", "anchor") - anchor).alias("shift"),
            (anchor - _extract_run_field("here", "to_first")).alias("first_start"),
            (anchor - _extract_run_field("here", "to_last")).alias("last_start"),
        )
        .filter("later != earlier OR shift > 0")
    )
    endpoints = F.array(
        F.struct("later.*", "shift"),
        F.struct("earlier.*", F.lit(0).cast("long").alias("shift")),
    )
    members = aligned_links.select(
        "group", "first_start", "last_start", F.inline(endpoints)
    )
    return members.groupBy(*_CANDIDATE_KEY).agg(
        (F.min("first_start") + F.col("shift")).alias("word"),
        (F.max("last_start") - F.min("first_start") + settings.min_words).alias(
            "words"
        ),
    )


def _extract_run_field(struct_col: str, name: str) -> Column:
    lowest_bit, width = _RUN_BIT_FIELDS[name]
    return F.shiftright(f"{struct_col}.run", lowest_bit).bitwiseAND(2**width - 1)


@stored
def _fetch_excerpts(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Fetch each candidate's excerpt. Each text is split into words once for all its requests."""
    requests = F.collect_list(F.struct("group", "shift", "word", "words")).alias(
        "requests"
    )
    requests_by_doc = (
        _generate_candidates(texts, settings).groupBy(*DOCUMENT_KEY).agg(requests)
    )
    joined = requests_by_doc.join(texts.dropDuplicates(DOCUMENT_KEY), DOCUMENT_KEY)
    numeric_cols = [*_CANDIDATE_KEY, "place", "lead", "words", "origin", "start", "end"]
    schema = ", ".join([*(f"{name} long" for name in numeric_cols), "text binary"])
    digest_input = F.concat(
        F.to_json(F.struct("group", "place", "lead", "words")).cast("binary"), "text"
    )
    excerpts = joined.mapInArrow(partial(_extract_excerpts, settings), schema)
    return excerpts.withColumns(
        {"digest": F.unhex(F.md5(digest_input)), "bytes": F.octet_length("text")}
    )


def _compute_run_signatures(
    settings: PassageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        shingles = Shingles(batch["text"], settings.shingle_words)
        bands = [
            compact_windows.compute_band_signatures(shingles, band, settings)
            for band in range(settings.bands)
        ]
        signature, first, last, anchor = map(np.concatenate, zip(*bands))
        shift = compact_windows.find_self_repeat_shifts(
            shingles, signature, first, last, anchor, settings.span
        )
        band = np.repeat(
            np.arange(settings.bands), [len(signatures) for signatures, *_ in bands]
        )
        runs = np.stack([signature, first, last, anchor, band])
        merged_runs = _merge_self_repeat_runs(
            batch, shingles, first[shift > 0], last[shift > 0], shift[shift > 0]
        )
        signature, first, last, anchor, band = np.hstack(
            [runs[:, shift == 0], merged_runs]
        )

        row = arrays.find_segment_indices(shingles.offsets, anchor)
        fields = zip(
            [anchor - shingles.offsets[row], band, anchor - first, anchor - last],
            _RUN_BIT_FIELDS.values(),
        )
        packed_runs = sum(value << lowest_bit for value, (lowest_bit, _) in fields)
        keys = batch.select(DOCUMENT_KEY).take(row)
        yield keys.append_column("signature", pa.array(signature)).append_column(
            "run", pa.array(packed_runs)
        )


def _merge_self_repeat_runs(
    batch: pa.RecordBatch,
    shingles: Shingles,
    first: np.ndarray,
    last: np.ndarray,
    shift: np.ndarray,
) -> np.ndarray:
    """Merge runs that repeat within a text at the same shift into one pair of runs with its own signature.

    Otherwise, a sentence repeated a thousand times would produce a thousand candidates, each with a different shift.
    """
    row = arrays.find_segment_indices(shingles.offsets, first)
    doc_keys = [batch[name].to_numpy()[row] for name in DOCUMENT_KEY]
    signature = np.zeros(len(row), np.uint64)
    for value in (
        *doc_keys,
        shift,
        (first - shingles.offsets[row]) // _CANDIDATE_WORDS,
    ):
        signature = arrays.splitmix64_mix(signature ^ value.view(np.uint64))
    order = np.lexsort((signature, row))
    group_starts = np.flatnonzero(
        arrays.is_run_start(signature[order]) | arrays.is_run_start(row[order])
    )
    first, last = np.minimum.reduceat(first[order], group_starts), np.maximum.reduceat(
        last[order], group_starts
    )
    signature, shift = (
        signature[order[group_starts]].view(np.int64),
        shift[order[group_starts]],
    )
    return np.hstack(
        [
            [
                signature,
                first - lookback,
                last - lookback,
                last - lookback,
                np.zeros_like(shift),
            ]
            for lookback in (0, shift)
        ]
    )


def _extract_excerpts(
    settings: PassageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        data, offsets = arrays.flatten_to_bytes(batch["text"])
        word_starts, word_ends = arrays.find_word_bounds(data, offsets)
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["requests"]))
        word_offsets = np.searchsorted(word_starts, offsets)
        request_start = word_offsets[row] + requests["word"].to_numpy()
        request_end = request_start + requests["words"].to_numpy()
        # Include enough context to cover every passage around an anchor, wherever a matching run starts or ends.
        bounds = [
            request_start - settings.span + 1,
            request_start,
            request_end,
            request_end + settings.span - 1,
        ]
        context_start, first_word, end_word, context_end = np.clip(
            bounds, word_offsets[row], word_offsets[row + 1]
        )
        starts, ends = word_starts[context_start], word_ends[context_end - 1]

        metadata = pa.record_batch(
            {
                "group": requests["group"],
                **{name: batch[name].take(row) for name in DOCUMENT_KEY},
                "shift": requests["shift"],
                "place": context_start
                - word_offsets[row]
                - requests["shift"].to_numpy(),
                "lead": first_word - context_start,
                "words": end_word - first_word,
                "origin": starts - offsets[row],
                "start": word_starts[first_word] - offsets[row],
                "end": word_ends[end_word - 1] - offsets[row],
            }
        )
        for chunk in arrays.slice_by_size(ends - starts, _BATCH_BYTES):
            excerpts = [
                data[start:stop].tobytes()
                for start, stop in zip(starts[chunk].tolist(), ends[chunk].tolist())
            ]
            yield metadata[chunk].append_column("text", pa.array(excerpts, pa.binary()))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in arrays.slice_by_text_bytes(batch["text"], _BATCH_BYTES)
    )
