"""Merge byte ranges and remove them from documents."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import DOCUMENT_KEY, to_keyed_rows


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (document key, start, end) rows into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn(
            "run",
            F.count_if("opens").over(
                doc_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def remove_spans(docs: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Return each document as ``row``, with its ``spans``, their byte count ``n_removed`` and the ``kept`` bytes."""
    joined = to_keyed_rows(docs).join(merged_spans, DOCUMENT_KEY, "left")
    text_bytes = F.col("row.text").cast("binary")
    spans = F.coalesce("spans", F.array())
    # Only send texts that have spans to remove to the Python worker.
    kept_bytes = F.arrow_udf(_remove_byte_ranges, "binary")(
        F.when(F.col("spans").isNotNull(), text_bytes), "spans"
    )
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return joined.select(
        "row",
        spans.alias("spans"),
        n_removed.alias("n_removed"),
        F.coalesce(kept_bytes, text_bytes).alias("kept"),
    )


def _remove_byte_ranges(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_ranges(text: bytes, ranges: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in ranges)]
        ends = [*(span["start"] for span in ranges), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            None if text is None else remove_ranges(text, ranges)
            for text, ranges in rows
        ],
        pa.binary(),
    )
