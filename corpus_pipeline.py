"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve their input columns. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import apply_text_removal
from tallyhouse.llm.line_dedup import remove_repeated_chunks
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.passage_dedup import remove_repeated_passages
from tallyhouse.llm.quality import filter_documents_by_quality
from tallyhouse.llm.queries import tokenise_with_checksums, read_documents
from tallyhouse.llm.resuming import run_with_checkpoint
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.work import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return filter_documents_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove chunks of lines that already appear earlier in the corpus."""
    return apply_text_removal(docs, remove_repeated_chunks)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of earlier passages."""
    return apply_text_removal(docs, remove_repeated_passages)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack the pieces, with their token IDs, into 2,048-token sequences."""
    return pack_pieces(tokenise_with_checksums(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, keep_in: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Outputs are deleted when the application exits, unless ``keep_in`` specifies a checkpoint directory. A rerun with
    the same directory and unchanged documents skips the completed stages.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        transform = partial(stage, spark, sf_dir=sf_dir)
        docs = (
            run_with_checkpoint(docs, transform, f"{keep_in}/{name}")
            if keep_in
            else stored(transform)(docs)
        )
    return docs
