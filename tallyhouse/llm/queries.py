"""Queries that run the training-data operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    line_dedup,
    neighbours,
    packing,
    passage_dedup,
    quality,
    sharding,
    simhash,
    suffix_dedup,
)
from tallyhouse.llm.pieces import PieceCodec
from tallyhouse.llm.tokens import resolve_vocabulary_path
from tallyhouse.sources.tables import get_table_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table in ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    codec = PieceCodec(spark, resolve_vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", codec.encode_checked(F.col("text")).alias("result")
    )
    return encoded.select("doc_id", "result.*").withColumn(
        "n_ids", F.array_size("ids").cast("long")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards balanced by bytes, co-locating identical texts. Each size includes one separator."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        doc_sizes, size="size", group="text_hash", order="doc_id", shards=shards
    )
    # ``grown_shard`` is null because only key-based sharding can predict where a row moves when a shard is added.
    return sharded.drop("text_hash").withColumn("grown_shard", F.lit(None).cast("int"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product of each embedding whose id is divisible by ``query_every``."""
    vectors = spark.read.parquet(get_table_path(data_dir, "embeddings"))
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of earlier ones from each document's text."""
    return passage_dedup.remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that duplicate earlier ones from each document's text."""
    return line_dedup.remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier test."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = quality.evaluate_document_quality(read_documents(spark, data_dir))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = tokenise_with_checksums(
        read_documents(spark, data_dir), tokenizer_dir
    ).drop("ids", "loss_mask")
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    ]
    return packing.pack_pieces(pieces).select(columns)


def tokenise_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise documents into pieces that fit in a sequence, and add a checksum of each piece's token ids."""
    pieces = packing.tokenise_documents(
        docs,
        resolve_vocabulary_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    return simhash.find_near_duplicate_groups(read_documents(spark, data_dir))


def repeated_string_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in previously seen 100-byte substrings, with a hash of the remaining bytes."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    deduplicated = suffix_dedup.remove_repeated_strings(
        docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
