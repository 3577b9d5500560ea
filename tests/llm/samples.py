"""Small sample tables for the tests. All texts, conversation turns and URLs in these tests are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "row_id",
    "doc",
    "text_hash",
    "salt",
    "start",
    "spans",
    "kept",
    "group",
    "first",
    "_block",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, per_line: int | None = None) -> str:
    """Generate text from words made of random syllables. Texts from different seeds share no passage."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ble",
        "con",
        "dé",
        "er",
        "ing",
        "lo",
        "mi",
        "nu",
        "pa",
        "ques",
        "ro",
        "sta",
        "ti",
        "ver",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    step = per_line or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n "),
    (9004, "one"),
    (9005, "Ünï\u00a0cödé 漢字 🙂 \x00 nul\x0bvt\u2028 " * 12),
    (9006, "a" * 3_000),
    (9007, "again and " * 400),
    (9008, generate_text(1, 30_000, 40)),
    (9009, generate_text(2, 120, 10)),
    (9009, generate_text(2, 120, 10)),
    (9010, generate_text(3, 80, 10)),
    (9010, generate_text(4, 80, 10)),
    (-5, generate_text(5, 90, 9)),
    (None, generate_text(5, 90, 9)),
    (None, None),
]


def load_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*[column.to_pylist() for column in table.columns]))


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition DataFrame from the rows, adding null ``lang`` and ``source`` and the colliding columns."""
    rows = list(rows)
    columns = {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    df = spark.createDataFrame(
        pa.table(columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
    )
    null_string = F.lit(None).cast("string")
    extra_columns = [F.lit("extra").alias(name) for name in COLLIDING_COLUMNS]
    return df.repartition(3).select(
        "*", null_string.alias("lang"), null_string.alias("source"), *extra_columns
    )


def sort_in_corpus_order(rows: Iterable[Document]) -> list[Document]:
    """Deduplicate and sort by id, nulls last. Samples that share an id have no text in common, so their order is arbitrary."""
    return sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def extra_columns_preserved(rows: list[dict]) -> bool:
    return all(row[name] == "extra" for row in rows for name in COLLIDING_COLUMNS)
