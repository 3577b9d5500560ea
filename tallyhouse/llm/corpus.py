"""Document schema and key conventions shared by the operators.

A document is a row with an integer ``doc_id`` and a ``text``. Other columns are passed through regardless of name,
except that an output column overwrites an input column of the same name. Where order matters, documents are ordered
by id (nulls last) and then by text hash. Rows with the same id and text are treated as a single document: they do not
count as duplicates of each other, and all get the same result.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["doc", "text_hash"]
_NULL_ID_SENTINEL = 2**63 - 1


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and pack all columns into a ``row`` struct to avoid clashes with intermediate columns."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text`` of documents with non-null text."""
    return docs.filter(F.col("text").isNotNull()).select(*document_key(), "text")


def document_key() -> list[Column]:
    """Return the two non-null numeric columns that identify and order documents."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), F.xxhash64("text").alias("text_hash")]


def decode_doc_id(key_col: str) -> Column:
    """Recover the original id from the first document key column, mapping the sentinel back to null."""
    return F.nullif(F.col(key_col), F.lit(_NULL_ID_SENTINEL))


def unpack_row_struct(df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into columns. ``outputs`` replace columns of the same name or are appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in outputs.items()}
        ).values()
    )


def apply_text_removal(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text removal operator and return only the input columns, recomputing ``n_chars`` if present.

    Documents that lose all their words are dropped; documents that had no words to begin with are kept.
    """
    passthrough = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    )
    cleaned = operator(
        docs.select(
            "doc_id", "text", has_words(F.col("text")).alias("had_words"), passthrough
        )
    )
    outputs = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        outputs["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    # A plain filter would be pushed down below the operator's projection and evaluate the removal twice per text.
    retained_text = F.filter(
        F.array("text"), lambda text: has_words(text) | ~F.col("had_words")
    )
    return unpack_row_struct(
        cleaned.select("row", F.explode(retained_text).alias("kept_text")), outputs
    )


def has_words(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return F.coalesce(text.rlike(WORD_PATTERN), F.lit(False))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
