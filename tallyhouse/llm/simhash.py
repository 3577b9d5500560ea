"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.anchors import near_links
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    decode_doc_id,
    document_key,
    to_keyed_rows,
    unpack_row_struct,
)
from tallyhouse.llm.work import stored
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.session import materialize

HASH_SEED = 42
_VOTE_BATCH_SIZE = 2**15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's doc_id, hex ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints match at a Hamming distance of at most ``max_distance``. Grouping is transitive and no match is missed.
    Null and empty texts have fingerprint zero and are matched normally. Rows with a null id are also matched, and
    ``component_id`` is null only if every id in the component is null. A shared id alone does not make a match. Extra
    columns are ignored.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        decode_doc_id("doc").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        decode_doc_id("first.doc").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the first row in ``corpus`` order of each group from ``find_near_duplicate_groups``, unchanged."""
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = (
        grouped.filter(F.struct(*DOCUMENT_KEY) == F.col("first"))
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    # Rows with the same document key may differ in other columns. Break ties by hash so that retries are deterministic.
    tiebreaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    unique_docs = (
        to_keyed_rows(docs)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min_by("row", tiebreaker).alias("row"))
    )
    return unpack_row_struct(unique_docs.join(canonical_keys, DOCUMENT_KEY), {})


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash: a bit is set if it is set in more than half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Repeated shingles count each time, and a text with fewer than ``shingle_words``
    words is a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return F.arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


@stored
def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key and fingerprint, and the key of the ``first`` document in its group."""
    fingerprints = materialize(
        docs.select(
            *document_key(), simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    components = connected_components(
        near_links(fingerprints.select("fingerprint").distinct(), max_distance)
    )
    joined = salted_lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
        "doc",
    )
    with_roots = materialize(
        joined.select(
            *fingerprints.columns, F.coalesce("parent", "fingerprint").alias("root")
        )
    )
    canonical_keys = with_roots.groupBy("root").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    )
    return salted_lookup_join(
        with_roots, canonical_keys, ["root"], "inner", "doc"
    ).drop("root")
