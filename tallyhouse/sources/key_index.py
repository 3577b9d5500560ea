"""Key index that lets small inserts into an insert-only table avoid a full key scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.snapshots import Snapshot
from tallyhouse.sources.versioned import VersionedTable

MAX_UNINDEXED_ROWS = 1_000_000
MAX_POINT_LOOKUPS = 2_000


@dataclass(frozen=True)
class KeyIndex:
    """Table keys stored in a few runs sorted by key hash. A point lookup reads one Parquet page per run.

    The index tracks which table files it covers, and unindexed files are scanned directly. Lookups therefore stay
    correct even if the index is stale or a writer is interrupted.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def catch_up(self, table: Snapshot) -> None:
        """Add unindexed files to the index once their total row count exceeds ``MAX_UNINDEXED_ROWS``."""
        unindexed_df = self._unindexed(table)
        if unindexed_df.count() > MAX_UNINDEXED_ROWS:
            self._runs.upsert(unindexed_df, {"files": table.files})

    def candidates(self, table: Snapshot, incoming_df: DataFrame) -> DataFrame:
        """Return a superset of the stored keys that match ``incoming_df``, with their ``key_hash``."""
        if self._runs.progress() is None:
            return self._unindexed(table)
        indexed_df = self._runs.read()
        hashes = [
            row[0]
            for row in incoming_df.select(F.xxhash64(*self.keys)).take(
                MAX_POINT_LOOKUPS + 1
            )
        ]
        if len(hashes) <= MAX_POINT_LOOKUPS:
            indexed_df = indexed_df.filter(_build_hash_predicate(hashes))
        return indexed_df.unionByName(self._unindexed(table))

    @property
    def _runs(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path, keys=(), sort_by=["key_hash"])

    def _unindexed(self, table: Snapshot) -> DataFrame:
        indexed_files = (self._runs.progress() or {}).get("files", [])
        return table.rows.filter(table.is_new(indexed_files)).select(
            F.xxhash64(*self.keys).alias("key_hash"), *self.keys
        )


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    """Build a balanced OR tree. Parquet prunes pages per equality check, but only by min/max for a long IN list."""
    if len(hashes) < 2:
        return f"key_hash = {hashes[0]}L" if hashes else "false"
    middle = len(hashes) // 2
    return f"({_build_hash_predicate(hashes[:middle])} OR {_build_hash_predicate(hashes[middle:])})"
