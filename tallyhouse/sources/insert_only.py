"""Insert-only Parquet tables that skip rows whose key already exists."""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import materialize
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.key_index import KeyIndex
from tallyhouse.sources.locks import sole_writer
from tallyhouse.sources.snapshots import Snapshot, with_source_file

# Keys are broadcast as 8-byte hashes, so the broadcast size is bounded regardless of key length.
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class InsertOnlyTable:
    """A date-partitioned table with unique, non-null ``keys``. The first write of a key wins.

    Inserts are idempotent, so an interrupted job can be recovered by rerunning it. Concurrent writers are rejected.
    ``underlay`` holds externally stored rows, with a ``file`` column, that are treated as part of the table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_by: str
    underlay: DataFrame | None = None

    def create(self) -> "InsertOnlyTable":
        """Create an empty table if it does not exist."""
        self._folder.create()
        return self

    def declare_columns(self) -> None:
        """Write an empty Parquet file if the table has no files, so readers can infer the schema."""
        if not self._folder.names():
            empty_df = self.read().drop(self.partition_by).limit(0)
            empty_df.write.mode("ignore").parquet(
                f"{self.path}/{self.partition_by}=1970-01-01"
            )

    def read(self) -> DataFrame:
        return self.snapshot().rows.drop("file")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the table's current contents."""
        df = with_source_file(
            self.spark.read.schema(self.schema).parquet(self.path)
        ).selectExpr(*self.schema.names, "file")
        return Snapshot(df if self.underlay is None else df.unionByName(self.underlay))

    def is_partitioned(self) -> bool:
        """Check that the table is partitioned by ``partition_by``. Unpartitioned external exports are read-only."""
        return all(
            entry.startswith(f"{self.partition_by}=") for entry in self._folder.names()
        )

    def insert_new(self, df: DataFrame) -> None:
        """Append rows whose key is not in any partition. ``df`` must have unique keys and may be read repeatedly."""
        if not self.is_partitioned():
            raise ValueError(
                f"{self.path} is not partitioned by {self.partition_by}, so rows cannot be added to it."
            )
        with sole_writer(self._folder):
            writer = (
                self._without_stored(df)
                .selectExpr(*self.schema.names)
                .write.partitionBy(self.partition_by)
            )
            # Use a random attempt ID. By default all writes stage their files as attempt 0, so a commit would also
            # publish files left by a killed application and duplicate those rows.
            writer.option(
                "mapreduce.job.application.attempt.id", secrets.randbits(31)
            ).parquet(self.path, "append")

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _without_stored(self, df: DataFrame) -> DataFrame:
        snapshot, keys = self.snapshot(), list(self.keys)
        if not snapshot.files:
            return df
        index = KeyIndex(self.spark, f"{self.path}.keys", keys)
        # Skip indexing on the first insert over an underlay: it may be the only insert, and one scan is cheaper.
        if self._folder.names():
            index.catch_up(snapshot)
        existing_keys_df = index.candidates(snapshot, df)
        incoming_count = df.count()
        if incoming_count <= MAX_BROADCAST_KEYS:
            # Prefilter: an anti join cannot broadcast its left side, so even a tiny batch would shuffle all stored keys.
            hashes_df = F.broadcast(df.select(F.xxhash64(*keys).alias("key_hash")))
            return df.join(
                existing_keys_df.join(hashes_df, "key_hash", "left_semi"),
                keys,
                "left_anti",
            )
        # A bulk load is usually all new or all duplicates, so comparing keys first mostly avoids shuffling full rows.
        new_keys_df = materialize(
            df.select(*keys).join(existing_keys_df, keys, "left_anti")
        )
        return (
            df
            if new_keys_df.count() == incoming_count
            else df.join(new_keys_df, keys, "left_semi")
        )
