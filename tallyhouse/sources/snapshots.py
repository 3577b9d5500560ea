"""File-based snapshots for incremental processing of insert-only tables.

Timestamps and counters cannot identify unprocessed rows, because writes may finish out of order. Files are published
atomically and are immutable, so each job tracks the names of the files it has processed. That list is no larger than
the file listing Spark builds for any scan of the table.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_source_file(scan_df: DataFrame) -> DataFrame:
    """Add a ``file`` column with each row's source file name, prefixed by its parent directory."""
    return scan_df.withColumn("file", F.substring_index("_metadata.file_path", "/", -2))


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table's ``rows``, tagged by ``with_source_file``. Files added later are excluded."""

    rows: DataFrame

    @cached_property
    def files(self) -> list[str]:
        return sorted("/".join(path.split("/")[-2:]) for path in self.rows.inputFiles())

    def files_since(self, processed_files: Collection[str]) -> list[str]:
        """Return the files not in ``processed_files``. Raise if a processed file is missing from the snapshot."""
        if missing_files := set(processed_files).difference(self.files):
            raise FileNotFoundError(
                f"{min(missing_files)} has left its table, so what was derived from it must be built anew."
            )
        return sorted(set(self.files).difference(processed_files))

    def is_new(self, processed_files: Collection[str]) -> Column:
        """Return a predicate for rows in unprocessed files. Filtering on it lets Spark prune all other files."""
        return (
            F.col("file").isin(self.files_since(processed_files))
            if processed_files
            else F.lit(True)
        )
