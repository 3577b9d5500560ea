"""Versioned outputs with atomic overwrites and upserts, so readers never see a partial write."""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.grouping import last_per_key, union_all
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.folders import Folder

# An active reader is safe as long as the commit it opened is among this many most recent commits.
RETAINED_COMMITS = 3
_COMMIT_FILE = "_commit.json"
_VERSION_PATTERN = re.compile(r"v\d{9}")


@dataclass(frozen=True)
class Commit:
    """The version directories that make up an output, oldest first, plus writer-supplied metadata."""

    versions: list[str]
    notes: dict


@dataclass(frozen=True)
class VersionStore:
    """The version history of one output. Assumes a single writer at a time.

    Each write goes to a new numbered directory and becomes visible only once a commit file references it. A run
    deletes its own directories once they are ``superseded``. Those from earlier runs are listed but never deleted.
    """

    folder: Folder

    def current(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been committed."""
        return next(self._commits(), None)

    def write(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with the path of a new version and return the version name."""
        existing_names = self.folder.names()
        if not all(map(_VERSION_PATTERN.fullmatch, existing_names)):
            raise FileExistsError(
                f"{self.folder.path} holds files that something else wrote, and is left as it is."
            )
        version = f"v{int(existing_names[-1][1:]) + 1 if existing_names else 1:09d}"
        write_fn(self.folder.new_child(version).path)
        return version

    def commit(self, versions: Sequence[str], **metadata: object) -> None:
        """Commit ``versions``, ordered oldest to newest, as the current output."""
        self.folder.child(versions[-1]).write_text(
            _COMMIT_FILE, json.dumps(asdict(Commit(list(versions), metadata)))
        )
        self.expire()

    def expire(self, kept_commits: int = RETAINED_COMMITS) -> None:
        """Delete the ``superseded`` directories created by this run."""
        for version_dir in self.superseded(kept_commits):
            version_dir.remove_if_own()

    def superseded(self, kept_commits: int = RETAINED_COMMITS) -> list[Folder]:
        """Return replaced or abandoned version directories not referenced by the last ``kept_commits`` commits."""
        referenced = {
            version
            for commit in islice(self._commits(), kept_commits)
            for version in commit.versions
        }
        latest_version = max(referenced, default="")
        return [
            self.folder.child(name)
            for name in self._names()
            if name < latest_version and name not in referenced
        ]

    def _commits(self) -> Iterator[Commit]:
        payloads = (
            self.folder.child(version).read_text(_COMMIT_FILE)
            for version in reversed(self._names())
        )
        return (
            Commit(**json.loads(payload)) for payload in payloads if payload is not None
        )

    def _names(self) -> list[str]:
        return list(filter(_VERSION_PATTERN.fullmatch, self.folder.names()))


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read Parquet table with optional unique ``keys``: a base layer plus up to ``max_changes`` deltas.

    The writer's input ``progress`` is committed atomically with the data. An upsert writes only the changed rows, as
    a new delta layer. When there are too many layers, the newest are compacted, stopping at a layer more than twice
    their combined size. The base is therefore rewritten only once the deltas reach half its size, regardless of the
    number of upserts.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_changes: int = 8
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    @property
    def versions(self) -> VersionStore:
        return VersionStore(Folder(self.spark, self.path))

    def progress(self) -> dict | None:
        """Return the input progress recorded in the latest commit, or None before the first commit."""
        commit = self.versions.current()
        return commit.notes["progress"] if commit else None

    def read(self, condition: Column | None = None) -> DataFrame:
        """Read the table as of the latest commit, optionally filtered by a ``condition`` on its key columns."""
        return self.read_with_progress(condition)[0]

    def read_with_progress(
        self, condition: Column | None = None
    ) -> tuple[DataFrame, dict | None]:
        """Return the table's rows and input progress, both from the same commit."""
        commit = self.versions.current()
        if commit is None:
            raise FileNotFoundError(f"{self.path} has not been built yet.")
        schema = StructType.fromJson(commit.notes["schema"])
        return (
            self._merged(commit.versions, schema, condition),
            commit.notes["progress"],
        )

    def replace(self, df: DataFrame, progress: Mapping | None = None) -> str:
        """Overwrite the table with ``df`` and return the path of the new version."""
        version = self._write(df)
        self.versions.commit([version], schema=df.schema.jsonValue(), progress=progress)
        return f"{self.path}/{version}"

    def upsert(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key."""
        commit = self.versions.current()
        layers = [*(commit.versions if commit else []), self._write(df)]
        if len(layers) > self.max_changes + 1:
            compaction_start = self._layers_to_keep(layers)
            layers[compaction_start:] = [
                self._write(self._merged(layers[compaction_start:], df.schema))
            ]
        self.versions.commit(layers, schema=df.schema.jsonValue(), progress=progress)

    def _layers_to_keep(self, layers: Sequence[str]) -> int:
        """Return how many of the oldest layers to exclude from compaction.

        Each must be over twice the combined size of all newer layers. At least two layers are always compacted.
        """
        sizes = [self.versions.folder.child(layer).size() for layer in layers]
        compactable_indices = (
            i for i, size in enumerate(sizes[:-2]) if size <= 2 * sum(sizes[i + 1 :])
        )
        return next(compactable_indices, len(sizes) - 2)

    def _merged(
        self, layers: Sequence[str], schema: StructType, condition: Column | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        layer_dfs = [
            reader.parquet(f"{self.path}/{layer}").select(schema.names)
            for layer in layers
        ]
        base_df, *delta_dfs = (
            layer_dfs
            if condition is None
            else [df.filter(condition) for df in layer_dfs]
        )
        if not delta_dfs or not self.keys:
            return union_all([base_df, *delta_dfs])
        changes_df = union_all(
            df.withColumn("_turn", F.lit(i)) for i, df in enumerate(delta_dfs)
        )
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        latest_df = (
            last_per_key(changes_df, self.keys, ["_turn"])
            if len(delta_dfs) > 1
            else changes_df
        )
        return unchanged_df.unionByName(latest_df.drop("_turn"))

    def _write(self, df: DataFrame) -> str:
        if self.sort_by:
            df = df.orderBy(*self.sort_by)
        elif self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        return self.versions.write(df.write.partitionBy(*self.partition_by).parquet)
