"""File system utilities for any storage that Spark can access, complementing table reads and writes.

Only directories created by the current run are ever deleted.
"""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


@dataclass(frozen=True)
class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def new_child(self, name: str) -> "Folder":
        """Return a subdirectory that does not exist yet and register it as owned, so this run may delete it."""
        child = self.child(name)
        if self._files.exists(child._location):
            raise FileExistsError(f"{child.path} exists already.")
        _made_in_this_run.add(child.path)
        return child

    def remove_if_own(self) -> None:
        """Delete the directory if this run created it; otherwise do nothing."""
        if self.path in _made_in_this_run:
            _made_in_this_run.discard(self.path)
            self._files.delete(self._location, True)
            self._files.cancelDeleteOnExit(self._location)

    def temporary_child(self) -> "Folder":
        """Create a uniquely named subdirectory that is deleted on application exit, or earlier on request."""
        child = self.new_child(f"tallyhouse-{uuid.uuid4().hex}")
        child.create()
        self._files.deleteOnExit(child._location)
        return child

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding hidden ones that Spark skips. Empty if the directory is missing."""
        if not self._files.exists(self._location):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._location).getLength()

    def modification_times(self, pattern: str) -> dict[str, float]:
        """Map each path matching the glob pattern to its modification time, in seconds on the file system's clock."""
        statuses = self._files.globStatus(self._inside(pattern)) or []
        return {
            status.getPath().toString(): status.getModificationTime() / 1000
            for status in statuses
        }

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another directory on the same file system."""
        if not self._files.rename(self._inside(name), target._inside(name)):
            raise OSError(f"Could not move {name} from {self.path} to {target.path}.")

    def touch(self, name: str) -> None:
        """Create an empty file, overwriting any existing one."""
        self._files.create(self._inside(name), True).close()

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        file_path = self._inside(name)
        if not self._files.exists(file_path):
            return None
        stream = self._files.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with ``write_bytes``."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small new file atomically by renaming a temporary file."""
        temp_path = self._inside(f"{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._inside(name)):
            raise OSError(f"Could not write {name} in {self.path}.")

    def _inside(self, name: str):
        return self._location.suffix(f"/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
