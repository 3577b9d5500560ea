"""Keeping the results of long stages beyond the application, so that a stopped run goes on where it was."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.work import write_step
from tallyhouse.sources.folders import Folder

_INPUT_MARKER = "_input"


def run_with_checkpoint(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    """``step(rows)``, stored under ``path`` and computed only if no run has yet finished it for the same input.

    ``rows`` must be a plain read of files. It is the same input while their names, sizes and times are, so in a chain
    of such steps a change repeats all that follow it. A change to ``step`` itself is not noticed: give it a new path.
    Every attempt writes a folder of its own, which counts only once it holds a receipt. Nothing is overwritten.
    """
    results = Folder(rows.sparkSession, path)
    digest = _hash_input_files(rows)
    for attempt in map(results.child, results.names()):
        if attempt.read_text(_INPUT_MARKER) == digest:
            return rows.sparkSession.read.parquet(attempt.path)
    attempt = results.child(uuid.uuid4().hex)
    result = write_step(rows, step, attempt.path)
    attempt.write_text(_INPUT_MARKER, digest)
    return result


def _hash_input_files(rows: DataFrame) -> str:
    """Stands for the files that hold the rows. No column of theirs is read."""
    files = rows.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    count, checksum = files.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64(*files.columns)))
    ).first()
    return f"{count} files, checksum {checksum}"
