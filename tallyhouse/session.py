"""Spark session setup and shared storage for intermediate results."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # For display and ad hoc SQL. The library's results do not depend on the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this has min/max statistics, so timestamp filters can skip whole files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_step_folders: ContextVar[list[Folder] | None] = ContextVar(
    "step_folders", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Resource sizing is left to the cluster configuration."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share the machine, falls back to that machine's temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


def create_work_folder(spark: SparkSession) -> str:
    """Create a temporary subdirectory in the shared directory. Only the subdirectory is deleted on application exit."""
    folder = Folder(spark, shared_folder(spark)).temporary_child()
    if (tracked_folders := _step_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.path


@contextmanager
def self_contained_step() -> Iterator[None]:
    """On exit, delete the work directories this thread created in the block. No DataFrame may outlive the block."""
    tracked_folders: list[Folder] = []
    token = _step_folders.set(tracked_folders)
    try:
        yield
    finally:
        _step_folders.reset(token)
        for folder in tracked_folders:
            folder.remove_if_own()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so it is computed only once.

    The result survives executor loss, supports column pruning and gives Spark an accurate size for join planning.
    """
    spark = df.sparkSession
    path = f"{create_work_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        # Wrap per item: every thread needs its own copy of the job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
