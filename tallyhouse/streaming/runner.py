"""Helpers for starting streaming queries with an idempotent ``foreachBatch`` sink."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import self_contained_step

# Without a watermark, state is never evicted, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger settings for a streaming query.

    With an ``interval`` such as "1 minute", the query runs until stopped; without one, it processes all available
    data and terminates. ``files_per_batch`` limits how many files a micro-batch reads from each source.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def start_stream(
    df: DataFrame,
    write_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and its batch ID to ``write_fn``.

    The query resumes from ``checkpoint`` if it exists. A restart may replay the last micro-batch, so ``write_fn``
    must be idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stream may run for months, so clean up intermediate results per batch rather than on application exit.
        with self_contained_step():
            write_fn(batch_df, batch_id)

    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    with _state_store_settings_applied(df.sparkSession):
        return writer.foreachBatch(write_batch).start()


@contextmanager
def _state_store_settings_applied(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any state store settings not set on the session, so a query can copy them at startup."""
    with _settings_lock:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
