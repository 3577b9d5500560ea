"""Streaming ingestion of inbox deliveries into an event log."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.times import utc_month
from tallyhouse.ingest.intake import ingest_events
from tallyhouse.schemas import DATE, EventLog
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.insert_only import InsertOnlyTable
from tallyhouse.sources.tables import stream_table
from tallyhouse.sources.versioned import VersionStore
from tallyhouse.streaming.runner import TriggerConfig, start_stream

logger = logging.getLogger(__name__)


def start_ingest(
    store: EventStore,
    log: EventLog,
    inbox_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
    file_format: str = "parquet",
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Stream the log's inbox from ``inbox_dir``, ingesting files in arrival order.

    Events are deduplicated by ID against the log itself rather than streaming state, so duplicates of any age are
    detected and even a replay from a fresh checkpoint adds no rows. A delivery that arrives after a higher
    ``delivery_id`` is ingested normally and also recorded in ``out_of_order``, since its event ID may already have
    been ingested from a later delivery.
    """
    store.create_logs(log)
    deliveries_df = stream_table(
        store.spark, inbox_dir, log.inbox_name, trigger.files_per_batch, file_format
    )
    checkpoint = (
        checkpoint or f"{store.root}/checkpoints/{log.inbox_name}_{file_format}"
    )
    high_water_marks = VersionStore(
        Folder(store.spark, f"{checkpoint}/highest_delivery")
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_events(store, log, batch_df)
        _report_out_of_order_batches(
            batch_df, batch_id, high_water_marks, out_of_order(store, log)
        )

    return start_stream(deliveries_df, ingest_batch, checkpoint, trigger)


def out_of_order(store: EventStore, log: EventLog) -> InsertOnlyTable:
    """Return the table of full delivery records that arrived after a higher ``delivery_id`` had been processed."""
    schema = StructType([*log.inbox_schema, StructField("received_month", DATE)])
    path = f"{store.root}/out_of_order/{log.name}"
    return InsertOnlyTable(store.spark, path, schema, ["delivery_id"], "received_month")


def _report_out_of_order_batches(
    batch_df: DataFrame,
    batch_id: int,
    high_water_marks: VersionStore,
    report_table: InsertOnlyTable,
) -> None:
    commit = high_water_marks.current()
    # Compare a replayed micro-batch against the high-water mark of the preceding batches, not its own.
    previous_max_id = (
        commit.notes["before" if commit.notes["batch"] == batch_id else "after"]
        if commit
        else None
    )
    is_out_of_order = F.col("delivery_id") < F.lit(previous_max_id)
    out_of_order_count, max_id = batch_df.agg(
        F.count_if(is_out_of_order),
        F.greatest(F.max("delivery_id"), F.lit(previous_max_id)),
    ).first()
    if out_of_order_count:
        report_table.insert_new(
            batch_df.filter(is_out_of_order).withColumn(
                "received_month", utc_month("received_ts")
            )
        )
        logger.warning(
            "%d deliveries came out of order; they are listed in %s",
            out_of_order_count,
            report_table.path,
        )
    high_water_marks.commit(
        [high_water_marks.write(lambda _: None)],
        batch=batch_id,
        before=previous_max_id,
        after=max_id,
    )
