"""Bootstrap an event store from exported history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.events import event_month
from tallyhouse.operators.grouping import union_all
from tallyhouse.schemas import EVENT_LOGS, EventLog
from tallyhouse.session import create_work_folder, run_concurrently
from tallyhouse.sources.event_store import EventStore, OverlayEventStore
from tallyhouse.sources.tables import read_table


def bootstrap(
    store: EventStore, history_dir: str, logs: Sequence[EventLog] = EVENT_LOGS
) -> EventStore:
    """Create the logs if they do not exist and backfill missing events, unchanged, from ``history_dir``."""
    store.create_logs(*logs)
    run_concurrently(
        store.spark,
        lambda log: store.restore(log, read_table(store.spark, history_dir, log.name)),
        logs,
    )
    return store


def create_scratch_store(
    spark: SparkSession, data_dir: str, *logs: EventLog
) -> EventStore:
    """Create an overlay store in a work folder, to test ingestion without modifying the logs in ``data_dir``."""
    return OverlayEventStore(
        spark, create_work_folder(spark), base_dir=data_dir
    ).create_logs(*logs)


def log_inventory(store: EventStore) -> DataFrame:
    """Return the event count, distinct event and customer id counts, and timestamp range per log and month."""
    events = union_all(
        store.read(log.name).select(
            F.lit(log.name).alias("log_name"), "event_id", "customer_id", "event_ts"
        )
        for log in EVENT_LOGS
    )
    # Two distinct counts in one aggregation would triple the rows; computed separately, only event ids are shuffled.
    event_id_counts = events.groupBy("log_name", event_month()).agg(
        F.count_distinct("event_id").alias("event_ids")
    )
    monthly_stats = events.groupBy("log_name", event_month()).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("customer_id").alias("customer_ids"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return monthly_stats.join(event_id_counts, ["log_name", "month"]).select(
        "log_name",
        "month",
        "event_count",
        "event_ids",
        "customer_ids",
        "first_event_ts",
        "last_event_ts",
    )
