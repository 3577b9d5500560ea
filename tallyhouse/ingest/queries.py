"""Queries that report the results of ingesting a data folder's inboxes. New events are written to a work folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.ingest.history import bootstrap, log_inventory, create_scratch_store
from tallyhouse.ingest.intake import (
    ingest_batches,
    get_quarantine_table,
    quarantine_invalid_deliveries,
)
from tallyhouse.ingest.validation import DeliveryValidator
from tallyhouse.operators.grouping import union_all
from tallyhouse.schemas import (
    BILLING_LOG,
    EVENT_LOGS,
    PAYMENT_LOG,
    PRODUCT_LOG,
    EventLog,
)
from tallyhouse.session import create_work_folder, run_concurrently
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.tables import read_table


def bootstrap_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new, published store twice and return its monthly inventory, which must show no duplicates."""
    store = bootstrap(EventStore(spark, create_work_folder(spark)), data_dir)
    return log_inventory(bootstrap(store, data_dir))


def _ingest_and_read_log(
    spark: SparkSession, data_dir: str, log: EventLog
) -> DataFrame:
    store = create_scratch_store(spark, data_dir, log)
    ingest_batches(store, log, read_table(spark, data_dir, log.inbox_name))
    return store.read(log.name).drop("ingested_ts")


def ingest_billing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the billing inbox in all-or-nothing batches and return the resulting log."""
    return _ingest_and_read_log(spark, data_dir, BILLING_LOG)


def ingest_payment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the payment inbox in all-or-nothing batches and return the resulting log."""
    return _ingest_and_read_log(spark, data_dir, PAYMENT_LOG)


def ingest_product_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the product inbox in all-or-nothing batches and return the resulting log."""
    return _ingest_and_read_log(spark, data_dir, PRODUCT_LOG)


def ingest_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit idempotency: return each batch's receipt and the number of rows inserted on replay, which must be 0."""
    store = create_scratch_store(spark, data_dir)

    def audit_replay(log: EventLog) -> DataFrame:
        inbox = read_table(spark, data_dir, log.inbox_name)
        initial_receipts = ingest_batches(store, log, inbox)
        replay_counts = ingest_batches(store, log, inbox).select(
            "batch_id", F.col("inserted").alias("inserted_on_replay")
        )
        return initial_receipts.join(replay_counts, "batch_id").select(
            F.lit(log.name).alias("log_name"), "*"
        )

    return union_all(run_concurrently(spark, audit_replay, EVENT_LOGS))


def inbox_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid deliveries from all inboxes and return one row per missing or malformed value."""
    store = EventStore(spark, create_work_folder(spark))

    def quarantine_and_list_errors(log: EventLog) -> DataFrame:
        quarantine_invalid_deliveries(
            store,
            DeliveryValidator(log, repair_nan=True),
            read_table(spark, data_dir, log.inbox_name),
        )
        rejected = get_quarantine_table(store, log).read()
        return rejected.select(
            F.lit(log.name).alias("log_name"),
            "delivery_id",
            "batch_id",
            F.inline("problems"),
        )

    validation_errors = union_all(
        run_concurrently(spark, quarantine_and_list_errors, EVENT_LOGS)
    )
    return validation_errors.select(
        "log_name", "delivery_id", "column_name", "batch_id", "problem", "bad_value"
    )


def inbox_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid deliveries, typed (the complement of ``inbox_rejects``). Columns from other logs are null."""
    return union_all(
        DeliveryValidator(log, repair_nan=True)
        .valid(read_table(spark, data_dir, log.inbox_name))
        .select(F.lit(log.name).alias("log_name"), "*")
        for log in EVENT_LOGS
    )
