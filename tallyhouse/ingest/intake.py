"""Ingest deliveries into an event log. The first delivery of each event id is kept, and stored events are immutable.

Every step is idempotent, so a job that fails at any point can be recovered by rerunning it.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.numbers import sum_counts
from tallyhouse.functions.times import utc_month
from tallyhouse.ingest.validation import PROBLEMS_FIELD, DeliveryValidator
from tallyhouse.operators.grouping import first_per_key, union_all
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.schemas import DATE, EventLog
from tallyhouse.session import materialize
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.insert_only import InsertOnlyTable

logger = logging.getLogger(__name__)


def get_quarantine_table(store: EventStore, log: EventLog) -> InsertOnlyTable:
    """Return the log's table of raw rejected deliveries and their errors. An inbox must never reuse a delivery id."""
    schema = StructType(
        [*log.inbox_schema, PROBLEMS_FIELD, StructField("received_month", DATE)]
    )
    path = f"{store.root}/quarantine/{log.name}"
    return InsertOnlyTable(store.spark, path, schema, ["delivery_id"], "received_month")


def quarantine_invalid_deliveries(
    store: EventStore, validator: DeliveryValidator, deliveries: DataFrame
) -> DataFrame:
    """Validate all deliveries, then quarantine and return the invalid ones."""
    rejected = materialize(validator.rejected(deliveries))
    get_quarantine_table(store, validator.log).insert_new(
        rejected.withColumn("received_month", utc_month("received_ts"))
    )
    return rejected


def ingest_events(store: EventStore, log: EventLog, deliveries: DataFrame) -> None:
    """Ingest valid rows with payloads unchanged. Invalid rows are quarantined without reserving their event ids."""
    _require_non_null(deliveries, "delivery_id", "received_ts")
    validator = DeliveryValidator(log, repair_nan=False)
    rejected_count = quarantine_invalid_deliveries(store, validator, deliveries).count()
    if rejected_count:
        logger.warning(
            "%s: %d deliveries were refused and quarantined", log.name, rejected_count
        )
    store.append(log, deduplicate_deliveries(validator.valid(deliveries)))


def ingest_batches(
    store: EventStore, log: EventLog, deliveries: DataFrame
) -> DataFrame:
    """Ingest any number of all-or-nothing batches, rejecting a whole batch if any of its deliveries is invalid.

    Returns one receipt per batch, also saved under ``receipts`` in the store. It records the ``submitted`` and
    ``invalid`` delivery counts, whether the batch was ``accepted``, and how many of an accepted batch's deliveries
    were ``inserted`` or ``skipped`` as duplicate event ids.

    Raises ``ValueError`` without writing anything if any ``delivery_id``, ``batch_id`` or ``received_ts`` is null.
    """
    _require_non_null(deliveries, "delivery_id", "batch_id", "received_ts")
    validator = DeliveryValidator(log, repair_nan=True)
    rejected = quarantine_invalid_deliveries(store, validator, deliveries)
    accepted = deliveries
    if not rejected.isEmpty():
        rejected_batch_ids = rejected.select("batch_id").distinct()
        accepted = salted_lookup_join(
            deliveries,
            rejected_batch_ids,
            ["batch_id"],
            "left_anti",
            spread_by="delivery_id",
        )
    deduplicated = deduplicate_deliveries(validator.typed(accepted))
    ingested_ts = store.append(log, deduplicated)
    inserted = deduplicated.join(
        store.appended_at(log, ingested_ts).select("event_id"), "event_id"
    )
    receipts = _build_receipts(
        submitted=deliveries, invalid=rejected, inserted=inserted
    )
    return _save_receipts(store, log, receipts, ingested_ts)


def summarise_receipts(receipts: DataFrame) -> dict[str, int]:
    """Return a run's total deliveries by status and its number of rejected batches."""
    status_totals = [
        sum_counts(status).alias(status)
        for status in ("submitted", "invalid", "inserted", "skipped")
    ]
    return (
        receipts.agg(
            *status_totals, F.count_if(~F.col("accepted")).alias("refused_batches")
        )
        .first()
        .asDict()
    )


def deduplicate_deliveries(events: DataFrame) -> DataFrame:
    """Return the earliest delivery per event id, materialized so that appending does not rerun validation."""
    return materialize(first_per_key(events, ["event_id"], ["delivery_id"]))


def _require_non_null(deliveries: DataFrame, *columns: str) -> None:
    if (
        invalid_row := deliveries.select(*columns)
        .filter(" OR ".join(f"{name} IS NULL" for name in columns))
        .first()
    ):
        null_columns = [name for name in columns if invalid_row[name] is None]
        raise ValueError(
            f"A delivery has no {' or '.join(null_columns)}, so nothing was ingested."
        )


def _build_receipts(**deliveries_by_status: DataFrame) -> DataFrame:
    status_flags = union_all(
        df.select("batch_id", F.lit(True).alias(status))
        for status, df in deliveries_by_status.items()
    )
    batch_counts = status_flags.groupBy("batch_id").agg(
        *[F.count(status).alias(status) for status in deliveries_by_status]
    )
    is_accepted = F.col("invalid") == 0
    skipped_count = F.when(
        is_accepted, F.col("submitted") - F.col("inserted")
    ).otherwise(0)
    return batch_counts.select(
        "batch_id",
        "submitted",
        "invalid",
        is_accepted.alias("accepted"),
        "inserted",
        skipped_count.alias("skipped"),
    )


def _save_receipts(
    store: EventStore, log: EventLog, receipts: DataFrame, ingested_ts: datetime
) -> DataFrame:
    path = f"{store.root}/receipts/{log.name}/run={ingested_ts:%Y%m%dT%H%M%S%f}"
    receipts.write.parquet(path)
    saved_receipts = store.spark.read.schema(receipts.schema).parquet(path)
    totals = summarise_receipts(saved_receipts)
    level = logging.WARNING if totals["refused_batches"] else logging.INFO
    logger.log(level, "%s: %s; the receipts are in %s", log.name, totals, path)
    return saved_receipts
