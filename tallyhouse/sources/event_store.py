"""Storage for the three event logs, which are typed, insert-only and unique by ``event_id``.

Logs are partitioned by ingestion month rather than event month. An append therefore writes to one partition without
a shuffle, even with late-arriving events, and incremental jobs prune all older partitions. Since most events arrive
promptly, Parquet statistics still let filters on ``event_ts`` skip most files.
"""

from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.times import utc_month
from tallyhouse.schemas import DATE, EVENT_LOGS, EventLog
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.insert_only import InsertOnlyTable
from tallyhouse.sources.snapshots import Snapshot, with_source_file
from tallyhouse.sources.tables import read_table, get_table_path

_INGEST_MONTH_FIELD = StructField("ingest_month", DATE)


@dataclass(frozen=True)
class EventStore:
    """Event logs stored under ``root``. The layout matches a data directory, so any report can read a store directly.

    Creating or appending to a log also registers it in the catalog.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.database)

    def create_logs(self, *logs: EventLog) -> "EventStore":
        """Create the given logs (all three by default) if they do not exist. Existing data is preserved."""
        for log in logs or EVENT_LOGS:
            self._table(log).create()
            self._changed(log)
        return self

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the log ``name``, with its declared schema even if it is empty."""
        return read_table(self.spark, self.root, name)

    def snapshot(self, log: EventLog) -> Snapshot:
        """Return a snapshot of the log, including each event's ingestion month and source file."""
        table = self._table(log)
        return (
            table.snapshot()
            if table.is_partitioned()
            else Snapshot(_read_exported_log(self.spark, self.root, log))
        )

    def read_ingested(
        self, log: EventLog, since: datetime | None, until: datetime | None = None
    ) -> DataFrame:
        """Read the events ingested in ``[since, until)``. None means unbounded."""
        return (
            self.snapshot(log)
            .rows.filter(ingested_between(since, until))
            .select(log.schema.names)
        )

    def publish(self, log: EventLog) -> None:
        """Register the log as a SQL view. Each query sees all events appended so far by any session."""
        table = self._table(log)
        table.declare_columns()
        self.catalog.publish_files(
            log.name, table.path, table.schema if table.is_partitioned() else log.schema
        )

    def append(self, log: EventLog, events: DataFrame) -> datetime:
        """Append events whose ID is not already in the log, and return the ``ingested_ts`` assigned to them."""
        now = datetime.now(UTC)
        self.restore(log, events.withColumn("ingested_ts", F.lit(now)))
        return now

    def appended_at(self, log: EventLog, ingested_ts: datetime) -> DataFrame:
        """Read back the events from a single ``append``, so counts reflect only what was actually written."""
        return self.read_ingested(log, ingested_ts, ingested_ts + datetime.resolution)

    def restore(self, log: EventLog, events: DataFrame) -> None:
        """Insert events whose ID is not already in the log, preserving their ``ingested_ts``.

        IDs in ``events`` must be unique. A null in a required field fails the write before anything is stored.
        """
        validated = events.selectExpr(
            *[_build_enforcement_expr(field) for field in log.schema]
        )
        self._table(log).insert_new(_with_ingest_month(validated))
        self._changed(log)

    def _changed(self, log: EventLog) -> None:
        self.publish(log)

    def _table(self, log: EventLog) -> InsertOnlyTable:
        schema = StructType([*log.schema, _INGEST_MONTH_FIELD])
        return InsertOnlyTable(
            self.spark,
            get_table_path(self.root, log.name),
            schema,
            ["event_id"],
            _INGEST_MONTH_FIELD.name,
        )


@dataclass(frozen=True, kw_only=True)
class OverlayEventStore(EventStore):
    """An event store layered over the logs in the data directory ``base_dir``, which is never copied or modified.

    Only new events are written under ``root``, so a dry run costs no more than a real ingestion.
    """

    base_dir: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name).unionByName(
            super().read(name)
        )

    def publish(self, log: EventLog) -> None:
        """Register the log as a session-scoped temp view."""
        with self.catalog.lock:
            self.read(log.name).createOrReplaceTempView(log.name)

    def _changed(self, log: EventLog) -> None:
        """Skip automatic publishing, so a dry run replaces the real logs' views only on an explicit ``publish``."""

    def _table(self, log: EventLog) -> InsertOnlyTable:
        return replace(
            super()._table(log),
            underlay=_read_exported_log(self.spark, self.base_dir, log),
        )


def ingested_between(since: datetime | None, until: datetime | None) -> Column:
    """Build a predicate for snapshot events ingested in ``[since, until)``. None means unbounded."""
    ingested_ts = F.col("ingested_ts")
    month = F.col(_INGEST_MONTH_FIELD.name)
    condition = F.lit(True)
    if since:
        condition &= (ingested_ts >= F.lit(since)) & (month >= utc_month(F.lit(since)))
    if until:
        condition &= (ingested_ts < F.lit(until)) & (month <= utc_month(F.lit(until)))
    return condition


def _read_exported_log(spark: SparkSession, data_dir: str, log: EventLog) -> DataFrame:
    return _with_ingest_month(with_source_file(read_table(spark, data_dir, log.name)))


def _with_ingest_month(events: DataFrame) -> DataFrame:
    return events.withColumn(_INGEST_MONTH_FIELD.name, utc_month("ingested_ts"))


def _build_enforcement_expr(field: StructField) -> str:
    """Build a SQL expression that enforces the field's type and nullability on write, since Parquet does not."""
    expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
    if not field.nullable:
        expr = f"coalesce({expr}, raise_error('An event lacks its {field.name}.'))"
    return f"{expr} AS {field.name}"
