"""Incremental marts, refreshed by merging newly ingested events instead of running a full rebuild.

A late-arriving event is processed on arrival and restates the month in which it occurred. The tables store additive
counters; rates and means are derived from them at read time.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.events import has_event_name
from tallyhouse.marts.customers import (
    CUSTOMER_MONTH_KEYS,
    customer_360_columns,
    customer_months,
)
from tallyhouse.marts.reliability import (
    mean_attempts,
    aggregate_plan_reliability_counts,
    compute_reliability_measures,
)
from tallyhouse.marts.staging import STAGE_BILLING, STAGE_PAYMENTS, STAGES, StagingView
from tallyhouse.marts.warehouse import PLAN_MONTH_KEYS
from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.joins import is_small, salted_lookup_join
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.event_store import EventStore, ingested_between
from tallyhouse.sources.locks import sole_writer
from tallyhouse.sources.snapshots import Snapshot
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.vocabulary import CHARGE_EVENTS, INVOICE_CREATED

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_INVOICE_COLUMNS = {
    STAGE_BILLING.name: ("event_id", "event_ts", "event_name", "invoice_id", "plan_id"),
    STAGE_PAYMENTS.name: (
        "event_id",
        "event_ts",
        "event_name",
        "invoice_id",
        "attempt_number",
    ),
}


@dataclass(frozen=True)
class LogIncrement:
    """The increment of one event log that a refresh processes.

    Before the refresh, the mart contains the events in the ``seen`` files that were ingested before ``since``. After
    it, the mart contains the events in all snapshot files that were ingested before ``until``. Late-finishing appends
    and backfills have old ingestion timestamps but arrive in new files, so they are still picked up.
    """

    stage: StagingView
    snapshot: Snapshot
    seen: Sequence[str]
    since: datetime | None
    until: datetime | None

    def added(self) -> DataFrame:
        """Return the staged events that are new in this refresh. Files from earlier loads and months are pruned."""
        events = self.snapshot.rows
        is_new = self.snapshot.is_new(self.seen)
        parts = [events.filter(is_new & ingested_between(None, self.until))]
        if self.seen:
            parts.append(
                events.filter(~is_new & ingested_between(self.since, self.until))
            )
        return self.stage.apply(union_all(parts), "ingested_ts")

    def history(self) -> DataFrame:
        """Return all staged events through this refresh, with ``was_merged`` flagging those merged previously."""
        was_merged = ~self.snapshot.is_new(self.seen) & ingested_between(
            None, self.since
        )
        events = self.snapshot.rows.filter(ingested_between(None, self.until))
        return self.stage.apply(
            events.withColumn("was_merged", was_merged), "was_merged"
        )


class IncrementalMart(ABC):
    """A mart under ``root`` that tracks its watermark and processed files for the logs in ``store``.

    This progress is committed together with the merged rows, so a refresh is atomic even if interrupted, and each
    load is applied exactly once.
    """

    name: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]
    inputs: ClassVar[tuple[StagingView, ...]]
    partition_by: ClassVar[tuple[str, ...]] = ()

    def __init__(self, store: EventStore, root: str) -> None:
        self.store = store
        path = f"{root}/incremental/{self.name}"
        self.table = VersionedTable(
            store.spark, path, self.keys, partition_by=self.partition_by
        )

    def refresh(self, until: datetime | None = None) -> bool:
        """Merge events ingested before ``until`` (default: all stored). Return whether a new load was committed.

        The first call builds the table. Loaders may run concurrently, but another refresh of this mart may not.
        """
        if until and until.tzinfo is None:
            raise ValueError("The end of a load needs a time zone.")
        with sole_writer(self.table.versions.folder):
            progress = self.table.progress()
            since = (
                datetime.fromisoformat(progress["merged_until"]) if progress else None
            )
            seen_files = progress["files"] if progress else {}
            loads = [
                LogIncrement(
                    stage,
                    self.store.snapshot(stage.log),
                    seen_files.get(stage.log.name, []),
                    since,
                    until,
                )
                for stage in self.inputs
            ]
            until = max(filter(None, [since, until or _get_load_end(loads)]))
            if until == since and not any(
                load.snapshot.files_since(load.seen) for load in loads
            ):
                return False

            loads, load_id = [replace(load, until=until) for load in loads], (
                progress["load"] + 1 if progress else 0
            )
            updates = (
                self._merged_rows(loads)
                if progress
                else self._first_rows([load.added() for load in loads])
            )
            files = {load.stage.log.name: load.snapshot.files for load in loads}
            new_progress = {
                "merged_until": until.isoformat(),
                "load": load_id,
                "files": files,
            }
            self.table.upsert(
                updates.withColumn("last_load", F.lit(load_id)), new_progress
            )
            return True

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the mart as of the latest load."""

    @abstractmethod
    def _first_rows(self, staged: Sequence[DataFrame]) -> DataFrame:
        """Return the rows for the initial build."""

    @abstractmethod
    def _merged_rows(self, loads: Sequence[LogIncrement]) -> DataFrame:
        """Return the rows to upsert for an incremental load."""


class IncrementalCustomer360(IncrementalMart):
    """Incremental ``customer_360`` with ``last_load``, the latest load containing an event for the row.

    A refresh reads only new events and the table's affected month partitions.
    """

    name = "customer_360"
    keys = CUSTOMER_MONTH_KEYS
    inputs = STAGES
    partition_by = ("month",)

    def read(self) -> DataFrame:
        return self.table.read().select(*customer_360_columns(), "last_load")

    def _first_rows(self, staged: Sequence[DataFrame]) -> DataFrame:
        return customer_months(*staged)

    def _merged_rows(self, loads: Sequence[LogIncrement]) -> DataFrame:
        delta = materialize(customer_months(*[load.added() for load in loads]))
        # Safe to collect: at most one row per calendar month.
        months = [
            row[0] for row in delta.select(F.unix_date("month")).distinct().collect()
        ]
        affected_partitions = self.table.read(F.unix_date("month").isin(months))
        existing = affected_partitions.join(delta, list(self.keys), "left_semi").drop(
            "last_load"
        )
        counters = [field for field in delta.schema if field.name not in self.keys]
        sums = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in counters
        ]
        return existing.unionByName(delta).groupBy(*self.keys).agg(*sums)


class IncrementalPlanReliability(IncrementalMart):
    """Incremental ``payment_reliability_by_plan`` with ``change_kind``, the row's change since the initial build.

    Only invoices referenced by a load are recomputed. Their previous contribution is subtracted from their
    plan-months, and their current contribution is added.
    """

    name = "payment_reliability_by_plan"
    keys = PLAN_MONTH_KEYS
    inputs = (STAGE_BILLING, STAGE_PAYMENTS)

    def read(self) -> DataFrame:
        change_kind = F.when(F.isnull("first_built"), "inserted").when(
            F.col("first_built") != _published_measures_struct(), "updated"
        )
        df = self.table.read().withColumn(
            "change_kind", change_kind.otherwise("unchanged")
        )
        measures = compute_reliability_measures(df.drop("first_built", "last_load"))
        return measures.select(*measures.drop("change_kind").columns, "change_kind")

    def _first_rows(self, staged: Sequence[DataFrame]) -> DataFrame:
        return aggregate_plan_reliability_counts(*staged).withColumn(
            "first_built", _published_measures_struct()
        )

    def _merged_rows(self, loads: Sequence[LogIncrement]) -> DataFrame:
        billing, payments = (load.added() for load in loads)
        invoice_events = [
            billing.filter(has_event_name(INVOICE_CREATED)),
            payments.filter(has_event_name(*CHARGE_EVENTS)),
        ]
        affected_ids = materialize(
            union_all(
                events.select("invoice_id") for events in invoice_events
            ).distinct()
        )
        can_broadcast = is_small(affected_ids)

        def read_invoice_history(load: LogIncrement) -> DataFrame:
            """Read all events for the affected invoices in a single column-pruned scan of the log."""
            events = load.history().select(
                "was_merged", *_INVOICE_COLUMNS[load.stage.name]
            )
            if can_broadcast:
                return materialize(
                    events.join(F.broadcast(affected_ids), "invoice_id", "left_semi")
                )
            return materialize(
                salted_lookup_join(
                    events,
                    affected_ids,
                    ["invoice_id"],
                    "left_semi",
                    spread_by="event_id",
                )
            )

        histories = run_concurrently(self.store.spark, read_invoice_history, loads)
        before = aggregate_plan_reliability_counts(
            *[events.filter("was_merged") for events in histories]
        )
        after = aggregate_plan_reliability_counts(*histories)
        counters = [name for name in after.columns if name not in self.keys]
        combined = union_all(
            [
                self.table.read(),
                after,
                before.withColumns({name: -F.col(name) for name in counters}),
            ]
        )
        merged = combined.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in counters],
            F.max("first_built").alias("first_built"),
            F.bool_or(F.isnull("last_load")).alias("affected"),
        )
        return merged.filter("affected").drop("affected")


def _get_load_end(loads: Sequence[LogIncrement]) -> datetime:
    """Return the load's exclusive upper bound, one microsecond after the latest unmerged ingestion timestamp."""
    timestamps = union_all(load.added().select("ingested_ts") for load in loads)
    latest_micros = timestamps.agg(F.unix_micros(F.max("ingested_ts"))).first()[0]
    return (
        _EPOCH
        if latest_micros is None
        else _EPOCH + timedelta(microseconds=latest_micros + 1)
    )


def _published_measures_struct() -> Column:
    return F.struct(
        "invoices",
        "succeeded_invoices",
        "failed_invoices",
        mean_attempts().alias("avg_attempts"),
    )


INCREMENTAL_MARTS = {
    mart.name: mart for mart in (IncrementalCustomer360, IncrementalPlanReliability)
}
