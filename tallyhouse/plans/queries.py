"""Run the warehouse refresh jobs against a data directory, writing all output to a scratch directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import start_of_day
from tallyhouse.ingest.history import create_scratch_store
from tallyhouse.marts.warehouse import Warehouse
from tallyhouse.plans.cycle import run_cycle
from tallyhouse.plans.dashboard import SUMMARIES, publish_dashboard
from tallyhouse.plans.refresh import (
    IncrementalCustomer360,
    IncrementalMart,
    IncrementalPlanReliability,
)
from tallyhouse.session import create_work_folder
from tallyhouse.sources.event_store import EventStore


def _refresh_and_read(mart: IncrementalMart, cutoff_dates: Sequence[date]) -> DataFrame:
    for cutoff_date in cutoff_dates:
        mart.refresh(start_of_day(cutoff_date))
    mart.refresh()
    return mart.read()


def refresh_customer_360(
    spark: SparkSession,
    data_dir: str,
    cutoff_dates: Sequence[date] = (date(2024, 12, 1), date(2024, 12, 16)),
) -> DataFrame:
    """Return ``customer_360`` after incrementally merging events ingested before each cutoff date, then the rest."""
    return _refresh_and_read(
        IncrementalCustomer360(EventStore(spark, data_dir), create_work_folder(spark)),
        cutoff_dates,
    )


def refresh_reliability_by_plan(
    spark: SparkSession,
    data_dir: str,
    cutoff_dates: Sequence[date] = (date(2024, 12, 1),),
) -> DataFrame:
    """Incrementally refresh the per-plan reliability mart, showing which earlier months the last load restated."""
    return _refresh_and_read(
        IncrementalPlanReliability(
            EventStore(spark, data_dir), create_work_folder(spark)
        ),
        cutoff_dates,
    )


def inboxes_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, run one cycle on the inboxes in ``data_dir`` and return the restatements per mart and month."""
    store = create_scratch_store(spark, data_dir)
    return run_cycle(Warehouse(store, store.root).build(), data_dir).restatements


def dashboard_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and publish all dashboard metrics from its stored tables."""
    return publish_dashboard(
        Warehouse(EventStore(spark, data_dir), create_work_folder(spark)).build(
            summaries=SUMMARIES
        )
    )
