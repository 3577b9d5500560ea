"""Staging views that normalise each log's string columns and hide its metadata columns.

Staging neither trims nor deduplicates, and it keeps every event name and environment.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import BILLING_LOG, PAYMENT_LOG, PRODUCT_LOG, EventLog
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.tables import read_table


@dataclass(frozen=True)
class StagingView:
    """A staging view definition. The DataFrame and the published view share SQL expressions, so they cannot drift."""

    name: str
    log: EventLog
    condition: str
    hidden: tuple[str, ...]
    normalised: Mapping[str, str]
    control_column: str

    @property
    def expressions(self) -> list[str]:
        visible_columns = [
            column for column in self.log.event_columns if column not in self.hidden
        ]
        return [
            (
                f"{self.normalised[column]} AS {column}"
                if column in self.normalised
                else column
            )
            for column in visible_columns
        ]

    def apply(self, events: DataFrame, *extra_columns: str) -> DataFrame:
        """Stage a batch or a stream of events, keeping any hidden columns listed in ``extra_columns``."""
        return events.filter(self.condition).selectExpr(
            *self.expressions, *extra_columns
        )

    def publish(self, store: EventStore) -> DataFrame:
        """Publish and return the view over the store's log. It is not materialized, so new events need no rebuild."""
        catalog = store.catalog
        query = f"SELECT {', '.join(self.expressions)} FROM {catalog.qualified(self.log.name)} WHERE {self.condition}"
        with catalog.lock:
            store.publish(self.log)
            catalog.publish_view(self.name, query)
            return store.spark.table(catalog.qualified(self.name))


STAGE_BILLING = StagingView(
    "stage_billing",
    BILLING_LOG,
    condition="customer_id IS NOT NULL",
    hidden=("user_id", "old_plan_id", "new_plan_id"),
    normalised={"plan_id": "upper(plan_id)"},
    control_column="amount_usd",
)
STAGE_PAYMENTS = StagingView(
    "stage_payments",
    PAYMENT_LOG,
    condition="invoice_id IS NOT NULL",
    hidden=("user_id",),
    normalised={
        "status": "lower(status)",
        "failure_reason": "nullif(failure_reason, '')",
    },
    control_column="amount_usd",
)
STAGE_PRODUCT = StagingView(
    "stage_product",
    PRODUCT_LOG,
    condition="customer_id IS NOT NULL",
    hidden=(),
    normalised={
        "channel": "lower(channel)",
        "device": "lower(device)",
        "country": "upper(country)",
    },
    control_column="event_version",
)
STAGES = (STAGE_BILLING, STAGE_PAYMENTS, STAGE_PRODUCT)


@dataclass(frozen=True)
class StagedLogs:
    """The staged logs of a data folder. Each log is loaded lazily on first access."""

    spark: SparkSession
    data_dir: str

    def read(self, view: StagingView) -> DataFrame:
        return view.apply(read_table(self.spark, self.data_dir, view.log.name))

    @cached_property
    def billing(self) -> DataFrame:
        return self.read(STAGE_BILLING)

    @cached_property
    def payments(self) -> DataFrame:
        return self.read(STAGE_PAYMENTS)

    @cached_property
    def product(self) -> DataFrame:
        return self.read(STAGE_PRODUCT)
