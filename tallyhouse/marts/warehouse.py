"""Build the warehouse by publishing the staging views and writing the marts."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_usd
from tallyhouse.marts import customers, reliability, revenue
from tallyhouse.marts.customers import CUSTOMER_MONTH_KEYS
from tallyhouse.marts.staging import (
    STAGE_BILLING,
    STAGE_PAYMENTS,
    STAGE_PRODUCT,
    STAGES,
    StagingView,
    StagedLogs,
)
from tallyhouse.operators.grouping import union_all
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.locks import sole_writer
from tallyhouse.sources.versioned import VersionedTable

PLAN_MONTH_KEYS = ("month", "plan_id")

SummaryBuilders = Mapping[str, Callable[[DataFrame, DataFrame, DataFrame], DataFrame]]


@dataclass(frozen=True)
class Mart:
    """A mart definition: its transformation, inputs, unique grain and the control column summed for reconciliation.

    Marts with ``from_customer_months`` can share one scan of the logs when they are built together.
    """

    compute: Callable[..., DataFrame]
    inputs: tuple[StagingView, ...]
    grain: tuple[str, ...]
    control_column: str
    from_customer_months: Callable[[DataFrame], DataFrame] | None = None


MARTS = {
    "revenue_monthly": Mart(
        revenue.revenue_monthly, (STAGE_BILLING,), PLAN_MONTH_KEYS, "revenue_usd"
    ),
    "payment_reliability": Mart(
        reliability.payment_reliability, (STAGE_PAYMENTS,), ("month",), "invoices"
    ),
    "payment_reliability_by_plan": Mart(
        reliability.payment_reliability_by_plan,
        (STAGE_BILLING, STAGE_PAYMENTS),
        PLAN_MONTH_KEYS,
        "invoices",
    ),
    "failure_reason_monthly": Mart(
        reliability.failure_reason_monthly,
        (STAGE_PAYMENTS,),
        ("month_start", "failure_reason"),
        "failed_invoices",
    ),
    "engagement": Mart(
        customers.engagement,
        (STAGE_PRODUCT,),
        CUSTOMER_MONTH_KEYS,
        "sessions",
        customers.engagement_of,
    ),
    "customer_360": Mart(
        customers.customer_360,
        STAGES,
        CUSTOMER_MONTH_KEYS,
        "revenue_usd",
        customers.customer_360_of,
    ),
    "failure_to_churn_signal": Mart(
        customers.failure_to_churn_signal,
        (STAGE_PAYMENTS, STAGE_PRODUCT),
        CUSTOMER_MONTH_KEYS,
        "failed_invoices",
        customers.churn_signal_of,
    ),
}


def compute_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Compute a mart directly from the logs without persisting it, so a report evaluates only what it uses."""
    return MARTS[name].compute(
        *map(StagedLogs(spark, data_dir).read, MARTS[name].inputs)
    )


def read_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a mart's latest build without scanning the logs, falling back to ``compute_mart`` if it was never built."""
    table = Warehouse(EventStore(spark, data_dir), data_dir).table(name)
    return (
        table.read()
        if table.versions.current()
        else compute_mart(spark, data_dir, name)
    )


@dataclass(frozen=True)
class Warehouse:
    """The models built on the logs in ``store``. The logs are only read, and the marts are stored under ``root``."""

    store: EventStore
    root: str

    def table(self, name: str) -> VersionedTable:
        """Return the table for the named mart."""
        return VersionedTable(
            self.store.spark, f"{self.root}/marts/{name}", MARTS[name].grain
        )

    def summary(self, name: str) -> VersionedTable:
        """Return the table for the named summary."""
        return VersionedTable(
            self.store.spark, f"{self.root}/summaries/{name}", keys=()
        )

    def build(
        self,
        names: Sequence[str] = tuple(MARTS),
        summaries: SummaryBuilders | None = None,
    ) -> "Warehouse":
        """Rebuild the named marts concurrently and publish the staging views they depend on.

        Each mart is published only once fully written, so an interrupted build leaves the previous version in place.
        Any ``summaries`` of the three views are also written. All tables read the same events and share a build id.
        Concurrent builds are rejected.
        """
        spark = self.store.spark
        progress = {"build": uuid.uuid4().hex}
        required_stages = [
            stage
            for stage in STAGES
            if summaries or any(stage in MARTS[name].inputs for name in names)
        ]
        views = self._staged(required_stages)

        def publish_mart(name: str, df: DataFrame) -> None:
            self.store.catalog.publish_table(
                name, self.table(name).replace(df, progress), df.schema
            )

        def build_group(group: Sequence[str]) -> None:
            if len(group) == 1:
                mart = MARTS[group[0]]
                publish_mart(
                    group[0],
                    mart.compute(*[views[stage.name] for stage in mart.inputs]),
                )
            elif group:
                monthly_df = materialize(customers.customer_months(*views.values()))
                run_concurrently(
                    spark,
                    lambda name: publish_mart(
                        name, MARTS[name].from_customer_months(monthly_df)
                    ),
                    group,
                )

        def build_summary(name: str) -> None:
            self.summary(name).replace(summaries[name](*views.values()), progress)

        shared_marts = [
            name
            for name in names
            if MARTS[name].from_customer_months and "customer_360" in names
        ]
        groups = [shared_marts, *([name] for name in names if name not in shared_marts)]
        jobs = [partial(build_group, group) for group in groups] + [
            partial(build_summary, name) for name in summaries or ()
        ]
        jobs += [partial(stage.publish, self.store) for stage in required_stages]
        with sole_writer(Folder(spark, f"{self.root}/marts")):
            run_concurrently(spark, lambda job: job(), jobs)
        return self

    def read_sorted(self, name: str) -> DataFrame:
        """Read a mart sorted by its grain, nulls last. Marts are stored unsorted to avoid a shuffle."""
        return (
            self.table(name)
            .read()
            .orderBy(*[F.asc_nulls_last(column) for column in MARTS[name].grain])
        )

    def models(self) -> dict[str, DataFrame]:
        """Return the staging views and stored marts, keyed by name."""
        return self._staged(STAGES) | {name: self.table(name).read() for name in MARTS}

    def control_totals(self) -> DataFrame:
        """Return each model's row count and control column sum, for reconciling builds."""
        definitions = {stage.name: stage for stage in STAGES} | MARTS
        return union_all(
            df.select(
                F.lit(name).alias("model"),
                F.count("*").alias("row_count"),
                sum_usd(definitions[name].control_column).alias("control_total"),
            )
            for name, df in self.models().items()
        )

    def _staged(self, stages: Sequence[StagingView]) -> dict[str, DataFrame]:
        return {
            stage.name: stage.apply(self.store.read(stage.log.name)) for stage in stages
        }
