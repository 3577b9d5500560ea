"""Live tables that are updated incrementally as events arrive in the logs.

Each is a streaming aggregation without a watermark. A micro-batch emits the full updated row for each changed key,
and those rows are upserted, so writes are idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.events import (
    EVENT_ORDER_COLUMNS,
    count_events,
    has_event_name,
)
from tallyhouse.functions.numbers import ratio, sum_usd
from tallyhouse.marts.customers import CUSTOMER_MONTH_KEYS, engagement
from tallyhouse.marts.invoices import get_billed_events, max_attempt_number
from tallyhouse.marts.revenue import revenue_aggregates
from tallyhouse.marts.staging import (
    STAGE_BILLING,
    STAGE_PAYMENTS,
    STAGE_PRODUCT,
    StagingView,
)
from tallyhouse.marts.warehouse import PLAN_MONTH_KEYS
from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.joins import NUM_SALT_BUCKETS
from tallyhouse.sources.tables import stream_table
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.runner import TriggerConfig, start_stream
from tallyhouse.vocabulary import (
    CHARGE_EVENTS,
    INVOICE_CREATED,
    MAX_FAILURE_RATE,
    PAYMENT_ATTEMPTED,
    PAYMENT_FAILED,
    PAYMENT_SUCCEEDED,
    TERMINAL_EVENTS,
)


def running_revenue(billing: DataFrame) -> DataFrame:
    """Compute the revenue mart as a streaming aggregation.

    Streams do not support distinct counts, so customers are deduplicated per plan-month and then counted.
    Deduplication has no map-side step, so a salted pass runs first to prevent skew from high-volume customers.
    """
    billed_df = get_billed_events(billing)
    salted_df = billed_df.select(
        *PLAN_MONTH_KEYS,
        "customer_id",
        F.pmod(F.hash("event_id"), F.lit(NUM_SALT_BUCKETS)).alias("salt"),
    )
    distinct_customers_df = salted_df.dropDuplicates().drop("salt").dropDuplicates()
    plan_months = union_all(
        [distinct_customers_df, billed_df.select(*PLAN_MONTH_KEYS, "amount_usd")]
    ).groupBy(*PLAN_MONTH_KEYS)
    return plan_months.agg(
        F.count("customer_id").alias("paying_customers"), *revenue_aggregates()
    )


def invoice_status(billing: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each invoice's status: billed, in progress, lost or paid.

    The logs are unioned rather than joined, so either side may arrive first and streaming state is one row per invoice.
    """
    creation_struct = F.struct(*EVENT_ORDER_COLUMNS, "plan_id", "amount_usd").alias(
        "creation"
    )
    common_columns = ["invoice_id", "event_ts", "event_name"]
    created_df = billing.filter(
        has_event_name(INVOICE_CREATED) & F.isnotnull("invoice_id")
    ).select(*common_columns, creation_struct)
    charges_df = payments.filter(has_event_name(*CHARGE_EVENTS)).select(
        *common_columns, "attempt_number"
    )
    state = (
        F.when(count_events(PAYMENT_SUCCEEDED) > 0, "paid")
        .when(count_events(PAYMENT_FAILED) > 0, "lost")
        .when(count_events(PAYMENT_ATTEMPTED) > 0, "in_progress")
        .otherwise("billed")
    )
    first_creation = F.min("creation")
    invoices = union_all([created_df, charges_df]).groupBy("invoice_id")
    return invoices.agg(
        first_creation["event_ts"].alias("invoiced_ts"),
        first_creation["plan_id"].alias("plan_id"),
        first_creation["amount_usd"].alias("amount_usd"),
        max_attempt_number().alias("max_attempts"),
        state.alias("invoice_state"),
        F.max("event_ts").alias("last_event_ts"),
    )


def failure_rate_windows(
    payments: DataFrame, length: str = "24 hours", step: str = "6 hours"
) -> DataFrame:
    """Compute the failure rate of terminal events per sliding window, flagging rates above ``MAX_FAILURE_RATE``."""
    windows = payments.filter(has_event_name(*TERMINAL_EVENTS)).groupBy(
        F.window("event_ts", length, step)
    )
    counts_df = windows.agg(
        F.count("*").alias("terminal_events"),
        count_events(PAYMENT_FAILED).alias("failed_events"),
        sum_usd("amount_usd", has_event_name(PAYMENT_FAILED)).alias("failed_usd"),
    )
    rate = ratio("failed_events", "terminal_events")
    return counts_df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "terminal_events",
        "failed_events",
        "failed_usd",
        rate.alias("failure_rate"),
        (rate > MAX_FAILURE_RATE).alias("is_alert"),
    )


@dataclass(frozen=True)
class LiveTable:
    """A streaming aggregation over staged logs, upserted into a table with unique ``keys``."""

    name: str
    compute: Callable[..., DataFrame]
    inputs: tuple[StagingView, ...]
    keys: tuple[str, ...]

    def table(self, spark: SparkSession, root: str) -> VersionedTable:
        return VersionedTable(spark, f"{root}/live/{self.name}", self.keys)

    def start(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str,
        trigger: TriggerConfig = TriggerConfig(),
    ) -> StreamingQuery:
        """Stream the logs in ``data_dir``, writing the table and checkpoint under ``root``."""
        log_dfs = [
            stream_table(spark, data_dir, view.log.name, trigger.files_per_batch)
            for view in self.inputs
        ]
        result_df = self.compute(
            *[view.apply(log_df) for view, log_df in zip(self.inputs, log_dfs)]
        )
        table = self.table(spark, root)
        return start_stream(
            result_df,
            lambda batch_df, _: table.upsert(batch_df),
            f"{root}/checkpoints/{self.name}",
            trigger,
        )


LIVE_REVENUE = LiveTable(
    "revenue_monthly", running_revenue, (STAGE_BILLING,), PLAN_MONTH_KEYS
)
LIVE_ENGAGEMENT = LiveTable(
    "engagement", engagement, (STAGE_PRODUCT,), CUSTOMER_MONTH_KEYS
)
LIVE_INVOICE_STATUS = LiveTable(
    "invoice_status", invoice_status, (STAGE_BILLING, STAGE_PAYMENTS), ("invoice_id",)
)
LIVE_FAILURE_RATES = LiveTable(
    "failure_rate_windows", failure_rate_windows, (STAGE_PAYMENTS,), ("window_start",)
)
LIVE_TABLES = {
    table.name: table
    for table in (
        LIVE_REVENUE,
        LIVE_ENGAGEMENT,
        LIVE_INVOICE_STATUS,
        LIVE_FAILURE_RATES,
    )
}
