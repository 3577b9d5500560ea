"""One alert per customer and month, as soon as it holds both a payment failure and a cancel intent."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.events import has_event_name
from tallyhouse.marts.customers import CUSTOMER_MONTH_KEYS, get_churn_signal_events
from tallyhouse.schemas import DATE, TIMESTAMP, PAYMENT_LOG, PRODUCT_LOG, STRING
from tallyhouse.session import materialize
from tallyhouse.sources.insert_only import InsertOnlyTable
from tallyhouse.sources.tables import stream_table
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.runner import TriggerConfig, start_stream
from tallyhouse.vocabulary import CANCEL_INTENT, PAYMENT_FAILED

logger = logging.getLogger(__name__)

CHURN_ALERTS = "churn_alerts"

_ALERT_SCHEMA = StructType(
    [
        StructField("month", DATE),
        StructField("customer_id", STRING),
        StructField("known_ts", TIMESTAMP),
    ]
)


def _first_ingested_ts(event_name: str) -> Column:
    return F.min(F.when(has_event_name(event_name), F.col("ingested_ts"))).alias(
        event_name
    )


def detect_churn_warnings(
    payment_log_df: DataFrame, product_log_df: DataFrame
) -> DataFrame:
    """Return customer-months with both churn signals. ``known_ts`` is when the second signal was first ingested."""
    customer_months = get_churn_signal_events(
        payment_log_df, product_log_df, "ingested_ts"
    ).groupBy(*CUSTOMER_MONTH_KEYS)
    signals_df = customer_months.agg(
        _first_ingested_ts(PAYMENT_FAILED), _first_ingested_ts(CANCEL_INTENT)
    ).dropna()
    return signals_df.select(
        *CUSTOMER_MONTH_KEYS,
        F.greatest(PAYMENT_FAILED, CANCEL_INTENT).alias("known_ts"),
    )


def get_alert_table(spark: SparkSession, root: str) -> InsertOnlyTable:
    """Return the table of alerts as originally raised, without corrections."""
    return InsertOnlyTable(
        spark,
        f"{root}/live/{CHURN_ALERTS}",
        _ALERT_SCHEMA,
        CUSTOMER_MONTH_KEYS,
        "month",
    )


def get_correction_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of ``known_ts`` corrections for alerts raised before an older log file was processed."""
    return VersionedTable(
        spark, f"{root}/live/{CHURN_ALERTS}_corrections", CUSTOMER_MONTH_KEYS
    )


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Read the alerts with corrections applied. The result is independent of log file arrival order."""
    alerts_df = get_alert_table(spark, root).read()
    correction_table = get_correction_table(spark, root)
    if correction_table.versions.current() is None:
        return alerts_df
    return (
        alerts_df.unionByName(correction_table.read())
        .groupBy(*CUSTOMER_MONTH_KEYS)
        .agg(F.min("known_ts").alias("known_ts"))
    )


def start_churn_alerts(
    spark: SparkSession, data_dir: str, root: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Stream the payment and product logs in ``data_dir``, writing the alerts and checkpoint under ``root``.

    The stream re-emits a customer-month whenever it receives another event, but only the first row is inserted.
    Files may arrive out of ingestion order, so a late file can yield an earlier ``known_ts``. This does not raise a
    second alert; it is logged and upserted into the correction table (see ``get_correction_table``).
    """
    alert_table = get_alert_table(spark, root).create()
    log_dfs = [
        stream_table(spark, data_dir, log.name, pace.files_per_batch)
        for log in (PAYMENT_LOG, PRODUCT_LOG)
    ]

    def write_alerts(batch_df: DataFrame, _: int) -> None:
        warnings_df = materialize(batch_df)
        _upsert_known_ts_corrections(
            warnings_df, alert_table, get_correction_table(spark, root)
        )
        alert_table.insert_new(warnings_df)

    return start_stream(
        detect_churn_warnings(*log_dfs),
        write_alerts,
        f"{root}/checkpoints/{CHURN_ALERTS}",
        pace,
    )


def _upsert_known_ts_corrections(
    warnings_df: DataFrame,
    alert_table: InsertOnlyTable,
    correction_table: VersionedTable,
) -> None:
    snapshot = alert_table.snapshot()
    if not snapshot.files:
        return
    # Safe to collect: the result has only one row per calendar month.
    months = [
        row[0] for row in warnings_df.select(F.unix_date("month")).distinct().collect()
    ]
    alerts_df = snapshot.rows.filter(
        F.unix_date("month").isin(months)
    ).withColumnRenamed("known_ts", "raised_ts")
    corrections_df = materialize(
        warnings_df.join(alerts_df, list(CUSTOMER_MONTH_KEYS))
        .filter("known_ts < raised_ts")
        .select(_ALERT_SCHEMA.names)
    )
    if count := corrections_df.count():
        correction_table.upsert(corrections_df)
        logger.warning(
            "%d alerts were known sooner than they say; they are corrected in %s",
            count,
            correction_table.path,
        )
