"""Queries that run a stream over all available input, write to a work directory and return the result."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ingest.history import create_scratch_store
from tallyhouse.schemas import BILLING_LOG, PAYMENT_LOG, PRODUCT_LOG, EventLog
from tallyhouse.session import create_work_folder
from tallyhouse.streaming import live_tables
from tallyhouse.streaming.alerts import read_alerts, start_churn_alerts
from tallyhouse.streaming.ingest import start_ingest


def _ingest_and_read_log(
    spark: SparkSession, data_dir: str, log: EventLog
) -> DataFrame:
    store = create_scratch_store(spark, data_dir, log)
    start_ingest(store, log, data_dir).awaitTermination()
    return store.read(log.name).drop("ingested_ts")


def _stream_and_read_table(
    spark: SparkSession, data_dir: str, live_table: live_tables.LiveTable
) -> DataFrame:
    root = create_work_folder(spark)
    live_table.start(spark, data_dir, root).awaitTermination()
    return live_table.table(spark, root).read()


def stream_ingest_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the billing inbox and return the resulting log. Invalid deliveries are rejected individually."""
    return _ingest_and_read_log(spark, data_dir, BILLING_LOG)


def stream_ingest_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment inbox and return the resulting log. Invalid deliveries are rejected individually."""
    return _ingest_and_read_log(spark, data_dir, PAYMENT_LOG)


def stream_ingest_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the product inbox and return the resulting log. Invalid deliveries are rejected individually."""
    return _ingest_and_read_log(spark, data_dir, PRODUCT_LOG)


def stream_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed revenue and the exact billed customer count per month and plan from the billing stream."""
    return _stream_and_read_table(spark, data_dir, live_tables.LIVE_REVENUE)


def stream_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, feature use and cancel intent per customer and month, maintained from the product stream."""
    return _stream_and_read_table(spark, data_dir, live_tables.LIVE_ENGAGEMENT)


def stream_invoice_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's current payment status from the billing and payment streams."""
    return _stream_and_read_table(spark, data_dir, live_tables.LIVE_INVOICE_STATUS)


def stream_failure_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment failure rate of every 24 hours, in steps of six, with the periods above 20% flagged."""
    return _stream_and_read_table(spark, data_dir, live_tables.LIVE_FAILURE_RATES)


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each customer and month with both a payment failure and a cancel intent."""
    root = create_work_folder(spark)
    start_churn_alerts(spark, data_dir, root).awaitTermination()
    return read_alerts(spark, root)
