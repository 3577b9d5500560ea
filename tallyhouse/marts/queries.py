"""View and mart queries over a data folder. The folder is treated as read-only: marts are written to a work folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts import invoices
from tallyhouse.marts.staging import (
    STAGE_BILLING,
    STAGE_PAYMENTS,
    STAGE_PRODUCT,
    StagedLogs,
)
from tallyhouse.marts.warehouse import Warehouse
from tallyhouse.session import create_work_folder
from tallyhouse.sources.event_store import EventStore


def _build_and_read_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        Warehouse(EventStore(spark, data_dir), create_work_folder(spark))
        .build([name])
        .read_sorted(name)
    )


def stage_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged billing log as a SQL view, with plan ids in upper case."""
    return STAGE_BILLING.publish(EventStore(spark, data_dir))


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged payment log as a SQL view, with statuses in lower case and empty failure reasons as null."""
    return STAGE_PAYMENTS.publish(EventStore(spark, data_dir))


def stage_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged product log as a SQL view, with channel, device and country case-normalised."""
    return STAGE_PRODUCT.publish(EventStore(spark, data_dir))


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed revenue, billed customers and mean invoice amount per month and plan."""
    return _build_and_read_mart(spark, data_dir, "revenue_monthly")


def payment_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid and failed invoice counts and mean attempts by outcome month."""
    return _build_and_read_mart(spark, data_dir, "payment_reliability")


def payment_reliability_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid and failed invoice counts and mean attempts by invoice month and plan."""
    return _build_and_read_mart(spark, data_dir, "payment_reliability_by_plan")


def failure_reason_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed invoices per month and reason, as a share of all invoices settled that month."""
    return _build_and_read_mart(spark, data_dir, "failure_reason_monthly")


def engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, feature use and cancel intent per customer and month."""
    return _build_and_read_mart(spark, data_dir, "engagement")


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, payment health and engagement in one row per customer and month."""
    return _build_and_read_mart(spark, data_dir, "customer_360")


def failure_to_churn_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-months with a payment failure or a cancel intent, flagged where both meet."""
    return _build_and_read_mart(spark, data_dir, "failure_to_churn_signal")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three views and seven marts, and return the row count and control total of each."""
    return (
        Warehouse(EventStore(spark, data_dir), create_work_folder(spark))
        .build()
        .control_totals()
    )


def invoice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per charged invoice with its attempts, key timestamps and outcome (paid, lost, mixed or open)."""
    return invoices.invoice_outcomes(StagedLogs(spark, data_dir).payments)
