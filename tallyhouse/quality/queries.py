"""Data quality checks and audits for a data directory. Most return violations, so an empty result is a pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.marts.staging import StagedLogs
from tallyhouse.marts.warehouse import MARTS, Warehouse, compute_mart
from tallyhouse.operators.grouping import union_all
from tallyhouse.quality import integrity, log_health
from tallyhouse.quality.checks import (
    GrainUnique,
    NotConstant,
    NotNull,
    Unique,
    ValueBetween,
    flag_failing_rows,
)
from tallyhouse.quality.report import WAREHOUSE_CHECKS, check_warehouse
from tallyhouse.schemas import ENTITY_ID_COLUMNS, EVENT_LOGS
from tallyhouse.session import create_work_folder
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.tables import read_table, read_tables

TABLE_IDS = ENTITY_ID_COLUMNS | {
    name: "event_id" for log in EVENT_LOGS for name in (log.name, log.inbox_name)
}
TABLE_GRAINS = {
    "payment_events": ("invoice_id", "event_name", "attempt_number"),
    "invoices": ("subscription_id", "invoice_date"),
}


def _read_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, *[log.name for log in EVENT_LOGS])


def _with_table_name(name: str, findings: DataFrame) -> DataFrame:
    return findings.select(F.lit(name).alias("table_name"), "*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse in a temporary directory, run all declared checks and return the failure count for each."""
    return check_warehouse(
        Warehouse(EventStore(spark, data_dir), create_work_folder(spark)).build()
    ).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values in the entity tables by table, column and entity ID."""
    nulls = union_all(
        _with_table_name(
            name,
            flag_failing_rows(
                df,
                [*map(NotNull, df.columns)],
                F.col(ENTITY_ID_COLUMNS[name]).alias("row_id"),
            ),
        )
        for name, df in read_tables(spark, data_dir, *ENTITY_ID_COLUMNS).items()
    )
    grouped = nulls.groupBy(
        "table_name", F.col("target").alias("column_name"), "row_id"
    )
    return grouped.agg(F.count("*").alias("occurrences"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate IDs within each entity table, event log and inbox."""
    return union_all(
        _with_table_name(
            name, Unique(column).violations(read_table(spark, data_dir, name))
        )
        for name, column in TABLE_IDS.items()
    )


def check_grain_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grain violations: duplicate payment steps per invoice, and multiple invoices per subscription and date."""
    return union_all(
        _with_table_name(
            name, GrainUnique(grain).violations(read_table(spark, data_dir, name))
        )
        for name, grain in TABLE_GRAINS.items()
    )


def check_value_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mart rows whose failure rate or average attempt count is outside the declared range."""
    findings = []
    for name, mart in MARTS.items():
        range_checks = [
            check for check in WAREHOUSE_CHECKS[name] if isinstance(check, ValueBetween)
        ]
        if not range_checks:
            continue
        month_col, *segment_cols = mart.grain
        observed = F.coalesce(
            *[
                F.when(F.col("target") == check.target, F.col(check.target))
                for check in range_checks
            ]
        )
        findings.append(
            flag_failing_rows(
                compute_mart(spark, data_dir, name), range_checks, "*"
            ).select(
                F.lit(name).alias("model"),
                F.col("target").alias("column_name"),
                F.col(month_col).alias("month"),
                (F.col(segment_cols[0]) if segment_cols else F.lit("all")).alias(
                    "segment"
                ),
                observed.cast("double").alias("observed"),
            )
        )
    return union_all(findings)


def check_revenue_not_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plans with constant monthly revenue, including those with only one month of data."""
    violations = NotConstant("revenue_usd", per="plan_id").violations(
        compute_mart(spark, data_dir, "revenue_monthly")
    )
    return violations.withColumnRenamed("flat_value", "flat_revenue_usd")


def check_failure_rate_not_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans whose monthly payment failure rate never varies. A plan with a single month is one of them."""
    mart = compute_mart(spark, data_dir, "payment_reliability_by_plan")
    violations = NotConstant("failure_rate_pct", per="plan_id").violations(mart)
    return violations.withColumnRenamed("flat_value", "flat_failure_rate")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer, subscription and user IDs referenced in files or logs but missing from the entity tables."""
    return integrity.orphan_references(
        read_tables(spark, data_dir, "customers", *integrity.FOREIGN_KEYS)
    )


def invoice_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the invoice file and the billing log."""
    billing = StagedLogs(spark, data_dir).billing
    return integrity.invoice_load_reconciliation(
        read_table(spark, data_dir, "invoices"), billing
    )


def billing_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed and collected amounts for every invoice to identify missing, partial and double payments."""
    logs = StagedLogs(spark, data_dir)
    return integrity.billing_payment_reconciliation(logs.billing, logs.payments)


def payment_sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose payment events are incomplete, duplicated or out of order."""
    return integrity.payment_sequence_violations(StagedLogs(spark, data_dir).payments)


def resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events re-ingested under a new ID, with the amounts they double-count."""
    return log_health.resent_events(_read_logs(spark, data_dir))


def ingestion_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ingestion lag metrics for each log."""
    return log_health.ingestion_lag_daily(_read_logs(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types per event type to detect schema drift."""
    return log_health.payload_key_profile(_read_logs(spark, data_dir))
