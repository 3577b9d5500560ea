"""Queries that clean, profile and derive records from the entity tables in a data directory."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import cleaning, events, population, profile, schedule
from tallyhouse.entities.cleaning import HistoryWindow
from tallyhouse.operators.grouping import union_all
from tallyhouse.schemas import ENTITY_SCHEMAS
from tallyhouse.session import create_work_folder
from tallyhouse.sources.entity_files import (
    replace_blanks_with_null,
    read_entity_file,
    write_entity_file,
)
from tallyhouse.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)

# Last day of the reporting year, fixed so that results never depend on the current date.
AS_OF = date(2024, 12, 31)


def entity_csv_round_trip(
    spark: SparkSession, data_dir: str, table: str = "customers"
) -> DataFrame:
    """Export a table to CSV twice and read it back. Re-exporting should not duplicate or alter any values."""
    work_dir = create_work_folder(spark)
    df = read_table(spark, data_dir, table)
    write_entity_file(df, work_dir, table)
    write_entity_file(df, work_dir, table)
    return read_entity_file(spark, work_dir, table)


def clean_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return customers with filled and clamped attributes, a valid plan and a signup date in the history window."""
    return cleaning.clean_customers(
        read_table(spark, data_dir, "customers"), HistoryWindow(as_of)
    )


def clamp_signup_dates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's raw signup date alongside the date clamped to the history window."""
    customers = read_table(spark, data_dir, "customers")
    signups = customers.select(
        "customer_id", F.col("signup_date").alias("exported_signup_date"), "signup_date"
    )
    return cleaning.clamp_signup_dates(signups, HistoryWindow(as_of))


def repair_invoice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with valid, mutually consistent attempts, status, failure reason and refund flags."""
    return cleaning.repair_invoice_outcomes(read_table(spark, data_dir, "invoices"))


def invoice_schedule(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Generate up to twelve priced invoices per subscription, and warn about subscriptions that cannot be billed."""
    skipped = unschedulable_subscriptions(spark, data_dir)
    missing_date_count, missing_customer_count = skipped.agg(
        F.count_if("lacks_start_date"), F.count_if("lacks_customer")
    ).first()
    if missing_date_count or missing_customer_count:
        logger.warning(
            "Not scheduled: %d subscriptions without a start date, %d without a customer",
            missing_date_count,
            missing_customer_count,
        )
    tables = read_tables(spark, data_dir, "subscriptions", "customers", "plan_prices")
    return schedule.build_invoice_schedule(*tables.values(), HistoryWindow(as_of))


def unschedulable_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriptions that cannot be invoiced because they have no start date or no matching customer."""
    return schedule.find_unschedulable_subscriptions(
        *read_tables(spark, data_dir, "subscriptions", "customers").values()
    )


def assign_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map existing customer and user IDs to consecutive, zero-padded IDs."""
    return population.assign_entity_ids(
        *read_tables(spark, data_dir, "customers", "app_users").values()
    )


def cap_users(
    spark: SparkSession,
    data_dir: str,
    caps: Sequence[int] = (130_000, 100),
    seed: int = 42,
) -> DataFrame:
    """Return reproducible random samples of users: by default one of the target size and one for spot checks."""
    return population.cap_users(read_table(spark, data_dir, "app_users"), caps, seed)


def _read_entity_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replace_blanks_with_null(read_table(spark, data_dir, table))


def subscription_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the events that a subscription load would submit to the billing log."""
    subscriptions = events.get_loadable_rows(
        _read_entity_table(spark, data_dir, "subscriptions"),
        events.SUBSCRIPTION_REQUIRED_COLUMNS,
    )
    return events.subscription_events(
        subscriptions, _read_entity_table(spark, data_dir, "customers")
    )


def invoice_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the events that an invoice load would submit to the billing log."""
    return events.invoice_events(
        events.get_loadable_rows(
            _read_entity_table(spark, data_dir, "invoices"),
            events.INVOICE_REQUIRED_COLUMNS,
        )
    )


def payment_attempt_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the attempt events that an invoice load would submit to the payment log."""
    return events.payment_attempt_events(
        events.get_loadable_rows(
            _read_entity_table(spark, data_dir, "invoices"),
            events.CHARGE_REQUIRED_COLUMNS,
        )
    )


def payment_terminal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the terminal events that an invoice load would submit to the payment log."""
    return events.payment_terminal_events(
        events.get_loadable_rows(
            _read_entity_table(spark, data_dir, "invoices"),
            events.CHARGE_REQUIRED_COLUMNS,
        )
    )


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each entity table."""
    return profile.count_rows(read_tables(spark, data_dir, *ENTITY_SCHEMAS))


def profile_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded share of each customer plan, customer channel and user role."""
    categorical_columns = [
        ("customers", "plan_id"),
        ("customers", "channel"),
        ("app_users", "user_role"),
    ]
    return union_all(
        profile.compute_category_shares(
            read_table(spark, data_dir, table), column
        ).select(F.lit(column).alias("column_name"), "*")
        for table, column in categorical_columns
    )


def profile_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of raw invoice rows marked as failed."""
    return profile.failure_rate(read_table(spark, data_dir, "invoices"))


def profile_amount_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean invoice amount per plan, using raw amounts and plan IDs."""
    return profile.amount_by_plan(read_table(spark, data_dir, "invoices"))


def top_failure_reasons(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the most frequent reasons for failed invoices in the raw export."""
    return profile.top_failure_reasons(read_table(spark, data_dir, "invoices"), top)
