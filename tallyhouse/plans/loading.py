"""Jobs that load entity files into the logs, and the end-to-end pipeline from those files to quality-checked marts.

Each job is idempotent: rerunning it appends only the missing events.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import events
from tallyhouse.entities.cleaning import HistoryWindow, clean_customers
from tallyhouse.entities.usage import generate_usage_events
from tallyhouse.marts.warehouse import PLAN_MONTH_KEYS, Warehouse
from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.joins import salted_lookup_join, null_safe_join
from tallyhouse.quality.report import QualityResult, check_warehouse
from tallyhouse.schemas import BILLING_LOG, PAYMENT_LOG, PRODUCT_LOG, EventLog
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.entity_files import CsvLayout, read_entity_csv, read_entity_file
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

BILLING_SOURCES = ("subscriptions", "invoices")


def set_aside(store: EventStore, log: EventLog, table: str) -> VersionedTable:
    """Return the quarantine table of entity rows rejected by the last load into ``log``, with their missing fields."""
    return VersionedTable(
        store.spark, f"{store.root}/set_aside/{log.name}/{table}", keys=()
    )


def load_billing_events(
    store: EventStore,
    entity_dir: str,
    sources: Collection[str] = BILLING_SOURCES,
    layout: CsvLayout = CsvLayout(),
) -> None:
    """Load subscriptions, invoices or both from a directory of entity files into the billing log."""
    if not sources or not set(sources) <= set(BILLING_SOURCES):
        raise ValueError(
            f"Billing events come from {' and '.join(BILLING_SOURCES)}, not from {sources}."
        )
    names = {*sources, "customers"} if "subscriptions" in sources else set(sources)
    append_billing_events(
        store, _materialize_entity_files(store.spark, entity_dir, sorted(names), layout)
    )


def load_payment_events(
    store: EventStore, invoice_file: str, layout: CsvLayout = CsvLayout()
) -> None:
    """Load an invoice file into the payment log as payment attempt and terminal events."""
    append_payment_events(
        store,
        materialize(read_entity_csv(store.spark, invoice_file, "invoices", layout)),
    )


def load_product_events(
    store: EventStore,
    customer_file: str,
    user_file: str,
    as_of: date,
    seed: int,
    layout: CsvLayout = CsvLayout(),
) -> None:
    """Load generated usage events for each user into the product log. Users of unknown customers are quarantined."""
    customers_df = events.get_loadable_rows(
        read_entity_csv(store.spark, customer_file, "customers", layout),
        ["customer_id"],
    )
    raw_users_df = materialize(
        read_entity_csv(store.spark, user_file, "app_users", layout)
    )
    clean_customers_df = clean_customers(customers_df, HistoryWindow(as_of))
    users_df = materialize(
        salted_lookup_join(
            raw_users_df,
            clean_customers_df,
            ["customer_id"],
            "left",
            spread_by="user_id",
        )
    )
    # Every cleaned customer has a signup date, so a null means the user matched no customer.
    valid_users_df = _filter_loadable_rows(
        store, PRODUCT_LOG, "app_users", users_df, ("user_id", "signup_date")
    )
    if quarantined_count := set_aside(store, PRODUCT_LOG, "app_users").read().count():
        logger.warning(
            "%d rows of users without an id or a known customer were set aside",
            quarantined_count,
        )
    store.append(
        PRODUCT_LOG, generate_usage_events(valid_users_df.repartition("user_id"), seed)
    )


def append_billing_events(store: EventStore, tables: Mapping[str, DataFrame]) -> None:
    """Append events for ``subscriptions`` and ``invoices``, if present. Subscriptions also require ``customers``."""

    def build_events(table: str) -> DataFrame:
        if table == "invoices":
            return events.invoice_events(
                _filter_loadable_rows(
                    store,
                    BILLING_LOG,
                    table,
                    tables[table],
                    events.INVOICE_REQUIRED_COLUMNS,
                )
            )
        subscriptions_df = _filter_loadable_rows(
            store,
            BILLING_LOG,
            table,
            tables[table],
            events.SUBSCRIPTION_REQUIRED_COLUMNS,
        )
        return events.subscription_events(subscriptions_df, tables["customers"])

    sources = [table for table in BILLING_SOURCES if table in tables]
    store.append(
        BILLING_LOG, union_all(run_concurrently(store.spark, build_events, sources))
    )


def append_payment_events(store: EventStore, invoices: DataFrame) -> None:
    """Append the payment attempt and terminal events for each invoice."""
    valid_df = _filter_loadable_rows(
        store, PAYMENT_LOG, "invoices", invoices, events.CHARGE_REQUIRED_COLUMNS
    )
    store.append(
        PAYMENT_LOG,
        events.payment_attempt_events(valid_df).union(
            events.payment_terminal_events(valid_df)
        ),
    )


def build_marts_from_entity_files(
    warehouse: Warehouse,
    entity_dir: str,
    product_events: DataFrame | None,
    layout: CsvLayout = CsvLayout(),
) -> QualityResult:
    """Load entity files and any exported product events into the logs, then build and check the warehouse.

    The marts are written even if their quality checks fail.
    """
    store = warehouse.store
    tables = _materialize_entity_files(
        store.spark, entity_dir, ["customers", *BILLING_SOURCES], layout
    )
    load_jobs = [
        lambda: append_billing_events(store, tables),
        lambda: append_payment_events(store, tables["invoices"]),
    ]
    if product_events is not None:
        load_jobs.append(lambda: store.restore(PRODUCT_LOG, product_events))
    run_concurrently(store.spark, lambda job: job(), load_jobs)
    store.create_logs(PRODUCT_LOG)
    return check_warehouse(warehouse.build())


def get_plan_overview(warehouse: Warehouse) -> DataFrame:
    """Left join the stored revenue mart to the payment reliability mart on month and plan."""
    revenue = warehouse.table("revenue_monthly")
    reliability = warehouse.table("payment_reliability_by_plan")
    return null_safe_join(revenue.read(), reliability.read(), PLAN_MONTH_KEYS, "left")


def _materialize_entity_files(
    spark: SparkSession, entity_dir: str, names: Sequence[str], layout: CsvLayout
) -> dict[str, DataFrame]:
    """Parse each file once and materialize it as Parquet, enabling column pruning and parallel reads downstream."""
    tables = run_concurrently(
        spark,
        lambda name: materialize(read_entity_file(spark, entity_dir, name, layout)),
        names,
    )
    return dict(zip(names, tables))


def _filter_loadable_rows(
    store: EventStore,
    log: EventLog,
    table: str,
    df: DataFrame,
    required_columns: Sequence[str],
) -> DataFrame:
    set_aside(store, log, table).replace(
        events.get_incomplete_rows(df, required_columns)
    )
    # Materialize because appending to a log scans the events several times.
    return materialize(events.get_loadable_rows(df, required_columns))
