"""Referential integrity, reconciliation and payment sequence checks for entity files and event logs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.events import (
    EVENT_ORDER_COLUMNS,
    count_events,
    has_event_name,
)
from tallyhouse.marts.invoices import (
    first_event_ts,
    max_attempt_number,
    issued_invoices,
)
from tallyhouse.operators.grouping import first_per_key, union_all
from tallyhouse.schemas import AMOUNT_TOTAL, ENTITY_ID_COLUMNS
from tallyhouse.vocabulary import (
    CHARGE_EVENTS,
    INVOICE_CREATED,
    PAYMENT_ATTEMPTED,
    PAYMENT_SUCCEEDED,
    TERMINAL_EVENTS,
)

# Foreign key columns by table. Each references the entity table whose primary key has the same name.
FOREIGN_KEYS = {
    "app_users": ("customer_id",),
    "subscriptions": ("customer_id",),
    "invoices": ("customer_id", "subscription_id"),
    "billing_events": ("customer_id", "subscription_id"),
    "payment_events": ("customer_id",),
    "product_events": ("customer_id", "user_id"),
}


def _ids(
    tables: Mapping[str, DataFrame], columns_by_table: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    return union_all(
        tables[table].unpivot(
            F.lit(table).alias("table_name"), list(columns), "column_name", "missing_id"
        )
        for table, columns in columns_by_table.items()
    ).filter(F.isnotnull("missing_id"))


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values missing from the entity tables, with the number of rows referencing each.

    References are aggregated per ID before the join, so each table is scanned once and a hot key becomes one row.
    """
    fk_columns = {column for columns in FOREIGN_KEYS.values() for column in columns}
    entity_ids = _ids(
        tables,
        {
            table: (column,)
            for table, column in ENTITY_ID_COLUMNS.items()
            if column in fk_columns
        },
    )
    join_keys = ["column_name", "missing_id"]
    references = (
        _ids(tables, FOREIGN_KEYS)
        .groupBy("table_name", *join_keys)
        .agg(F.count("*").alias("referring_rows"))
    )
    return references.join(
        entity_ids.select(*join_keys).distinct(), join_keys, "left_anti"
    ).select(*references.columns)


def _first_matching_finding(conditions: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(condition, finding) for finding, condition in conditions.items()]
    ).alias("finding")


def invoice_load_reconciliation(invoices: DataFrame, billing: DataFrame) -> DataFrame:
    """Return invoices that are missing from the file or billing log, duplicated in the log, or differ in amount."""
    file_df = invoices.select(
        "invoice_id",
        F.lit(False).alias("in_log"),
        F.col("amount_usd").alias("file_amount"),
    )
    log_df = billing.filter(has_event_name(INVOICE_CREATED)).select(
        "invoice_id", F.lit(True).alias("in_log"), "amount_usd"
    )
    comparison = (
        union_all([file_df, log_df])
        .filter(F.isnotnull("invoice_id"))
        .groupBy("invoice_id")
        .agg(
            F.count_if("in_log").alias("log_rows"),
            F.count_if(~F.col("in_log")).alias("file_rows"),
            F.max("file_amount").alias("file_amount_usd"),
            F.sum("amount_usd").alias("log_amount_usd"),
        )
    )
    finding = _first_matching_finding(
        {
            "not_in_log": F.col("log_rows") == 0,
            "not_in_file": F.col("file_rows") == 0,
            "logged_repeatedly": F.col("log_rows") > 1,
            "amount_differs": ~F.col("file_amount_usd").eqNullSafe(
                F.col("log_amount_usd")
            ),
        }
    )
    findings = comparison.select(
        "invoice_id", finding, "log_rows", "file_amount_usd", "log_amount_usd"
    )
    return findings.filter(F.isnotnull("finding"))


def billing_payment_reconciliation(
    billing: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile billed and collected amounts per invoice, deduplicating its successful payments by payment ID."""
    successes = payments.filter(has_event_name(PAYMENT_SUCCEEDED)).select(
        "invoice_id", "payment_id", *EVENT_ORDER_COLUMNS, "amount_usd"
    )
    deduplicated = first_per_key(
        successes, ["invoice_id", "payment_id"], EVENT_ORDER_COLUMNS
    )
    collected = deduplicated.groupBy("invoice_id").agg(
        F.count("*").alias("payments"), F.sum("amount_usd").alias("usd")
    )
    billed = issued_invoices(billing, "amount_usd").withColumnRenamed(
        "amount_usd", "billed_usd"
    )

    collected_usd = F.zeroifnull("usd").cast(AMOUNT_TOTAL)
    balance = (F.col("billed_usd") - collected_usd).cast(AMOUNT_TOTAL)
    return billed.join(collected, "invoice_id", "full").select(
        "invoice_id",
        "billed_usd",
        F.zeroifnull("payments").alias("payments"),
        collected_usd.alias("collected_usd"),
        balance.alias("balance_usd"),
        _first_matching_finding(
            {
                "unbilled": F.isnull("event_ts"),
                "unpriced": F.isnull("billed_usd"),
                "matched": balance == 0,
                "unpaid": F.isnull("usd"),
                "underpaid": balance > 0,
                "overpaid": balance < 0,
            }
        ),
    )


def payment_sequence_violations(payments: DataFrame) -> DataFrame:
    """List each invoice's violations of the expected sequence: attempts 1 to n, one terminal event, one payment ID."""
    attempt_number = F.when(has_event_name(PAYMENT_ATTEMPTED), F.col("attempt_number"))
    attempt_count = count_events(PAYMENT_ATTEMPTED)
    terminal_count = count_events(*TERMINAL_EVENTS)
    last_attempt_ts = F.max(
        F.when(has_event_name(PAYMENT_ATTEMPTED), F.col("event_ts"))
    )
    rules = {
        "no_terminal": terminal_count == 0,
        "no_attempt": attempt_count == 0,
        "several_terminals": terminal_count > 1,
        "attempt_gap": (F.min(attempt_number) != 1)
        | (max_attempt_number() != F.count_distinct(attempt_number)),
        "attempt_after_terminal": last_attempt_ts > first_event_ts(*TERMINAL_EVENTS),
        "several_payment_ids": F.min("payment_id") != F.max("payment_id"),
    }
    flags = (
        payments.filter(has_event_name(*CHARGE_EVENTS))
        .groupBy("invoice_id")
        .agg(
            attempt_count.alias("attempt_events"),
            terminal_count.alias("terminal_events"),
            *[is_violated.alias(name) for name, is_violated in rules.items()],
        )
    )
    unpivoted = flags.unpivot(
        ["invoice_id", "attempt_events", "terminal_events"],
        list(rules),
        "violation",
        "applies",
    )
    return unpivoted.filter("applies").select(
        "invoice_id", "violation", "attempt_events", "terminal_events"
    )
