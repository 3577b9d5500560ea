"""Tests for jobs that read entity CSV files."""

import csv
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.entities import queries as previews
from tallyhouse.marts.warehouse import Warehouse
from tallyhouse.plans import loading
from tallyhouse.plans.entity_files import prepare_entity_files, profile_entity_files
from tallyhouse.schemas import BILLING_LOG, ENTITY_SCHEMAS, PAYMENT_LOG, PRODUCT_LOG
from tallyhouse.sources.entity_files import (
    get_entity_path,
    read_entity_file,
    write_entity_file,
)
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.tables import read_table
from tests.awkward_data import generate_edge_case_tables
from tests.builders import create_data_folder
from tests.comparison import (
    format_rows,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    scans_in_writes,
)

AS_OF = date(2024, 12, 31)
TABLES = {
    name: rows
    for name, rows in generate_edge_case_tables().items()
    if name in ENTITY_SCHEMAS
}


@pytest.fixture(scope="module")
def entity_dir(tmp_path_factory):
    """Write each edge-case entity table to a single CSV file with non-Spark line endings and quoting."""
    csv_dir = tmp_path_factory.mktemp("entities")
    for name, rows in TABLES.items():
        with open(
            get_entity_path(csv_dir, name), "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file, ENTITY_SCHEMAS[name].names, extrasaction="ignore"
            )
            writer.writeheader()
            writer.writerows(
                {key: "NaN" if value != value else value for key, value in row.items()}
                for row in rows
            )
    return str(csv_dir)


@pytest.fixture(scope="module")
def as_read(spark, entity_dir, tmp_path_factory):
    """Load the entity CSV files into a data folder for the reference SQL queries."""
    tables = {
        name: read_entity_file(spark, entity_dir, name).toArrow().to_pylist()
        for name in TABLES
    }
    assert {name: len(rows) for name, rows in tables.items()} == {
        name: len(rows) for name, rows in TABLES.items()
    }
    return create_data_folder(tmp_path_factory.mktemp("as_read"), **tables)


@pytest.fixture
def store(spark, tmp_path):
    return EventStore(spark, str(tmp_path / "store"))


def assert_log_equals(store, log, reference_sql, data_dir):
    expected = run_sql(reference_sql, data_dir)
    assert_same_rows(store.read(log.name).select(expected.column_names), expected)


def test_prepare_reports_null_and_changed_value_counts(spark, tmp_path):
    for name, schema in ENTITY_SCHEMAS.items():
        (tmp_path / f"{name}.csv").write_text(",".join(schema.names) + "\n")
    with open(tmp_path / "customers.csv", "a") as file:
        file.write(
            "C1,US,,2024-03-01,PRO,3.0,,web,NaN,0.5\nC2,,,2024-03-01 10:00:00,pro,2.5,,web,50,0.5\n"
        )
    report_df = prepare_entity_files(
        spark, str(tmp_path), str(tmp_path / "base"), AS_OF
    )
    assert report_df.count() == 32
    assert sorted(
        format_rows(report_df.filter("null_values + changed_values > 0"))
    ) == [
        "customers channel 2 2 0",
        "customers country 2 1 0",
        "customers engagement_score 2 0 1",
        "customers industry 2 2 0",
        "customers plan_id 2 0 1",
        "customers signup_date 2 0 1",
        "customers team_size 2 0 1",
    ]


def test_prepare_overwrites_previous_output_and_is_idempotent(
    spark, entity_dir, tmp_path
):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    for _ in range(2):
        prepare_entity_files(spark, entity_dir, first_dir, AS_OF)
    report_df = prepare_entity_files(spark, first_dir, second_dir, AS_OF).select(
        "table_name", "row_count", "changed_values"
    )
    assert set(to_sorted_rows(report_df)) == {
        (name, len(rows), 0) for name, rows in TABLES.items()
    }


def test_prepare_does_not_overwrite_external_files(spark, entity_dir):
    with pytest.raises(FileExistsError):
        prepare_entity_files(spark, entity_dir, entity_dir, AS_OF)


def test_profile_matches_reference_sql(spark, entity_dir, as_read):
    assert_same_rows(
        profile_entity_files(spark, entity_dir), run_sql("{{entity_profile}}", as_read)
    )


def test_billing_load_completes_partial_load_and_is_idempotent(
    store, entity_dir, as_read
):
    loading.load_billing_events(store, entity_dir, ["subscriptions"])
    assert to_sorted_rows(
        store.read(BILLING_LOG.name).select("event_name").distinct()
    ) == [("subscription_created",)]
    for _ in range(2):
        loading.load_billing_events(store, entity_dir)
        assert_log_equals(store, BILLING_LOG, "{{derived_billing_events}}", as_read)
    assert (
        store.read(BILLING_LOG.name)
        .filter("coalesce(user_id, old_plan_id, new_plan_id) IS NOT NULL")
        .isEmpty()
    )


def test_payment_load_quarantines_incomplete_invoices(store, entity_dir, as_read):
    for _ in range(2):
        loading.load_payment_events(store, get_entity_path(entity_dir, "invoices"))
    assert_log_equals(store, PAYMENT_LOG, "{{derived_payment_events}}", as_read)
    envelopes_df = store.read(PAYMENT_LOG.name).select(
        "event_version", "source_system", "environment", "user_id"
    )
    assert set(to_sorted_rows(envelopes_df)) == {(1, "payment_gateway", "prod", None)}

    required_columns = ("invoice_date", "amount_usd")
    missing_by_invoice = [
        (row["invoice_id"], [key for key in required_columns if not row[key]])
        for row in TABLES["invoices"]
    ]
    quarantined_df = (
        loading.set_aside(store, PAYMENT_LOG, "invoices")
        .read()
        .select("invoice_id", "missing")
    )
    assert to_sorted_rows(quarantined_df) == sorted(
        entry for entry in missing_by_invoice if entry[1]
    )


def test_previews_match_loaded_events(spark, store, awkward_data, tmp_path):
    csv_dir = str(tmp_path / "files")
    for name in ("customers", "subscriptions", "invoices"):
        write_entity_file(read_table(spark, awkward_data, name), csv_dir, name)
    loading.load_billing_events(store, csv_dir)
    loading.load_payment_events(store, get_entity_path(csv_dir, "invoices"))
    assert (
        not read_table(spark, awkward_data, "invoices")
        .filter("failure_reason = ''")
        .isEmpty()
    )
    for log, first_query, second_query in [
        (BILLING_LOG, previews.subscription_events, previews.invoice_events),
        (
            PAYMENT_LOG,
            previews.payment_attempt_events,
            previews.payment_terminal_events,
        ),
    ]:
        preview_df = first_query(spark, awkward_data).union(
            second_query(spark, awkward_data)
        )
        assert_same_rows(preview_df, store.read(log.name).drop("ingested_ts"))


def test_pipeline_builds_same_marts_after_interruption(
    spark, store, entity_dir, awkward_data, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    warehouse = Warehouse(store, store.root)
    product_df = read_table(spark, awkward_data, PRODUCT_LOG.name)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loading, "append_payment_events", interrupt)
        loading.build_marts_from_entity_files(warehouse, entity_dir, product_df)
    with scans_in_writes() as count_scans:
        result = loading.build_marts_from_entity_files(
            warehouse, entity_dir, product_df
        )

    assert [
        count_scans(f"{name}.csv")
        for name in ("customers", "subscriptions", "invoices")
    ] == [1, 1, 1]
    assert result.report.count() == 41 and not result.passed
    assert_same_rows(store.read(PRODUCT_LOG.name), product_df)
    assert_same_rows(
        warehouse.control_totals(), run_sql("{{warehouse_control_totals}}", store.root)
    )
    amounts = {
        row["invoice_id"]: Decimal(row["amount_usd"] or 0)
        for row in TABLES["invoices"]
        if row["invoice_date"]
    }
    assert sum(
        row.revenue_usd or 0 for row in loading.get_plan_overview(warehouse).collect()
    ) == sum(amounts.values())
