"""Tests for streaming micro-batches, crash recovery and replay. The malformed deliveries are synthetic test data."""

from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.ingest.history import bootstrap
from tallyhouse.ingest.intake import get_quarantine_table
from tallyhouse.schemas import BILLING_LOG, EVENT_LOGS
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.insert_only import InsertOnlyTable
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.sql_definitions import load_sql_definition
from tallyhouse.streaming.alerts import (
    get_alert_table,
    get_correction_table,
    read_alerts,
    start_churn_alerts,
)
from tallyhouse.streaming.ingest import out_of_order, start_ingest
from tallyhouse.streaming.live_tables import LIVE_ENGAGEMENT, LIVE_TABLES
from tallyhouse.streaming.runner import STATE_STORE_SETTINGS, TriggerConfig
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    append_parquet_file,
    create_data_folder,
    make_delivery,
    make_event,
)
from tests.comparison import format_rows, assert_same_rows, to_sorted_rows, run_sql

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
SQL_DEFINITION_NAMES = {
    "revenue_monthly": "revenue_monthly",
    "engagement": "engagement",
    "invoice_status": "stream_invoice_status",
    "failure_rate_windows": "stream_failure_rate_windows",
}


def append_log_part(data_dir, part_index):
    """Append one of three parts of each edge-case log, in ingestion order. The logs advance at different rates."""
    part_boundaries = {
        "billing_events": [0, 100, 200, None],
        "payment_events": [0, 400, 440, None],
        "product_events": [0, 40, 300, None],
    }
    for log in EVENT_LOGS:
        rows = sorted(
            generate_edge_case_tables()[log.name], key=itemgetter("ingested_ts")
        )
        append_parquet_file(
            data_dir,
            log.name,
            rows[
                part_boundaries[log.name][part_index] : part_boundaries[log.name][
                    part_index + 1
                ]
            ],
        )


def crash_after_writing(start_query, monkeypatch, target_class, method_name):
    """Run a streaming query that fails after writing a micro-batch but before committing it to the checkpoint."""
    original_write = getattr(target_class, method_name)

    def write_then_raise(*args):
        original_write(*args)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(target_class, method_name, write_then_raise)
        start_query().awaitTermination()


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_table_matches_batch_result_after_crash_recovery(
    spark, tmp_path, monkeypatch, name
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")

    def start_query():
        return LIVE_TABLES[name].start(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)

    append_log_part(data_dir, 0)
    start_query().awaitTermination()
    append_log_part(data_dir, 1)
    append_log_part(data_dir, 2)
    crash_after_writing(start_query, monkeypatch, VersionedTable, "upsert")
    start_query().awaitTermination()
    assert_same_rows(
        LIVE_TABLES[name].table(spark, output_dir).read(),
        run_sql(load_sql_definition(SQL_DEFINITION_NAMES[name]), data_dir),
    )


def test_alerts_are_emitted_exactly_once_without_delay(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")

    def start_query():
        return start_churn_alerts(spark, data_dir, output_dir)

    for part_index in range(3):
        append_log_part(data_dir, part_index)
        if part_index == 1:
            crash_after_writing(start_query, monkeypatch, InsertOnlyTable, "insert_new")
        start_query().awaitTermination()
        assert_same_rows(
            get_alert_table(spark, output_dir).read(),
            run_sql("{{stream_churn_alerts}}", data_dir),
        )


def test_late_data_corrects_alert_without_duplicating_it(spark, tmp_path):
    payment_failures = [
        make_event("payment_failed", "2024-03-20", customer_id)
        for customer_id in ("C1", "C2")
    ]
    cancel_intents = [
        make_event("cancel_intent", "2024-03-10", customer_id)
        for customer_id in ("C1", "C2")
    ]
    data_dir = create_data_folder(
        tmp_path / "data",
        payment_events=payment_failures,
        product_events=cancel_intents,
    )
    output_dir = str(tmp_path / "out")
    additional_failures = [
        make_event("payment_failed", "2024-03-05", "C1"),
        make_event("payment_failed", "2024-03-25", "C2"),
    ]
    append_parquet_file(data_dir, "payment_events", additional_failures)
    start_churn_alerts(
        spark, data_dir, output_dir, ONE_FILE_PER_BATCH
    ).awaitTermination()

    assert_same_rows(
        read_alerts(spark, output_dir), run_sql("{{stream_churn_alerts}}", data_dir)
    )
    assert get_alert_table(spark, output_dir).read().count() == 2
    assert to_sorted_rows(
        get_correction_table(spark, output_dir).read().select("customer_id")
    ) == [("C1",)]


def test_ingest_quarantines_only_invalid_deliveries_and_is_idempotent_after_crash_and_replay(
    spark, tmp_path, monkeypatch
):
    first_batch = [
        make_delivery(1, 1, "mended", event_ts="soon"),
        make_delivery(2, 1, "new", amount_usd="2"),
        make_delivery(3, 1, "old"),
    ]
    historical_events = [
        make_event("invoice_created", "2023-01-01", event_id="old", amount_usd="0")
    ]
    data_dir = create_data_folder(
        tmp_path / "data", billing_events=historical_events, billing_inbox=first_batch
    )
    second_batch = [
        make_delivery(4, 1, "new", amount_usd="4"),
        make_delivery(5, 1, "mended", amount_usd="5", event_ts="2001-01-01T00:00:00"),
        make_delivery(6, 1, "not json", raw_payload='{"risk": NaN}'),
    ]
    append_parquet_file(data_dir, BILLING_LOG.inbox_name, second_batch)
    store = bootstrap(
        EventStore(spark, str(tmp_path / "store")), data_dir, [BILLING_LOG]
    )

    crash_after_writing(
        lambda: start_ingest(store, BILLING_LOG, data_dir, ONE_FILE_PER_BATCH),
        monkeypatch,
        EventStore,
        "append",
    )
    for checkpoint in (None, str(tmp_path / "from the start")):
        start_ingest(
            store, BILLING_LOG, data_dir, checkpoint=checkpoint
        ).awaitTermination()
        events_df = store.read(BILLING_LOG.name).select("event_id", "amount_usd")
        assert sorted(format_rows(events_df)) == ["mended 5.00", "new 2.00", "old 0.00"]
        assert to_sorted_rows(
            get_quarantine_table(store, BILLING_LOG).read().select("delivery_id")
        ) == [(1,), (6,)]
    assert out_of_order(store, BILLING_LOG).create().read().isEmpty()


def test_out_of_order_delivery_is_ingested_and_reported(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path / "data", billing_inbox=[make_delivery(3, 1, "twice", amount_usd="3")]
    )
    append_parquet_file(
        data_dir,
        BILLING_LOG.inbox_name,
        [
            make_delivery(1, 1, "twice"),
            make_delivery(2, 1, "late"),
            make_delivery(4, 1, "next"),
        ],
    )
    store = EventStore(spark, str(tmp_path / "store"))
    start_ingest(store, BILLING_LOG, data_dir, ONE_FILE_PER_BATCH).awaitTermination()
    events_df = store.read(BILLING_LOG.name).select("event_id", "amount_usd")
    assert sorted(format_rows(events_df)) == ["late 10.00", "next 10.00", "twice 3.00"]
    assert to_sorted_rows(
        out_of_order(store, BILLING_LOG).read().select("delivery_id")
    ) == [(1,), (2,)]


def test_running_stream_processes_events_added_to_initially_empty_store(
    spark, awkward_data, tmp_path
):
    store = EventStore(spark, str(tmp_path)).create_logs()
    query = LIVE_ENGAGEMENT.start(
        spark, store.root, store.root, TriggerConfig(interval="200 milliseconds")
    )
    try:
        bootstrap(store, awkward_data)
        query.processAllAvailable()
        assert (
            "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert_same_rows(
        LIVE_ENGAGEMENT.table(spark, store.root).read(),
        run_sql("{{engagement}}", awkward_data),
    )
    assert [spark.conf.get(key, None) for key in STATE_STORE_SETTINGS] == [None, None]
