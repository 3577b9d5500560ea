"""Tests for batch ingestion. All invalid deliveries are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from tallyhouse.cli import main
from tallyhouse.ingest.history import bootstrap
from tallyhouse.ingest.intake import (
    ingest_batches,
    get_quarantine_table,
    summarise_receipts,
)
from tallyhouse.ingest.manual import submit_events
from tallyhouse.ingest.queries import ingest_payment_batch
from tallyhouse.ingest.validation import DeliveryValidator
from tallyhouse.schemas import EVENT_LOGS, PAYMENT_LOG, PRODUCT_LOG
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.tables import read_table
from tests.builders import at, create_data_folder, make_delivery, make_event
from tests.comparison import format_rows, to_sorted_rows

INBOX = [
    make_delivery(1, 10, "refused-first", amount_usd="1"),
    make_delivery(2, 10, "broken", attempt_number="two", customer_id=None),
    make_delivery(3, 20, "stored", amount_usd="3"),
    make_delivery(4, 30, "twice", amount_usd="4.005", raw_payload='{"risk": NaN}'),
    make_delivery(5, 20, "twice", amount_usd="5"),
    make_delivery(6, 20, "refused-first", amount_usd="6"),
]
EXPECTED_LOG = [
    "refused-first 6.00 None",
    "stored 10.00 None",
    'twice 4.01 {"risk": null}',
]


@pytest.fixture
def data(tmp_path):
    history = [make_event("payment_failed", "2023-05-05", event_id="stored")]
    return create_data_folder(
        tmp_path / "data", payment_events=history, payment_inbox=INBOX
    )


@pytest.fixture
def store(spark, data, tmp_path):
    return bootstrap(EventStore(spark, str(tmp_path / "store")), data, [PAYMENT_LOG])


@pytest.fixture
def inbox(spark, data):
    return read_table(spark, data, PAYMENT_LOG.inbox_name)


def stored(store):
    return sorted(
        format_rows(
            store.read(PAYMENT_LOG.name).select("event_id", "amount_usd", "raw_payload")
        )
    )


def test_batches_are_atomic_and_deduplication_keeps_first_delivery(store, inbox):
    start_time = datetime.now(UTC)
    receipts_df = ingest_batches(store, PAYMENT_LOG, inbox)

    assert stored(store) == EXPECTED_LOG
    assert to_sorted_rows(receipts_df) == [
        (10, 2, 1, False, 0, 0),
        (20, 3, 0, True, 1, 2),
        (30, 1, 0, True, 1, 0),
    ]
    ingest_times = dict(
        to_sorted_rows(store.read(PAYMENT_LOG.name).select("event_id", "ingested_ts"))
    )
    assert ingest_times["stored"] == at("2023-05-05") and start_time <= ingest_times[
        "twice"
    ] <= datetime.now(UTC)
    (quarantined_row,) = get_quarantine_table(store, PAYMENT_LOG).read().collect()
    assert (quarantined_row.event_id, quarantined_row.payment_id) == ("broken", "P1")
    assert quarantined_row.problems == [
        ("customer_id", "missing", None),
        ("attempt_number", "malformed", "two"),
    ]


def test_rerun_completes_partial_ingest_and_is_idempotent(store, inbox):
    ingest_batches(store, PAYMENT_LOG, inbox.filter("batch_id != 20"))
    insert_counts = [
        summarise_receipts(ingest_batches(store, PAYMENT_LOG, inbox))["inserted"]
        for _ in range(2)
    ]
    assert insert_counts == [1, 0]
    assert stored(store) == EXPECTED_LOG
    assert get_quarantine_table(store, PAYMENT_LOG).read().count() == 1


def test_dry_run_ingest_does_not_modify_log_or_catalog_entry(spark, store, data):
    assert ingest_payment_batch(spark, data).count() == len(EXPECTED_LOG)
    assert (
        spark.table(PAYMENT_LOG.name).count()
        == read_table(spark, data, PAYMENT_LOG.name).count()
        == 1
    )


@pytest.mark.parametrize("log", EVENT_LOGS, ids=lambda log: log.name)
def test_every_delivery_is_valid_or_rejected_but_never_both(spark, awkward_data, log):
    inbox_df = read_table(spark, awkward_data, log.inbox_name)
    validator = DeliveryValidator(log, repair_nan=True)
    valid, rejected = [
        to_sorted_rows(df.select("delivery_id"))
        for df in (validator.valid(inbox_df), validator.rejected(inbox_df))
    ]
    assert valid and rejected
    assert sorted(valid + rejected) == to_sorted_rows(inbox_df.select("delivery_id"))


def test_submit_events_validates_and_deduplicates(spark, tmp_path):
    store = EventStore(spark, str(tmp_path)).create_logs()
    event = make_event(
        "user_signed_up",
        "2024-03-01",
        event_ts=at("2024-03-01"),
        raw_payload={"seats": 3},
    )
    signup = {
        column: event[column] for column in PRODUCT_LOG.event_columns if column in event
    }

    assert [submit_events(store, PRODUCT_LOG, [signup, signup]) for _ in range(2)] == [
        1,
        0,
    ]
    with pytest.raises(ValueError, match="Event 1: user_id is missing"):
        submit_events(
            store,
            PRODUCT_LOG,
            [signup | {"event_id": "valid"}, signup | {"user_id": None}],
        )
    with pytest.raises(ValueError, match="takes no colour"):
        submit_events(store, PRODUCT_LOG, [signup | {"colour": "red"}])
    stored_df = store.read(PRODUCT_LOG.name).select("event_ts", "raw_payload")
    assert to_sorted_rows(stored_df) == [(at("2024-03-01"), '{"seats": 3}')]


@pytest.mark.parametrize("command", ["ingest", "stream-ingest"])
def test_json_lines_inbox_accepts_native_numbers_and_objects(store, tmp_path, command):
    delivery = make_delivery(1, 1, "json") | {
        "amount_usd": 4.005,
        "attempt_number": 2,
        "raw_payload": {"seats": [1, 2]},
    }
    (tmp_path / "payment_inbox.json").write_text(json.dumps(delivery) + "\n")
    assert (
        main([command, store.root, "payment", str(tmp_path), "--format", "json"]) == 0
    )
    (inserted_row,) = store.read(PAYMENT_LOG.name).filter("event_id = 'json'").collect()
    assert (str(inserted_row.amount_usd), inserted_row.attempt_number) == ("4.01", 2)
    assert json.loads(inserted_row.raw_payload) == delivery["raw_payload"]


@pytest.mark.parametrize("absent", ["delivery_id", "batch_id", "received_ts"])
def test_missing_delivery_metadata_fails_ingest_without_writing(
    spark, store, tmp_path, absent
):
    deliveries = [
        make_delivery(1, 1, "fine"),
        make_delivery(2, 2, "broken", amount_usd="abc", raw_payload="{oops")
        | {absent: None},
    ]
    (tmp_path / "payment_inbox.json").write_text("\n".join(map(json.dumps, deliveries)))
    with pytest.raises(ValueError, match=f"has no {absent}"):
        ingest_batches(
            store,
            PAYMENT_LOG,
            read_table(spark, str(tmp_path), PAYMENT_LOG.inbox_name, "json"),
        )
    assert stored(store) == ["stored 10.00 None"]
    assert not (tmp_path / "store/quarantine").exists()
