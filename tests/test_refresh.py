"""Test incremental mart refreshes against full rebuilds."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.marts.warehouse import compute_mart
from tallyhouse.plans.queries import refresh_reliability_by_plan
from tallyhouse.plans.refresh import (
    INCREMENTAL_MARTS,
    IncrementalCustomer360,
    IncrementalPlanReliability,
)
from tallyhouse.schemas import EVENT_LOGS
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.tables import read_table
from tests.builders import append_parquet_file, at, create_data_folder, make_event
from tests.comparison import format_rows, assert_same_rows


@pytest.mark.parametrize("name", INCREMENTAL_MARTS)
def test_repeated_and_interrupted_refreshes_match_full_rebuild(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    def make_mart():
        return INCREMENTAL_MARTS[name](EventStore(spark, awkward_data), str(tmp_path))

    def raise_interrupted(*_):
        raise InterruptedError

    assert make_mart().refresh(at("2024-01-31"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_text", raise_interrupted)
        make_mart().refresh(at("2024-12-01"))
    assert make_mart().refresh(at("2024-10-01"))
    assert not make_mart().refresh(at("2024-10-01"))
    assert not make_mart().refresh(at("2024-02-01"))
    assert make_mart().refresh()
    assert not make_mart().refresh()

    rebuilt = compute_mart(spark, awkward_data, name)
    assert_same_rows(make_mart().read().select(rebuilt.columns), rebuilt)


@pytest.mark.parametrize("name", INCREMENTAL_MARTS)
def test_refresh_merges_late_commits_and_restored_history(
    spark, awkward_data, tmp_path, name
):
    store = EventStore(spark, str(tmp_path / "a store"))
    mart = INCREMENTAL_MARTS[name](store, store.root)

    def read_hash_bucket(log, bucket):
        return read_table(spark, awkward_data, log.name).filter(
            f"pmod(hash(event_id), 3) = {bucket}"
        )

    first_ingested_ts = min(
        store.append(log, read_hash_bucket(log, 0)) for log in EVENT_LOGS
    )
    assert mart.refresh()
    # Add events timestamped before that refresh but committed after it, then history with its original ingested_ts.
    for bucket, ingested_ts in [
        (1, F.lit(first_ingested_ts)),
        (2, F.col("ingested_ts")),
    ]:
        for log in EVENT_LOGS:
            store.restore(
                log,
                read_hash_bucket(log, bucket).withColumn("ingested_ts", ingested_ts),
            )
        assert mart.refresh()
        rebuilt = compute_mart(spark, store.root, name)
        assert_same_rows(mart.read().select(rebuilt.columns), rebuilt)
    assert not mart.refresh()


def test_refresh_raises_instead_of_reprocessing_when_merged_file_is_missing(
    spark, tmp_path
):
    data_dir = create_data_folder(
        tmp_path, product_events=[make_event("session_started", "2024-01-05")]
    )
    mart = IncrementalCustomer360(EventStore(spark, data_dir), data_dir)
    mart.refresh()
    (tmp_path / "product_events.parquet/part-0.parquet").rename(
        tmp_path / "product_events.parquet/compacted.parquet"
    )
    with pytest.raises(FileNotFoundError, match="built anew"):
        mart.refresh()


def test_empty_second_load_leaves_all_rows_unchanged(spark, tmp_path):
    billing = [make_event("invoice_created", "2024-01-05", plan_id="PRO")]
    payments = [make_event("payment_failed", "2024-01-06")]
    data_dir = create_data_folder(
        tmp_path, billing_events=billing, payment_events=payments
    )
    assert format_rows(refresh_reliability_by_plan(spark, data_dir)) == [
        "2024-01-01 PRO 1 0 1 1.0 None unchanged"
    ]


def test_refresh_writes_only_affected_customer_months(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path,
        product_events=[
            make_event("session_started", "2024-01-05", customer_id)
            for customer_id in "AB"
        ],
    )
    mart = IncrementalCustomer360(EventStore(spark, data_dir), data_dir)
    mart.refresh()
    initial_files = set(mart.read().inputFiles())
    append_parquet_file(
        data_dir,
        "product_events",
        [make_event("session_started", "2024-01-06", "B", ingested_ts="2024-07-01")],
    )
    mart.refresh()
    assert sorted(
        format_rows(mart.read().select("customer_id", "sessions", "last_load"))
    ) == ["A 1 0", "B 2 1"]
    assert (
        spark.read.parquet(*set(mart.read().inputFiles()) - initial_files).count() == 1
    )


def test_late_arriving_events_restate_invoice_month(spark, tmp_path):
    def make_invoice_event(plan, **overrides):
        return make_event(
            "invoice_created", "2024-01-05", invoice_id=plan, plan_id=plan, **overrides
        )

    late_arrival = {"ingested_ts": "2024-09-09"}
    data_dir = create_data_folder(
        tmp_path,
        billing_events=[
            make_invoice_event("PAID_LATER"),
            make_invoice_event("QUIET"),
            make_invoice_event("RESENT"),
            make_invoice_event("BILLED_LATE", **late_arrival),
        ],
        payment_events=[
            *[
                make_event("payment_failed", "2024-01-06", invoice_id=plan)
                for plan in ("PAID_LATER", "QUIET", "RESENT")
            ],
            make_event("payment_succeeded", "2024-01-06", invoice_id="BILLED_LATE"),
            make_event("payment_succeeded", "2024-09-09", invoice_id="PAID_LATER"),
            make_event(
                "payment_failed", "2024-01-06", invoice_id="RESENT", **late_arrival
            ),
        ],
    )
    mart = IncrementalPlanReliability(EventStore(spark, data_dir), data_dir)
    mart.refresh(at("2024-02-01"))
    mart.refresh()
    assert sorted(format_rows(mart.read())) == [
        "2024-01-01 BILLED_LATE 1 1 0 0.0 None inserted",
        "2024-01-01 PAID_LATER 1 1 1 1.0 None updated",
        "2024-01-01 QUIET 1 0 1 1.0 None unchanged",
        "2024-01-01 RESENT 1 0 1 1.0 None unchanged",
    ]
