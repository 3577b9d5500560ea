"""Tests for the pipeline cycle and dashboard against a live event store."""

import pytest

from tallyhouse.cli import EXIT_DATA_QUALITY_FAILURE, main
from tallyhouse.ingest.history import bootstrap
from tallyhouse.marts.warehouse import MARTS, Warehouse
from tallyhouse.plans import cycle
from tallyhouse.plans.dashboard import get_dashboard_table, publish_dashboard
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.locks import TableLockedError
from tests.comparison import assert_same_rows, run_sql


def test_interrupted_cycle_recovers_and_dashboard_reads_only_marts(
    spark, awkward_data, tmp_path, monkeypatch
):
    store = bootstrap(EventStore(spark, str(tmp_path / "store")), awkward_data)
    warehouse = Warehouse(store, store.root).build()
    report_path = str(tmp_path / "restatements")

    # Interrupt the first cycle at its quality checks by starting a second one, which fails to acquire the lock.
    with monkeypatch.context() as patch, pytest.raises(TableLockedError):
        patch.setattr(
            cycle, "check_warehouse", lambda _: cycle.run_cycle(warehouse, awkward_data)
        )
        cycle.run_cycle(warehouse, awkward_data)
    assert (
        main(["cycle", store.root, awkward_data, "--output", report_path])
        == EXIT_DATA_QUALITY_FAILURE
    )
    assert (
        spark.read.parquet(report_path)
        .filter("inserted_rows + updated_rows > 0")
        .isEmpty()
    )
    assert all(
        len(warehouse.table(name).versions.folder.names()) == 1 for name in MARTS
    )
    billing_df = store.read("billing_events").drop("ingested_ts")
    assert_same_rows(billing_df, run_sql("{{ingest_billing_batch}}", awkward_data))
    expected = run_sql("{{dashboard_from_marts}}", store.root)

    for file in tmp_path.glob("store/*_events.parquet/*/*.parquet"):
        file.write_text("made unreadable for the test")
    assert main(["dashboard", store.root]) == 0
    assert_same_rows(get_dashboard_table(warehouse).read(), expected)

    warehouse.table("engagement").replace(
        warehouse.table("engagement").read(), {"build": "another"}
    )
    with pytest.raises(ValueError, match="different builds"):
        publish_dashboard(warehouse)
