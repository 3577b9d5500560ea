"""Tests for event logs, versioned tables, CSV files and working directories."""

import os
import shutil
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.schemas import ENTITY_SCHEMAS, EVENT_LOGS, PAYMENT_LOG
from tallyhouse.session import materialize, self_contained_step, shared_folder
from tallyhouse.sources import folders, insert_only, key_index, locks
from tallyhouse.sources.entity_files import (
    CsvLayout,
    read_entity_file,
    write_entity_file,
)
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.key_index import KeyIndex
from tallyhouse.sources.locks import TableLockedError, sole_writer
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versioned import VersionedTable
from tests.builders import at
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    sum_scan_metric,
)


@pytest.fixture
def store(spark, tmp_path):
    return EventStore(spark, str(tmp_path)).create_logs()


@pytest.fixture
def payments(spark, awkward_data):
    return read_table(spark, awkward_data, PAYMENT_LOG.name)


def test_empty_logs_are_readable_by_name_with_expected_schema(spark, store):
    for log in EVENT_LOGS:
        assert store.read(log.name).dtypes == [
            (field.name, field.dataType.simpleString()) for field in log.schema
        ]
        assert store.read(log.name).isEmpty() and spark.table(log.name).isEmpty()


@pytest.mark.parametrize("max_broadcast_keys", [0, 1_000_000])
def test_restore_completes_partial_log_without_duplicates(
    store, payments, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(insert_only, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    for predicate in ("attempt_number = 1", "attempt_number = 2", "true", "true"):
        store.create_logs(PAYMENT_LOG).restore(PAYMENT_LOG, payments.filter(predicate))
    assert_same_rows(store.read(PAYMENT_LOG.name), payments)


def test_restore_ignores_uncommitted_task_output_from_killed_application(
    spark, store, payments, tmp_path
):
    killed_store = EventStore(spark, str(tmp_path / "killed"))
    killed_store.restore(PAYMENT_LOG, payments)
    uncommitted_dir = (
        tmp_path / "payment_events.parquet/_temporary/0/task_20240101_0001_m_000000"
    )
    shutil.copytree(tmp_path / "killed/payment_events.parquet", uncommitted_dir)

    store.restore(PAYMENT_LOG, payments)
    assert store.read(PAYMENT_LOG.name).count() == payments.count()


def test_null_in_required_column_aborts_entire_write(store, payments):
    with pytest.raises(PySparkException, match="lacks its payment_id"):
        store.restore(
            PAYMENT_LOG,
            payments.withColumn("payment_id", F.nullif("payment_id", F.lit("P2"))),
        )
    assert store.read(PAYMENT_LOG.name).isEmpty()


def test_read_ingested_prunes_partitions_outside_time_range(store, payments):
    store.restore(PAYMENT_LOG, payments)
    actual_df = store.read_ingested(
        PAYMENT_LOG, at("2024-01-15 12:00"), at("2024-12-16")
    )
    expected_df = payments.filter(
        "ingested_ts >= '2024-01-15T12:00:00Z' AND ingested_ts < '2024-12-16T00:00:00Z'"
    )
    assert_same_rows(actual_df, expected_df)
    assert "(ingest_month" in next(
        line
        for line in get_physical_plan(actual_df).splitlines()
        if "PartitionFilters" in line
    )


def test_append_rejects_unpartitioned_export_folder(spark, awkward_data, payments):
    with pytest.raises(ValueError, match="not partitioned"):
        EventStore(spark, awkward_data).append(PAYMENT_LOG, payments)


def test_publishing_missing_log_fails_without_creating_files(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        EventStore(spark, str(tmp_path)).publish(PAYMENT_LOG)
    assert list(tmp_path.iterdir()) == []


def test_upsert_handles_null_keys_and_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], max_changes=3)
    expected = {}
    for step, keys in enumerate(
        [["a", None], [None, "b"], ["b"], [], ["a", "c"], [None, "a"]]
    ):
        table.upsert(
            spark.createDataFrame(
                [(key, step) for key in keys], "key string, step int"
            ),
            {"step": step},
        )
        expected |= dict.fromkeys(keys, step)
        assert sorted(to_sorted_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert table.progress() == {"step": step}
    assert (
        len(table.versions.current().versions) <= 4
        and table.versions.superseded() == []
    )


def test_small_upserts_have_bounded_write_amplification_and_disk_usage(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(200_000).withColumn("value", F.xxhash64("id")))
    initial_size = table.versions.folder.size()
    written_file_sizes = {}
    for step in range(100):
        table.upsert(
            spark.range(step, step + 1, numPartitions=1).withColumn(
                "value", F.lit(0).cast("long")
            )
        )
        written_file_sizes |= {
            path: path.stat().st_size for path in tmp_path.glob("*/*")
        }
        assert len(table.versions.folder.names()) <= 13
        assert table.versions.folder.size() < 1.02 * initial_size
    assert sum(written_file_sizes.values()) < 1.15 * initial_size
    assert table.read().agg(F.count("*"), F.count_if(F.col("value") == 0)).first() == (
        200_000,
        100,
    )


def test_versions_from_previous_run_are_listed_as_superseded_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    with monkeypatch.context() as previous_run:
        previous_run.setattr(folders, "_made_in_this_run", set())
        first_version_path = table.replace(spark.range(1))
    for _ in range(5):
        table.replace(spark.range(2))
    assert [folder.path for folder in table.versions.superseded()] == [
        first_version_path
    ]
    assert len(table.versions.folder.names()) == 4


def test_partition_filter_prunes_partitions_in_every_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=(), partition_by=["month"])
    for _ in range(2):
        table.upsert(
            spark.range(12).selectExpr("make_date(2024, id + 1, 1) AS month", "id")
        )
    assert sum_scan_metric(table.read(F.month("month") == 3), "numFiles") == 2


def test_key_index_limits_rows_scanned_for_small_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_index, "MAX_UNINDEXED_ROWS", 1_000)

    def make_batch(start, end):
        return spark.range(start, end).selectExpr(
            "md5(string(id)) AS key", "DATE '2024-01-01' AS month"
        )

    table = insert_only.InsertOnlyTable(
        spark, f"{tmp_path}/table", make_batch(0, 0).schema, ["key"], "month"
    )
    for start, end in [
        (0, 1_000_000),
        (999_998, 1_000_002),
        (999_000, 1_003_000),
        (1_002_999, 1_003_001),
    ]:
        table.insert_new(make_batch(start, end))
        assert table.read().count() == end
    candidates_df = KeyIndex(spark, f"{tmp_path}/table.keys", ["key"]).candidates(
        table.snapshot(), make_batch(7, 10)
    )
    assert sum_scan_metric(candidates_df, "numOutputRows") < 80_000
    assert candidates_df.join(make_batch(7, 10), "key").count() == 3


def test_held_lock_rejects_second_writer_beyond_lease_duration(
    spark, store, payments, monkeypatch
):
    monkeypatch.setattr(locks, "LEASE_SECONDS", 3)
    with sole_writer(Folder(spark, f"{store.root}/payment_events.parquet")):
        time.sleep(3)
        with pytest.raises(TableLockedError):
            store.restore(PAYMENT_LOG, payments)
        assert store.read(PAYMENT_LOG.name).isEmpty()
    store.restore(PAYMENT_LOG, payments)


def test_lease_of_killed_writer_expires(store, payments, tmp_path):
    heartbeat_file = tmp_path / "payment_events.parquet/_writers/killed/heartbeat"
    heartbeat_file.parent.mkdir(parents=True)
    heartbeat_file.touch()
    os.utime(heartbeat_file, (time.time() - locks.LEASE_SECONDS - 1,) * 2)
    store.restore(PAYMENT_LOG, payments)
    assert (
        heartbeat_file.exists()
        and store.read(PAYMENT_LOG.name).count() == payments.count()
    )


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2), {"load": 0})
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "write_text", lambda *_: None)
        table.upsert(spark.range(100), {"load": 1})
    assert (table.read().count(), table.progress()) == (2, {"load": 0})
    table.upsert(spark.range(3), {"load": 1})
    assert (table.read().count(), table.progress()) == (3, {"load": 1})


_TEXT_STRATEGY = (
    st.none()
    | st.text(st.sampled_from(list(" ,\"\\\n\r\t#'aé教\ufeff")), max_size=6)
    | st.text(max_size=20)
)
_CUSTOMER_STRATEGY = st.tuples(
    *[_TEXT_STRATEGY] * 5,
    st.none() | st.floats(),
    _TEXT_STRATEGY,
    _TEXT_STRATEGY,
    st.floats(),
    st.floats(),
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_CUSTOMER_STRATEGY, min_size=40, max_size=60))
def test_csv_round_trip_preserves_values_but_reads_empty_and_nan_as_null(
    spark, tmp_path, rows
):
    schema = ENTITY_SCHEMAS["customers"]
    write_entity_file(spark.createDataFrame(rows, schema), str(tmp_path), "customers")
    expected = [
        [None if value == "" or value != value else value for value in row]
        for row in rows
    ]
    actual = map(list, read_entity_file(spark, str(tmp_path), "customers").collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "files",
    [
        ["user_id,customer_id,user_role\nU1,C1,admin\n"],
        ["user_id,customer_id,user_role,created_date\nU1,C1,admin,soon\n"],
        [
            f"{id_columns},user_role,created_date\n1,2,,\n"
            for id_columns in ("user_id,customer_id", "customer_id,user_id")
        ],
    ],
    ids=["missing column", "unreadable date", "two headers"],
)
def test_reading_malformed_csv_raises(spark, tmp_path, files):
    (tmp_path / "app_users.csv").mkdir()
    for index, text in enumerate(files):
        (tmp_path / f"app_users.csv/{index}.csv").write_text(text)
    with pytest.raises((ValueError, PySparkException, Py4JJavaError)):
        read_entity_file(spark, str(tmp_path), "app_users").collect()


def test_csv_reader_resolves_columns_by_name_and_splits_file_across_partitions(
    spark, tmp_path, configure
):
    lines = [f'C1,"a, b",,U{index},admin' for index in range(2_000)]
    (tmp_path / "base_app_users.csv").write_text(
        "\n".join(["customer_id,note,created_date,user_id,user_role", *lines])
    )
    configure("spark.sql.files.maxPartitionBytes", "8k")
    users_df = read_entity_file(
        spark,
        str(tmp_path),
        "app_users",
        CsvLayout("base_{table}.csv", quoted_line_breaks=False),
    )
    assert to_sorted_rows(users_df) == sorted(
        (f"U{index}", "C1", "admin", None) for index in range(2_000)
    )
    assert users_df.select(F.spark_partition_id()).distinct().count() > 4


def test_external_readers_see_only_latest_export(
    spark, small_data, tmp_path, monkeypatch
):
    users_df = read_table(spark, small_data, "app_users").repartition(3)
    original_move = Folder.move

    def move_then_raise(*args):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as previous_run:
        previous_run.setattr(folders, "_made_in_this_run", set())
        write_entity_file(users_df, str(tmp_path), "app_users")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_then_raise)
        write_entity_file(users_df, str(tmp_path), "app_users")
    for _ in range(2):
        write_entity_file(users_df, str(tmp_path), "app_users")
        for recursive in (False, True):
            exported_df = spark.read.csv(
                str(tmp_path / "app_users.csv"),
                header=True,
                recursiveFileLookup=recursive,
            )
            assert exported_df.count() == users_df.count()


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        Path(shared_folder(spark)).name in file
        for file in materialize(spark.range(5)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_step_cleans_up_only_its_own_working_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.session.shared_folder", lambda _: str(tmp_path))
    (tmp_path / "not ours").mkdir()
    existing_df = materialize(spark.range(3))
    paths_before = set(tmp_path.iterdir())
    with self_contained_step():
        assert materialize(existing_df).count() == 3
        assert len(set(tmp_path.iterdir()) - paths_before) == 1
    assert set(tmp_path.iterdir()) == paths_before
    assert existing_df.count() == 3
