"""Tests for the side effects of pipeline steps and for results being independent of partitioning."""

import sys
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from tallyhouse.llm.packing import SequenceLimits, pack_pieces
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.shipping import distribute_library
from tallyhouse.llm.work import stored
from tallyhouse.session import materialize
from tests.comparison import assert_same_rows
from tests.llm.samples import collect_records


def test_step_removes_intermediate_data_and_preserves_spark_conf(
    spark, tmp_path, monkeypatch
):
    distribute_library(spark)
    monkeypatch.setattr("tallyhouse.session.shared_folder", lambda _: str(tmp_path))
    original_conf = spark.conf.getAll
    result_df = stored(
        lambda df: materialize(df.groupBy(F.col("id") % 2).count()).select("count")
    )(spark.range(6))
    assert collect_records(result_df) == [{"count": 3}] * 2
    assert len(list(tmp_path.iterdir())) == 1 and spark.conf.getAll == original_conf


def test_library_is_distributed_to_workers_once(spark):
    def count_archives(_):
        archive_paths = [
            path
            for path in sys.path
            if Path(path).match("tallyhouse-*.zip") and Path(path).exists()
        ]
        yield pa.record_batch({"archives": [len(archive_paths)]})

    for _ in range(2):
        distribute_library(spark)
    assert collect_records(
        spark.range(1, numPartitions=1).mapInArrow(count_archives, "archives long")
    ) == [{"archives": 1}]


def test_packing_and_sharding_are_independent_of_partitioning(spark):
    input_df = spark.range(600).selectExpr(
        "id % 400 AS name", "id % 400 % 37 AS length", "id % 5 AS loss_tokens"
    )
    partitioned_dfs = input_df.coalesce(1), input_df.repartition(5)
    assert_same_rows(
        *[
            pack_pieces(df, SequenceLimits(64, 4, 9), pool_size=100)
            for df in partitioned_dfs
        ]
    )
    assert_same_rows(
        *[assign_shards(df, "length", "name", "name", 3) for df in partitioned_dfs]
    )
