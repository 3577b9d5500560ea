"""Test skew-resistant operators against brute-force results and check partition balance with hot keys."""

import statistics
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.group_minimum import with_group_minimum
from tallyhouse.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    salted_lookup_join,
)
from tallyhouse.operators.medians import compute_median_duration
from tallyhouse.operators.running import (
    with_row_numbers,
    with_running_totals,
    with_totals_as_of,
)
from tallyhouse.operators.sampling import sample_fixed_size
from tests.comparison import assert_same_rows, get_physical_plan, to_sorted_rows

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def skewed(spark):
    """Return 60,000 skewed rows: 50% with key 0 and 20% with a null key."""
    return spark.range(60_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 > 3 THEN id % 997 END AS key"
    )


def largest_partition_share(df):
    # Hash every column so that column pruning cannot remove any shuffles.
    stats_df = (
        df.withColumn("part", F.spark_partition_id())
        .groupBy("part")
        .agg(F.count("*"), F.max(F.hash("*")))
    )
    sizes = [size for _, size, _ in stats_df.collect()]
    return max(sizes) / sum(sizes)


def test_running_totals_accumulate_per_key_across_partitions(spark):
    rng = Random(1)
    keys = ["hot"] * 6 + [None] * 3 + ["", "a", "z"]
    rows = [
        (rng.choice(keys), position, rng.choice([None, None, -5, position]))
        for position in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, place int, value int")
    actual = with_running_totals(
        df,
        ["key"],
        [F.desc("place")],
        {"total": F.col("value")},
        {"peak": -F.col("value")},
    )

    expected = []
    for key, position, value in rows:
        window_values = [
            other[2]
            for other in rows
            if other[0] == key and other[1] >= position and other[2] is not None
        ]
        expected.append(
            (
                key,
                position,
                value,
                sum(window_values),
                -min(window_values) if window_values else None,
            )
        )
    assert sorted(map(tuple, actual.collect()), key=lambda row: row[1]) == expected


def test_row_numbers_are_consecutive_without_partition_keys(spark):
    numbered_df = with_row_numbers(
        spark.range(0, 3_000, 3).repartition(5), [], ["id"], "number"
    )
    assert to_sorted_rows(numbered_df) == [
        (3 * position, position + 1) for position in range(1_000)
    ]


def test_row_numbers_distribute_hot_key_across_partitions(skewed, configure):
    configure("spark.sql.shuffle.partitions", "32")
    assert (
        largest_partition_share(with_row_numbers(skewed, ["key"], ["id"], "number"))
        < 0.06
    )


@pytest.mark.parametrize("inclusive", [False, True])
def test_totals_as_of_handle_timestamp_ties(spark, inclusive):
    rng = Random(2)
    probes = [(i, rng.choice("aaabz"), rng.randrange(6)) for i in range(60)]
    history = [(i, rng.choice("aaabc"), rng.randrange(6), 1) for i in range(400)]
    actual = with_totals_as_of(
        spark.createDataFrame(probes, "probe int, key string, time int"),
        spark.createDataFrame(history, "newest int, key string, time int, seen int"),
        ["key"],
        "time",
        ["seen"],
        ["newest"],
        inclusive,
    )
    expected = []
    for probe_id, key, time in probes:
        prior_ids = [
            row[0] for row in history if row[1] == key and row[2] < time + inclusive
        ]
        expected.append(
            (probe_id, key, time, len(prior_ids), max(prior_ids, default=None))
        )
    assert to_sorted_rows(actual) == expected


@pytest.mark.parametrize("few_groups", [True, False])
def test_median_is_exact_for_odd_even_tied_and_negative_groups(
    spark, monkeypatch, few_groups
):
    monkeypatch.setattr("tallyhouse.operators.medians.is_small", lambda _: few_groups)
    rng = Random(3)
    values = [
        -(10**10) - 1,
        -100_001,
        -100_000,
        -1,
        0,
        0,
        1,
        99_999,
        100_000,
        10**10 - 1,
        10**10,
        10**15,
    ]
    rows = [
        (str(size), rng.choice(values)) for size in range(1, 40) for _ in range(size)
    ]
    rows += [(None, rng.randrange(3_000_000)) for _ in range(1_000)]
    df = spark.createDataFrame(
        [*rows, ("1", None), ("only nulls", None)], "key string, micros long"
    )
    expected = {
        key: statistics.median(value for _, value in group)
        for key, group in groupby(rows, lambda row: row[0])
    }
    assert dict(compute_median_duration(df, ["key"], "micros").collect()) == expected


def test_high_cardinality_median_aggregates_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.medians.is_small", lambda _: False)
    plan = get_physical_plan(
        compute_median_duration(
            spark.range(9).selectExpr("id % 2 AS key", "id"), ["key"], "id"
        )
    )
    pre_shuffle_plan = plan.split("Range")[0].rsplit("Exchange", 1)[1]
    assert "HashAggregate" in pre_shuffle_plan and "Join" not in pre_shuffle_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 997, 2).selectExpr("id AS key", "-id AS value")
    hot_keys = find_hot_keys(skewed, ["key"], min_rows=3_000)
    assert len(hot_keys.hashes) == 2
    joined_df = salted_lookup_join(skewed, lookup_df, ["key"], how, "id", hot_keys)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert largest_partition_share(joined_df) < 0.2


def test_salted_join_detects_hot_keys_automatically(spark):
    facts_df = spark.range(300_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    assert (
        largest_partition_share(
            salted_lookup_join(
                facts_df, spark.range(9).toDF("key"), ["key"], "left", "id"
            )
        )
        < 0.2
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_lookup_join(skewed, skewed, ["key"], "full", "id")
    with pytest.raises(TypeError):
        salted_lookup_join(
            skewed, skewed.selectExpr("int(key) AS key"), ["key"], "inner", "id"
        )


def test_broadcast_if_small_respects_size_threshold(spark, skewed):
    lookup_df = spark.range(10).toDF("key")
    assert "Broadcast" in get_physical_plan(
        skewed.join(broadcast_if_small(lookup_df, max_bytes=90), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        skewed.join(broadcast_if_small(lookup_df, max_bytes=89), "key")
    )


def test_group_minimum_matches_window_minimum_on_skewed_data(skewed):
    df, value_col = skewed.dropna(), F.xxhash64("id")
    actual = with_group_minimum(
        df,
        ["key"],
        value_col,
        "least",
        find_hot_keys(df, ["key"], min_rows=3_000),
        "id",
    )
    assert_same_rows(
        actual, df.withColumn("least", F.min(value_col).over(Window.partitionBy("key")))
    )
    assert largest_partition_share(actual) < 0.2


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5_000)
    sample = to_sorted_rows(sample_fixed_size(df, "id", 400, seed=1))
    assert len(set(sample)) == 400
    assert (
        to_sorted_rows(sample_fixed_size(df.repartition(7), "id", 400, seed=1))
        == sample
    )
    assert to_sorted_rows(sample_fixed_size(df, "id", 400, seed=2)) != sample


@pytest.mark.parametrize("size", [0, 1, 9, 10, 11])
def test_sample_handles_boundary_sizes(spark, size):
    assert sample_fixed_size(spark.range(10), "id", size, seed=1).count() == min(
        size, 10
    )
