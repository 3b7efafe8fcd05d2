"""Test that splitting hot keys reduces partition skew without changing results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyglass.operators import pairs, skew
from tallyglass.operators.skew import Lookup, salted_join, salted_sort, surplus_rows
from tallyglass.operators.versions import get_latest_per_key
from tests.comparison import assert_rows, assert_sorted, get_physical_plan
from tests.frames import make_df


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to get large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def hot_rows(spark):
    """Return a skewed DataFrame split evenly between key 1, null keys and unique keys."""
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 1).when(id_col % 3 == 1, id_col)
    return spark.range(0, 6000, numPartitions=48).select(key.alias("k"))


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, hot_rows, how):
    right_df = make_df(
        spark, "k int, name string", list(zip([1, 1, 4, None, -1], "abcde"))
    )
    assert_rows(
        salted_join(hot_rows, right_df, ["k"], how),
        hot_rows.join(right_df, "k", how).collect(),
    )


def test_salted_join_distributes_hot_and_null_keys(spark, as_if_large, hot_rows):
    right_df = spark.range(6000).select(
        F.col("id").alias("k"), F.lit("x").alias("name")
    )
    assert largest_task_share(hot_rows.join(right_df, "k", "left")) > 1 / 3
    assert largest_task_share(salted_join(hot_rows, right_df, ["k"], "left")) < 1 / 4


def test_salted_pair_join_handles_skew_on_either_side(spark, as_if_large, hot_rows):
    right_df = make_df(
        spark, "k bigint, n int", [(1, 0), (1, 1), *((4, n) for n in range(4000))]
    )
    joined_df = skew.salted_pair_join(hot_rows, right_df, ["k"])
    assert_rows(joined_df, hot_rows.join(right_df, "k").collect())
    assert largest_task_share(joined_df) < 1 / 4
    single_key_df = make_df(spark, "k int, n int", [(1, n) for n in range(50)])
    assert (
        skew.salted_pair_join(
            single_key_df, single_key_df.toDF("k", "m"), ["k"]
        ).count()
        == 50 * 50
    )


def test_salted_join_rejects_full_join_to_avoid_duplicates(hot_rows):
    with pytest.raises(ValueError, match="full join"):
        salted_join(hot_rows, hot_rows, ["k"], "full")


def test_lookup_is_broadcast_only_below_size_threshold(
    spark, monkeypatch, as_if_large, hot_rows
):
    lookup = Lookup.of(
        make_df(spark, "k bigint, name string", [(1, "é" * 50), (4, None)]), ["k"]
    )
    assert lookup.size_in_bytes >= 100
    broadcast_join_df = lookup.join_to(hot_rows, "left")
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    shuffle_join_df = lookup.join_to(hot_rows, "left")
    assert "Broadcast" in get_physical_plan(broadcast_join_df)
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert_rows(shuffle_join_df, broadcast_join_df.collect())


def test_salted_sort_splits_ties_across_partitions(as_if_large, hot_rows):
    sorted_df = salted_sort(hot_rows, F.asc_nulls_last("k"))
    assert_sorted(sorted_df, "k")
    assert largest_task_share(sorted_df) < 1 / 4


def test_surplus_rows_returns_all_but_first_row_per_key(spark):
    duplicates = [(1, 5)] * 300 + [(1, 7), (1, None), (None, 2)]
    df = make_df(
        spark, "k int, x int", [*duplicates, (1, 5), (2, 9), (None, 1)]
    ).repartition(6)
    assert_rows(surplus_rows(df, ["k"]), duplicates)


def test_get_latest_per_key_returns_entire_latest_row(spark):
    versions = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("a", 2, 2, None),
    ]
    df = make_df(spark, "k string, at int, id int, x string", versions)
    assert_rows(get_latest_per_key(df, ["k"], ["at", "id"]), [("a", 2, 2, None)])


@pytest.mark.parametrize("block_rows", [pairs.BLOCK_ROWS, 4])
def test_each_pair_is_emitted_once_regardless_of_block_size(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(pairs, "BLOCK_ROWS", block_rows)
    members = [("big", n) for n in range(30)] + [("big", 3), ("copy", 1), ("copy", 1)]
    df = make_df(
        spark, "k string, id int", [*members, (None, 1), (None, 2), ("one", 1)]
    )
    result_df = pairs.pairs_by_key(df, ["k"], "id").select("k", "first.id", "second.id")
    assert_rows(result_df, [("big", *pair) for pair in combinations(range(30), 2)])
    assert (largest_task_share(result_df) < 1 / 3) == (block_rows == 4)


def test_concordance_matches_brute_force(spark, either_size):
    rng = random.Random(5)
    xs = [-70, -1, 0, 7, 8, 63, 64, 65, 100_000]
    groups = {
        name: [(rng.choice(xs), rng.randrange(12)) for _ in range(size)]
        for name, size in {"large": 120, "small": 5, "single": 1, None: 9}.items()
    }
    expected = []
    for name, points in groups.items():
        signs = [
            (x1 - x2) * (y1 - y2) for (x1, y1), (x2, y2) in combinations(points, 2)
        ]
        expected.append(
            (name, len(points), sum(s > 0 for s in signs), sum(s < 0 for s in signs))
        )
    rows = [(name, *point) for name, points in groups.items() for point in points]
    rows_with_nulls = [("small", None, 1), ("small", 1, None)]
    df = make_df(spark, "g string, x int, y int", rows + rows_with_nulls)
    assert_rows(pairs.concordance(df, ["g"], "x", "y"), expected)
