"""Test running sums, ranks, tiles and percentiles against Spark's single-task equivalents."""

import math
import random
import re
import time
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyglass.operators import running, selection
from tallyglass.operators.percentiles import (
    percentile,
    percentiles,
    percentiles_by_group,
)
from tallyglass.operators.ranking import (
    centred_rank,
    percent_rank,
    tile,
    with_ranks,
    with_tiles,
)
from tallyglass.operators.running import RunningSum, with_running_sums
from tests.comparison import assert_rows, assert_scalable_plan, get_physical_plan
from tests.frames import make_df


@pytest.fixture(scope="module")
def tied_rows(spark):
    """Return a DataFrame with one hot group and many ties; a third of the rows are identical."""
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["a", "b", "", None]
    values = [None, -(2**63), -1, 0, 0, 0, 5, 2**62]
    rows = [(rng.choice(groups), rng.choice([*values, n]), n) for n in range(400)]
    rows += [("hot", 0, 7)] * 200 + [("alone", 1, 1)]
    return make_df(spark, "g string, v bigint, id int", rng.sample(rows, len(rows)))


@pytest.mark.parametrize(("by", "descending"), [([], True), (["g"], False)])
def test_ranks_match_window_functions(tied_rows, either_size, by, descending):
    sort_order = F.desc_nulls_last("v") if descending else F.asc_nulls_last("v")
    rank_window, row_window = (
        Window.partitionBy(by).orderBy(sort_order, *tiebreak)
        for tiebreak in ([], ["id"])
    )
    expected_df = tied_rows.select(
        "*",
        F.rank().over(rank_window),
        F.count("*").over(Window.partitionBy(*by, "v")),
        F.row_number().over(row_window),
        F.count("*").over(Window.partitionBy(by)),
        F.percent_rank().over(rank_window),
        F.ntile(7).over(row_window),
    )
    ranked_df = with_ranks(
        tied_rows, "v", by=by, descending=descending, tiebreak=["id"]
    )
    assert_scalable_plan(ranked_df)
    assert_rows(ranked_df.select("*", percent_rank(), tile(7)), expected_df.collect())


def test_ranks_treat_weights_as_row_counts(spark, either_size):
    counts_df = make_df(spark, "v int, n int", [(5, 2), (9, 1), (None, 3)])
    ranked_df = with_ranks(counts_df, "v", weight="n").select(
        "v", "rank", "ranked_count", centred_rank()
    )
    assert_rows(ranked_df, [(5, 1, 6, -2.0), (9, 3, 6, -0.5), (None, 4, 6, 1.5)])


def test_row_and_range_totals_differ_on_ties_and_leading_nulls(spark, either_size):
    days_df = make_df(
        spark,
        "g int, day int, x int",
        [(1, 1, None), (1, 2, 5), (1, 2, 5), (1, 3, None)],
    )
    x = F.col("x")
    row_totals_df = running.with_totals(
        days_df, ["g", "day"], running.rows_frame_total("total", x, 1)
    )
    assert_rows(
        row_totals_df.select("day", "total"), [(1, 0), (2, 5), (2, 10), (3, 10)]
    )
    range_totals_df = running.with_totals(
        days_df, ["g", "day"], running.range_frame_total("total", x, 1, 2)
    )
    assert_rows(
        range_totals_df.select("day", "total"), [(1, None), (2, 10), (2, 10), (3, 10)]
    )


def test_running_sums_are_correct_with_approximate_partition_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(running, "SMALL_TABLE_ROWS", 0)
    groups = [math.nan, math.inf, -0.0, 0.0, 0.1]
    timestamps = [
        datetime(2023, 1, 1) + timedelta(microseconds=37 * n) for n in range(300)
    ]
    rows = [(groups[n % 5], timestamp, n) for n, timestamp in enumerate(timestamps)]
    events_df = make_df(spark, "g double, at timestamp_ntz, x int", rows)
    expected_df = events_df.select(
        "x", F.sum("x").over(Window.partitionBy("g").orderBy("at"))
    )
    totals_df = running.with_totals(
        events_df, ["g", "at"], running.rows_frame_total("total", F.col("x"), 1)
    )
    assert_rows(totals_df.select("x", "total"), expected_df.collect())


def test_identical_rows_are_spread_across_partitions_in_one_shuffle(spark):
    duplicates_df = spark.range(0, 200_000, numPartitions=1).select(
        F.lit("same").alias("g")
    )
    totals_df = with_running_sums(
        duplicates_df, ["g"], [RunningSum("rows", F.lit(1), 1)]
    )
    assert get_physical_plan(totals_df).count("REPARTITION_BY_NUM") == 1
    partition_stats = (
        totals_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("rows_before"))
        .collect()
    )
    assert max(count for _, count, _ in partition_stats) < 200_000 / 4
    assert sum(total for _, _, total in partition_stats) == sum(range(200_000))


def test_planning_time_is_bounded_with_thousands_of_partitions(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_SLICE", 25)
    ranked_df = with_ranks(spark.range(200_000), "id")
    start_time = time.monotonic()
    assert re.search(
        r"shufflepartitionidpassthrough\(.*, 8000\)", get_physical_plan(ranked_df)
    )
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize(("tiles", "descending"), [(4, True), (10, False)])
def test_tiles_match_ntile_when_ties_span_boundaries(
    tied_rows, either_size, tiles, descending
):
    window = Window.orderBy(
        F.desc_nulls_last("v") if descending else F.asc_nulls_last("v"), "id"
    )
    tiled_df = with_tiles(tied_rows, "v", tiles, descending=descending, tiebreak=["id"])
    assert_rows(tiled_df, tied_rows.select("*", F.ntile(tiles).over(window)).collect())


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (list(range(10)), [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]),
        ([7, 8], [1, 2]),
        ([None, None, None], [1, 2, 3]),
        ([2**60, 2**60 + 1, 2**60 + 2, 2**60 + 3], [1, 2, 3, 4]),
        ([], []),
    ],
)
def test_remainder_rows_are_assigned_to_earlier_tiles(spark, values, expected):
    df = make_df(spark, "v bigint", [(value,) for value in reversed(values)])
    assert_rows(with_tiles(df, "v", 4), zip(values, expected))


def test_percentiles_interpolate_and_skip_missing_values(spark):
    values = [1, 2, 3, 10, None, math.nan]
    df = make_df(spark, "x double, nothing int", [(value, None) for value in values])
    result = percentiles(df, ["x", "nothing"], [0, 0.75, 1])
    assert result == {"x": [1, 4.75, 10], "nothing": [None, None, None]}
    with pytest.raises(ValueError, match="fractions"):
        percentile(df, "x", 75)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e15, 1e15) | st.sampled_from([0.0, -0.0, 1.0, 1 + 2**-52]),
        min_size=1,
    )
)
def test_percentiles_match_numpy_quantiles(spark, values):
    fractions = [0.1, 0.5, 0.75]
    result = percentiles(
        make_df(spark, "x double", [(value,) for value in values]), ["x"], fractions
    )
    tolerance = 1e-12 * max(map(abs, values))
    assert result["x"] == pytest.approx(np.quantile(values, fractions), abs=tolerance)


def test_selection_converges_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(selection, "FINE_BINS", 8)
    dense_df = spark.range(5000).select((F.col("id") + 10**9).alias("x"))
    assert percentile(dense_df, "x", 0.3) == pytest.approx(10**9 + 0.3 * 4999, abs=1e-6)


def test_group_percentiles_match_builtin_with_and_without_weights(
    tied_rows, either_size
):
    df = tied_rows.withColumn("v", F.col("v") % 1000)
    fractions = {"low": 0.1, "high": 0.95}
    builtin_aggs = (F.percentile("v", fraction) for fraction in fractions.values())
    expected = df.groupBy("g").agg(F.count("v"), *builtin_aggs).collect()
    assert_rows(percentiles_by_group(df, ["g"], "v", fractions), expected)
    counts_df = df.groupBy("g", "v").count()
    assert_rows(
        percentiles_by_group(counts_df, ["g"], "v", fractions, weight="count"), expected
    )
