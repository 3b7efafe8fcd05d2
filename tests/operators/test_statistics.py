"""Check scores and hypothesis tests against values derived from their published formulas."""

import math

import pytest
from pyspark.sql import functions as F

from tallyglass.operators import skew
from tallyglass.operators.contingency import (
    chi_square_test,
    count_cells,
    expected_counts,
)
from tallyglass.operators.correlation import rank_correlations
from tallyglass.operators.rank_tests import (
    h_min_rank,
    kruskal_wallis,
    mann_whitney,
    rank_sums,
)
from tallyglass.operators.scaling import composite_score, compute_scales
from tests.comparison import assert_rows
from tests.frames import make_df

THREE_GROUPS = {"a": [1, 2, 2], "b": [2, 3, 5], "c": [5, 6, 7]}


def make_grouped_df(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return make_df(spark, "g string, v int", rows)


def make_observations_df(spark, counts):
    observations = [
        (i, j)
        for i, row in enumerate(counts)
        for j, n in enumerate(row)
        for _ in range(n)
    ]
    return make_df(spark, "a int, b int", [*observations, (None, 0), (0, None)])


def test_zscore_uses_sample_stddev_and_standardized_uses_population_stddev(spark):
    df = make_df(
        spark, "x int, flat double", [(1, 0.1), (2, 0.1), (3, 0.1), (None, None)]
    )
    scales = compute_scales(df.repartition(3), ["x", "flat"])
    x_scale, flat_scale = scales.values()
    scores = (
        x_scale.zscore(),
        x_scale.standardized(),
        flat_scale.zscore(),
        flat_scale.standardized(),
    )
    scored_df = df.select(*scores, composite_score(scales))
    population_z = math.sqrt(1.5)
    expected = [
        (sign, sign * population_z, None, 0.0, sign * population_z)
        for sign in (-1.0, 0.0, 1.0)
    ]
    assert_rows(scored_df, [*expected, (None, None, None, None, 0.0)])
    assert df.filter(x_scale.is_outlier(1)).count() == 0
    assert df.filter(x_scale.is_outlier(0.99)).count() == 2


def test_rank_sums_use_min_rank_for_ties_and_sort_nulls_last(spark):
    sums_df = rank_sums(
        make_grouped_df(spark, {**THREE_GROUPS, None: [None, None]}), "g", "v"
    )
    assert_rows(
        sums_df.select("g", "rank_sum"), [("a", 5), ("b", 13), ("c", 23), (None, 20)]
    )


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        (
            {**THREE_GROUPS, None: [4], "d": [None]},
            (9, 3, 2.133333, 6.330435, 2, 0.042205),
        ),
        ({"a": [4, 4], "b": [4]}, (3, 2, -9.0, None, 1, None)),
        ({"a": [1, 2]}, (2, 1, None, None, None, None)),
    ],
)
def test_kruskal_wallis(spark, either_size, groups, expected):
    assert_rows(
        kruskal_wallis(make_grouped_df(spark, groups), "g", "v"),
        [expected],
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    ("sums", "h"),
    [
        ([(19557622, 2099), (65313175, 6783), (97214570, 10201)], 2.3175),
        (
            [
                (10**12 * (2 * 10**12 + 1) // 2 + shift, 10**12)
                for shift in (10**17, -(10**17))
            ],
            0.06,
        ),
    ],
)
def test_h_from_rank_sums_stays_precise_for_trillions_of_rows(spark, sums, h):
    sums_df = make_df(spark, "rank_sum decimal(38,0), group_size bigint", sums)
    with_count_df = sums_df.withColumn(
        "ranked_count", F.lit(sum(size for _, size in sums))
    )
    assert with_count_df.agg(h_min_rank()).first()[0] == pytest.approx(h, abs=5e-5)


def test_mann_whitney_reports_u_statistic_for_first_group(spark):
    group_a, group_b = [1, 2, 2, 9], [2, 3, 5, 5, 7]
    u = sum((x > y) + (x == y) / 2 for x in group_a for y in group_b)
    tie_term = (3**3 - 3) + (2**3 - 2)
    z = (u - 10) / math.sqrt(20 / 12 * (10 - tie_term / 72))
    df = make_grouped_df(spark, {"a": [*group_a, None], "b": group_b, "other": [0]})
    assert_rows(
        mann_whitney(df, "g", "v", "a", "b"), [(4, 5, u, z, math.erfc(abs(z) / 2**0.5))]
    )
    assert_rows(mann_whitney(df, "g", "v", "a", "absent"), [(4, 0, 0.0, None, None)])


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([[10, 20], [30, 40]], (100, 1, 0.793651, 0.446429, False, 0.504036)),
        ([[6, 0], [4, 2], [5, 3]], (20, 2, 2.888889, 2.888889, True, 0.235877)),
        ([[5, 0], [0, 5]], (10, 1, 10.0, 6.4, True, 0.011412)),
        ([[5, 5], [5, 6]], (21, 1, 0.043388, 0.0, True, 1.0)),
        ([[5, 7]], (12, 0, 0.0, 0.0, False, 1.0)),
        ([], (0, 0, 0.0, 0.0, False, 1.0)),
    ],
)
def test_chi_square(spark, counts, expected):
    cells_df = count_cells(make_observations_df(spark, counts), "a", "b")
    assert_rows(chi_square_test(cells_df), [expected], tolerance=1e-6)


def test_expected_counts_include_empty_cells(spark):
    cells_df = expected_counts(
        count_cells(make_observations_df(spark, [[10, 0], [10, 20]]), "a", "b")
    )
    expected = [(0, 0, 10, 5.0), (0, 1, 0, 5.0), (1, 0, 10, 15.0), (1, 1, 20, 15.0)]
    assert_rows(cells_df, [(*cell, False) for cell in expected])


def test_expected_counts_rejects_too_many_column_levels(spark):
    with pytest.raises(ValueError, match="3 levels"):
        expected_counts(
            count_cells(make_observations_df(spark, [[1, 1, 1]]), "a", "b"),
            max_column_levels=2,
        )


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_rank_correlation_depends_only_on_value_order(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, 1, 1, 5),
        (2, 10, 1, 5),
        (3, 10**9, 2, 5),
        (4, None, 2, 5),
        (None, 0, 0, 0),
    ]
    df = make_df(spark, "y int, steep int, tied int, flat int", rows)
    result_df = rank_correlations(df, {name: name for name in df.columns[1:]}, "y")
    assert_rows(
        result_df, [("steep", 3, 1.0), ("tied", 4, 2 / math.sqrt(5)), ("flat", 4, None)]
    )
