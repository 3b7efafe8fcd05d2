"""Test exact tests, bootstrap intervals and shift estimates against enumeration and simulation."""

import math
import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyglass.operators import exact_tasks, shift
from tallyglass.operators.bootstrap import correlation_intervals, poisson_weight
from tallyglass.operators.exact_tests import DRAWS, exact_tests
from tallyglass.operators.shift import hodges_lehmann
from tests.comparison import assert_rows
from tests.frames import make_df


def plain_p_value(table):
    def enumerate_tables(row_sums, col_sums):
        if len(row_sums) == 1:
            yield col_sums
            return
        for first_row in product(
            *(range(min(row_sums[0], col_sum) + 1) for col_sum in col_sums)
        ):
            if sum(first_row) == row_sums[0]:
                remaining = [
                    col_sum - count for col_sum, count in zip(col_sums, first_row)
                ]
                yield from (
                    [*first_row, *rest]
                    for rest in enumerate_tables(row_sums[1:], remaining)
                )

    def relative_probability(cells):
        return Fraction(1, math.prod(map(math.factorial, cells)))

    weights = list(
        map(
            relative_probability,
            enumerate_tables([*map(sum, table)], [*map(sum, zip(*table))]),
        )
    )
    threshold = relative_probability(sum(table, [])) * Fraction("1.0000001")
    return float(
        sum(weight for weight in weights if weight <= threshold) / sum(weights)
    )


def make_contingency_df(spark, tables):
    rows = [
        (n, *index, int(count))
        for n, t in enumerate(tables)
        for index, count in np.ndenumerate(t)
        if count
    ]
    return make_df(spark, "n int, a int, b int, observed long", rows)


def run_exact_tests(spark, tables):
    return exact_tests(make_contingency_df(spark, tables), ["n"]).orderBy("n").collect()


def make_small_tables():
    rng = np.random.default_rng(0)
    shapes = [(2, 2), (3, 2), (2, 4), (3, 3)] * 6
    random_tables = [rng.integers(0, 4, shape) for shape in shapes]
    valid_tables = [
        t.tolist() for t in random_tables if t.sum(0).all() and t.sum(1).all()
    ]
    return [[[3, 1], [1, 3]], [[3, 1], [1, 3]], [[9, 0], [0, 9], [1, 1]], *valid_tables]


def test_p_values_match_enumeration(spark):
    tables = [*make_small_tables(), [[300, 200], [200, 300]], [[5, 5], [5, 5]]]
    results = run_exact_tests(spark, [*tables, [[4, 7]], [[1], [2]]])
    assert [row.p_value for row in results] == pytest.approx(
        [*map(plain_p_value, tables)], rel=1e-9
    )
    assert results[0].p_value == pytest.approx(34 / 70) and all(
        row.is_exact for row in results
    )
    assert (results[2][1:4], results[-1][1:4]) == ((20, 2, True), (20, 1, False))


def test_monte_carlo_p_values_are_accurate_and_deterministic(spark, monkeypatch):
    monkeypatch.setattr(exact_tasks, "MAX_ENUMERATED", 0)
    tables = make_small_tables()
    results = run_exact_tests(spark, tables)
    for row, p in zip(results, map(plain_p_value, tables), strict=True):
        assert row.is_exact == (row.dof == 1) and row.p_value > 0
        assert abs(row.p_value - p) < 5 * math.sqrt(p * (1 - p) / DRAWS) + 2 / DRAWS
    assert_rows(
        exact_tests(make_contingency_df(spark, tables).repartition(5), ["n"]),
        results,
        tolerance=0,
    )


@pytest.mark.parametrize("size", [10**6, 10**10])
def test_large_tables_match_chi_square_limit(spark, size):
    delta = math.isqrt(size)
    table = [[size + delta, size - delta], [size - delta, size + delta]]
    two_by_two, three_by_two = run_exact_tests(spark, [table, [*table, [size, size]]])
    assert two_by_two.is_exact and two_by_two.p_value == pytest.approx(
        math.erfc(2**0.5), abs=2e-4
    )
    assert three_by_two.p_value == pytest.approx(math.exp(-2), abs=0.006)


def test_exact_tests_rejects_table_exceeding_max_cells(spark):
    with pytest.raises(ValueError, match="4 filled cells"):
        exact_tests(make_contingency_df(spark, [[[1, 2], [3, 4]]]), ["n"], max_cells=3)


def test_weights_follow_poisson_distribution(spark):
    counts = dict(spark.range(200_000).groupBy(poisson_weight("id")).count().collect())
    for k in range(6):
        assert counts[k] / 200_000 == pytest.approx(
            math.exp(-1) / math.factorial(k), abs=0.004
        )


def test_intervals_match_explicit_resampling_with_extreme_outlier(spark):
    rows = [
        (0, 2**50, 2**45),
        (1, 5, 1),
        (1, 5, 2),
        (2, 5, 9),
        (3, 1, 4),
        (3, 2, 3),
        (4, 9, 9),
    ]
    draws_df = spark.range(1, 201).select(
        F.col("id").cast("int"), F.explode(F.lit([*range(5)]))
    )
    weight_rows = draws_df.select(
        "*", poisson_weight(F.xxhash64(F.lit(0), "col"), "id")
    ).collect()
    weights = {(draw, cluster): weight for draw, cluster, weight in weight_rows}
    samples = (
        [r[1:] for r in rows for _ in range(weights[d, r[0]])] for d in range(1, 201)
    )
    valid_samples = (s for s in samples if s and np.ptp(s, axis=0).all())
    bounds = np.percentile(
        [np.corrcoef(np.array(s, float).T)[0, 1] for s in valid_samples], [20, 80]
    )

    df = make_df(
        spark, "cluster int, x long, y long", [*rows, (None, 1, 1), (9, None, 1)]
    )
    for input_df in (df, df.repartition(5)):
        result_df = correlation_intervals(
            input_df, {"a": "x"}, "y", "cluster", 0.6, draws=200
        )
        assert_rows(result_df, [("a", 7, 5, 1.0, *bounds)])


def test_intervals_cover_true_correlation_only_with_cluster_resampling(spark):
    def sample_noise():
        return np.repeat(rng.normal(size=100), 10) + rng.normal(0, 0.3, 1000)

    rng = np.random.default_rng(0)
    y = sample_noise()
    features = {str(n): f"x{n}" for n in range(120)}
    ids = np.arange(1000.0)
    columns = [ids, ids // 10, y, *(0.3 * y + sample_noise() for _ in features)]
    schema = ", ".join(
        f"{name} double" for name in ["id", "cluster", "y", *features.values()]
    )
    df = make_df(spark, schema, np.transpose(columns).tolist())
    true_corr = 0.3 / math.hypot(0.3, 1)

    def compute_coverage(cluster_col):
        intervals = correlation_intervals(
            df, features, "y", cluster_col, draws=200
        ).collect()
        return np.mean([row.ci_low <= true_corr <= row.ci_high for row in intervals])

    assert 0.87 <= compute_coverage("cluster") < 1 and compute_coverage("id") < 0.7


def test_intervals_are_null_for_degenerate_inputs(spark):
    rows = [(1, 1, 1, 7, None), (1, 2, 3, 7, None), (2, 3, None, 7, None)]
    df = make_df(spark, "cluster int, y int, alone int, constant int, absent int", rows)
    result_df = correlation_intervals(
        df, {name: name for name in df.columns[2:]}, "y", "cluster"
    )
    expected_stats = [
        ("alone", 2, 1, 1.0),
        ("constant", 3, 2, None),
        ("absent", 0, 0, None),
    ]
    assert_rows(result_df, [(*row, None, None) for row in expected_stats])


def reference_shift(xs, ys):
    diffs = sorted(x - y for x in xs for y in ys)
    k = math.floor(
        len(diffs) / 2 - 1.96 * math.sqrt(len(diffs) * (len(xs) + len(ys) + 1) / 12)
    )
    median = (
        (diffs[len(diffs) // 2] + diffs[(len(diffs) - 1) // 2]) / 2 if diffs else None
    )
    return (
        len(xs),
        len(ys),
        median,
        *((diffs[k - 1], diffs[-k]) if k > 0 else (None, None)),
    )


def assert_shifts(spark, samples):
    rows = [
        (group, *(value if name == feature else None for name in samples))
        for feature, pair in samples.items()
        for group, values in zip(("a", "b", "other", None), (*pair, [10**9], [10**9]))
        for value in values
    ]
    df = make_df(
        spark, "kind string, " + ", ".join(f"{name} long" for name in samples), rows
    )
    result_df = hodges_lehmann(df, {name: name for name in samples}, "kind", "a", "b")
    assert_rows(
        result_df,
        [(name, *reference_shift(*pair)) for name, pair in samples.items()],
        tolerance=0,
    )


def test_shifts_match_sorted_pairwise_differences(spark, either_size):
    def draw_samples(low, high, *sizes):
        return [[rng.randint(low, high) for _ in range(size)] for size in sizes]

    rng = random.Random(0)
    samples = {
        "tied": draw_samples(0, 3, 200, 300),
        "wide": draw_samples(-(10**5), 10**5, 101, 333),
    }
    samples |= {
        "hot": ([7] * 500, *draw_samples(0, 10**4, 90)),
        "few": ([1, 9], [2]),
        "lone": ([3], []),
    }
    assert_shifts(spark, samples)


def test_shifts_are_exact_at_int64_limits(spark, monkeypatch):
    monkeypatch.setattr(shift, "PARTS_PER_PASS", 4)
    near_max = [2**63 - 1 - n * n % 37 for n in range(30)]
    assert_shifts(
        spark,
        {
            "top": (near_max[:13], near_max[13:]),
            "low": ([-(2**63)] * 9, [-x for x in near_max]),
        },
    )
