"""Test model fitting and outlier trimming against in-memory reference implementations."""

import random
import statistics
from itertools import zip_longest

import numpy as np
import pytest

from tallyglass.operators import trimming
from tallyglass.operators.effects import fit_additive_model
from tallyglass.operators.regression import fit_least_squares
from tests.comparison import assert_rows
from tests.frames import make_df


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 2)) * [1, 1000] + [0, 10**6]
    y = x @ [2, -0.01] + rng.normal(size=60)
    rows = [*np.column_stack([x, y]).tolist(), (None, 1.0, 1.0)]
    fit = fit_least_squares(
        make_df(spark, "a double, b double, y double", rows), ["a", "b"], "y"
    )
    solution, (ss_residual,), *_ = np.linalg.lstsq(np.column_stack([np.ones(60), x]), y)
    assert fit.row_count == 60
    assert [fit.intercept, *fit.coefficients.values()] == pytest.approx(solution)
    assert fit.r_squared == pytest.approx(1 - ss_residual / (60 * y.var()))


@pytest.mark.parametrize(
    "rows",
    [
        [(n, 3 * n + 1, n * n) for n in range(9)],
        [(n, 4, n * n) for n in range(9)],
        [(1, 5, 2), (2, 3, 4)],
    ],
    ids=["collinear", "constant feature", "too few rows"],
)
def test_rank_deficient_fit_has_no_coefficients(spark, rows):
    fit = fit_least_squares(
        make_df(spark, "a int, b int, y int", rows), ["a", "b"], "y"
    )
    assert (fit.intercept, fit.coefficients, fit.r_squared) == (
        None,
        {"a": None, "b": None},
        None,
    )


def test_constant_target_has_zero_slope_and_no_r_squared(spark):
    fit = fit_least_squares(
        make_df(spark, "a int, y int", [(1, 4), (2, 4), (5, 4)]), ["a"], "y"
    )
    assert (fit.intercept, fit.coefficients["a"], fit.r_squared) == pytest.approx(
        (4, 0, None)
    )


def reference_ridge_fit(rows, shrinkage):
    terms = sorted(
        {(i, row[i]) for row in rows for i in range(3) if row[i] is not None}
    )
    design = np.array(
        [[row[i] == level for i, level in terms] for row in rows], dtype=float
    )
    y = np.array([row[3] for row in rows])
    augmented_design = np.vstack([design, shrinkage**0.5 * np.eye(len(terms))])
    solution = np.linalg.lstsq(
        augmented_design, np.append(y - y.mean(), np.zeros(len(terms)))
    )[0]
    return [
        (*row, y_pred)
        for row, y_pred in zip(rows, (y.mean() + design @ solution).tolist())
    ]


@pytest.mark.parametrize("kinds", [12, 450])
@pytest.mark.parametrize("shrinkage", [0.0, 2.0])
def test_additive_model_matches_ridge_on_sparsely_connected_design(
    spark, shrinkage, kinds
):
    rng = random.Random(2)
    chain = [(n, f"t{n + step}", n % 2) for n in range(kinds) for step in (0, 0, 0, 1)]
    levels = [*chain, (99, "island", 7), (None, "t1", 0), (3, None, None)]
    rows = [(*level, rng.random()) for level in levels]
    df = make_df(spark, "route int, kind string, day int, y double", rows)
    model = fit_additive_model(df, "y", ["route"], ["kind", "day"], shrinkage=shrinkage)
    assert_rows(model.predict(df, "fit"), reference_ridge_fit(rows, shrinkage))


def test_low_cardinality_effects_are_centred_and_level_pairs_are_limited(spark):
    rng = random.Random(2)
    levels = [(route, kind, None) for route in range(3) for kind in "ab"] * 20 + [
        (0, "a", None)
    ]
    rows = [(*level, rng.random()) for level in levels]
    df = make_df(spark, "route int, kind string, day int, y double", rows)
    model = fit_additive_model(df, "y", ["route"], ["kind"])
    assert_rows(model.predict(df, "fit"), reference_ridge_fit(rows, 0))
    effect_by_kind = dict(model.effects[1].table.collect())
    assert 61 * effect_by_kind["a"] + 60 * effect_by_kind["b"] == pytest.approx(
        0, abs=1e-9
    )
    with pytest.raises(ValueError, match="more than 3 pairs"):
        fit_additive_model(df, "y", ["route"], ["kind"], max_level_pairs=3)


def test_unseen_levels_fall_back_to_baseline(spark):
    schema = "route int, kind string, y double"
    unseen_df = make_df(spark, schema, [(9, "new", None)])
    labelled_df = make_df(spark, schema, [(1, "a", 1.0), (2, "b", 3.0)])
    for training_df, expected in ((labelled_df, 2.0), (unseen_df, 0.5)):
        model = fit_additive_model(training_df, "y", ["route"], ["kind"], default=0.5)
        assert_rows(model.predict(unseen_df, "fit"), [(9, "new", None, expected)])


def reference_trimmed_stats(values):
    retained, iterations = list(values), 0
    while len(retained) > 1:
        mean, stddev = statistics.mean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    moments = statistics.fmean(retained), (
        statistics.stdev(retained) if len(retained) > 1 else None
    )
    return (
        iterations,
        len(retained),
        len(values) - len(retained),
        *moments,
        min(retained),
        max(retained),
    )


def test_trimming_matches_iterative_outlier_removal(spark):
    columns = {
        "hidden": [*range(40), 200, -5000, 10**12],
        "exactly_three_away": [0] * 17 + [3, -3],
        "constant": [4] * 5,
        "single": [9],
        "huge": [9 * 10**18] * 20 + [-(2**63)] * 9 + [1, 2],
    }
    rows = list(zip_longest(*columns.values()))
    df = make_df(
        spark, ", ".join(f"{name} bigint" for name in [*columns, "empty"]), rows
    )
    expected = [
        (name, *reference_trimmed_stats(values)) for name, values in columns.items()
    ]
    assert [iterations for _, iterations, *_ in expected] == [3, 0, 0, 0, 0]
    empty_column_stats = ("empty", 0, 0, 0, None, None, None, None)
    assert_rows(trimming.trim_outliers(df, df.columns), [*expected, empty_column_stats])
