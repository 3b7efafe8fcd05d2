import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyglass.llm import queries
from tallyglass.llm.eigen import eigenpairs, pivoted_cholesky
from tallyglass.llm.vectors import quantise_embeddings
from tallyglass.llm.whitening import Whitening, deduplicate_vectors
from tests.frames import make_df
from tests.llm.corpus import read_stored_rows, with_clashing_columns

INVALID_EMBEDDINGS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
    [1e30, math.nan],
]


def whitened(spark, data_dir, rows):
    df = with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )
    df.write.parquet(f"{data_dir}/embeddings.parquet")
    return queries.whitened_components(spark, str(data_dir)).collect()


def assert_matches_reference_whitening(actual, rows, components=4):
    dim = max(len(vector) for _, vector in rows)
    codes = {
        n: (*(math.floor(256 * c) for c in v), *[0] * (dim - len(v))) for n, v in rows
    }
    unique_codes = np.array(sorted(set(codes.values())), object)
    count = len(unique_codes)
    sums = unique_codes.sum(axis=0)
    centred = ((count * unique_codes - sums) / count).astype(float)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / count)
    assert len(actual) == components * len(rows)
    for row in actual:
        scaled_diffs = count * np.array(codes[row.vec_id], object) - sums
        variance = variances[-row.component]
        eigenvector = eigenvectors[:, -row.component]
        sign = np.sign(eigenvector[np.abs(eigenvector).argmax()])
        projection = (
            sign
            * (scaled_diffs / count).astype(float)
            @ eigenvector
            / math.sqrt(variance)
        )
        deviation = (scaled_diffs**2).sum()
        assert (row.n, row.exact_deviation) == (count, str(deviation))
        assert row.deviation == (deviation if deviation < 2**63 else None)
        assert row.whitened == pytest.approx(projection, abs=1e-9)
        assert row.explained == pytest.approx(variance / variances.sum(), rel=1e-9)
        assert row.identity_error < 1e-10


@settings(deadline=None)
@given(st.integers(0, 12), st.integers(0, 15), st.integers(0, 999))
def test_eigenpairs_reconstruct_scatter_matrix_of_any_rank(dim, n_rows, seed):
    rows = np.random.default_rng(seed).integers(-9, 9, (n_rows, dim)).astype(float)
    scatter = rows.T @ rows
    factor, pivots = pivoted_cholesky(scatter)
    assert not np.triu(factor, 1).any() and np.all(np.diff(factor.diagonal()) <= 1e-9)
    assert factor @ factor.T == pytest.approx(scatter[pivots][:, pivots], abs=1e-8)
    eigenvalues, eigenvectors = eigenpairs(scatter)
    assert len(eigenvalues) == (np.linalg.matrix_rank(rows) if rows.size else 0)
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )
    assert eigenvectors.T * eigenvalues @ eigenvectors == pytest.approx(
        scatter, abs=1e-8
    )


def test_tiny_eigenvalues_retain_relative_accuracy():
    rows = np.random.default_rng(0).normal(size=(50, 6))
    scatter = rows.T @ rows
    scales = 2.0 ** np.array([-40, 20, 0, 40, -20, 10])
    eigenvalues, _ = eigenpairs(scatter * np.outer(scales, scales))
    assert eigenvalues.prod() == pytest.approx(
        np.linalg.det(scatter) * scales.prod() ** 2, rel=1e-12
    )


def test_fit_deduplicates_vectors_and_excludes_invalid_embeddings(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(40, 6)).tolist()
    rows = [*enumerate(vectors), *[(50, vectors[0])] * 30, (None, vectors[1])]
    rows += [
        (60, []),
        (61, [0.0, 0.001]),
        (62, [1.0]),
        (63, [1.0, 0.0]),
        (64, [-0.001]),
    ]
    actual = whitened(
        spark, tmp_path, rows + [(70, vector) for vector in INVALID_EMBEDDINGS]
    )
    assert_matches_reference_whitening(actual, rows)


@pytest.mark.parametrize(("mean", "spread"), [(1e12, 1), (0, 1e9)])
def test_numerically_stable_with_large_mean_or_variance(spark, tmp_path, mean, spread):
    rows = list(
        enumerate(np.random.default_rng(2).normal(mean, spread, (30, 5)).tolist())
    )
    assert_matches_reference_whitening(whitened(spark, tmp_path, rows), rows)


def test_zero_variance_components_are_dropped(spark, tmp_path):
    rows = [(n, [n, 7, 3 * n, n * n, n + n * n]) for n in range(9)]
    assert_matches_reference_whitening(
        whitened(spark, tmp_path, rows), rows, components=2
    )


def test_whitens_components_with_equal_variances(spark):
    cube_vertices = [(n, [(n >> bit) % 2 for bit in range(3)]) for n in range(8)]
    df = with_clashing_columns(
        make_df(spark, "vec_id long, bits array<long>", cube_vertices)
    )
    df = df.withColumn("codes", df.bits)
    model = Whitening.fit(deduplicate_vectors(df))
    actual = np.array([row.whitened for row in model.transform(df).collect()])
    assert actual.T @ actual / 8 == pytest.approx(np.eye(3))
    assert model.identity_error(df) < 1e-14 and model.identity_error(df.limit(1)) > 0.5


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_input_without_variance_has_no_components(spark, tmp_path, rows):
    assert not whitened(spark, tmp_path, rows)


def test_quantisation_raises_on_int64_overflow(spark):
    with pytest.raises(Exception, match="vector 7 outgrows 64 bits"):
        quantise_embeddings(
            make_df(spark, "vec_id long, embedding array<float>", [(7, [1e30])])
        ).collect()


def test_query_matches_numpy_eigendecomposition(spark, medium_data):
    rows = read_stored_rows(medium_data, "embeddings", "vec_id", "embedding")
    assert_matches_reference_whitening(
        queries.whitened_components(spark, medium_data).collect(), rows
    )
