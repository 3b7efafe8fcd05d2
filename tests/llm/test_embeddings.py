import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyglass.llm import (
    bit_slices,
    duckdb_sql,
    embedding_dedup,
    queries,
    tiles,
    top_k,
)
from tallyglass.operators import skew
from tests.comparison import assert_matches_sql, assert_rows, get_physical_plan
from tests.frames import make_df
from tests.llm.corpus import (
    reference_connected_components,
    read_stored_rows,
    with_clashing_columns,
)

COLUMNS = "vec_id", "embedding", "label"
INVALID_EMBEDDINGS = [None, [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>, label int", rows)
    )


def write_embeddings_folder(spark, folder, rows):
    embeddings(spark, rows).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def reference_duplicates(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (n, count, roots[n], roots[n] == n)
        for n, count in zip(roots, adjacency.sum(1).tolist())
    ]


def make_clustered_rows(*clusters):
    """Generate a cluster around a random centre per (size, noise) pair, with random 0/1 labels."""
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.normal(size=32) + rng.normal(0, std, (n, 32)) for n, std in clusters]
    )
    ids = rng.permutation(len(vectors))
    labels = rng.integers(2, size=len(vectors))
    return list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))


def test_cliques_loose_clusters_and_exact_duplicates_match_brute_force(spark):
    rows = make_clustered_rows(
        (400, 0.03), (300, 0.19), (200, 0.3), (100, 0), (200, 9), *[(3, 0.25)] * 40
    )
    result = embedding_dedup.near_duplicates(
        embeddings(spark, rows), recall=1 - 1e-8, block_rows=64
    )
    assert_rows(result, reference_duplicates(rows))


@pytest.fixture
def tilings(monkeypatch):
    """Record the (input, output) DataFrames of each `tiles.into_tiles` call."""
    calls, into_tiles = [], tiles.into_tiles

    def spy(df, *args):
        calls.append((df, into_tiles(df, *args)))
        return calls[-1][1]

    monkeypatch.setattr(tiles, "into_tiles", spy)
    return calls


def test_4000_near_duplicates_are_tiled_about_once_per_hash_table(spark, tilings):
    rows = [
        (n - 2000, vector, 1)
        for n, vector, _ in make_clustered_rows((4000, 0.05), (300, 9))
    ]
    result = embedding_dedup.near_duplicates(embeddings(spark, rows), block_rows=64)
    unit_vectors = np.array([vector / np.linalg.norm(vector) for _, vector, _ in rows])
    n_links = ((unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1).tolist()
    assert_rows(
        result.select("vec_id", "n_links"), zip((row[0] for row in rows), n_links)
    )
    ((hashed, tiled),) = tilings
    (n_entries,) = hashed.agg(F.sum(F.size("buckets"))).first()
    assert tiled.agg(F.sum(F.size("members"))).first()[0] < 1.5 * n_entries


def test_detects_cliques_that_are_a_small_fraction_of_the_table(spark, tilings):
    n_clusters, size = 300, 400

    def hash_to_vector(key):
        return [F.hash(key, F.lit(n)) / 2.0**31 for n in range(32)]

    cluster = F.col("id") % n_clusters
    vector = F.array(
        [
            x + 0.01 * noise
            for x, noise in zip(hash_to_vector(-1 - cluster), hash_to_vector("id"))
        ]
    )
    df = (
        spark.range(n_clusters * size)
        .select("id", vector, cluster % 100)
        .toDF(*COLUMNS)
    )
    result = (
        embedding_dedup.near_duplicates(df).groupBy("component_id", "n_links").count()
    )
    assert_rows(result, [(n, size - 1, size) for n in range(n_clusters)])
    ((hashed, _),) = tilings
    full_cliques = (
        hashed.dropna(subset="clique")
        .groupBy("clique")
        .count()
        .filter(F.col("count") == size)
    )
    assert full_cliques.count() >= 0.95 * n_clusters


def test_detects_cliques_of_any_dimension_and_scale_without_broadcast(
    spark, monkeypatch, tilings
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rows_32d = [
        (n, vector, 1) for n, vector, _ in make_clustered_rows((500, 0.12), (50, 9))
    ]
    rows_20d = [
        (-1 - n, vector[:20], 1) for n, vector, _ in make_clustered_rows((500, 0.02))
    ]
    scaled_20d = [
        (n, [x * 2.0**1000 for x in vector], label) for n, vector, label in rows_20d
    ]
    result = embedding_dedup.near_duplicates(
        embeddings(spark, rows_32d + scaled_20d), recall=1 - 1e-8
    )
    assert_rows(result, reference_duplicates(rows_32d) + reference_duplicates(rows_20d))
    assert tilings[0][0].dropna(subset="clique").count() > 900


def test_recall_near_similarity_threshold(spark):
    rows = make_clustered_rows(*[(2, 0.26)] * 1500)
    expected = {row[0]: row[1] for row in reference_duplicates(rows)}
    result = embedding_dedup.near_duplicates(embeddings(spark, rows)).collect()
    assert all(row.n_links <= expected[row.vec_id] for row in result)
    assert sum(row.n_links for row in result) >= 0.99 * sum(expected.values()) > 1000


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    isolated = [
        (n, vector, 1)
        for n, vector in enumerate([*INVALID_EMBEDDINGS, [], [0.0, 0.0]] * 2)
    ]
    isolated += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    isolated += [(None, [1.0, 0.0], 1)]
    linked = [
        (n, [x, 0.0], 1) for n, x in ((30, 1.0), (30, 1.0), (31, 1e300), (32, 1e-300))
    ]
    assert_rows(
        embedding_dedup.near_duplicates(embeddings(spark, isolated + linked)),
        [(n, 0, n, True) for n, _, _ in isolated]
        + [(n, 3, 30, n == 30) for n, _, _ in linked],
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_dedup.near_duplicates(embeddings(spark, [])).isEmpty()
    vectors = top_k.quantise(embeddings(spark, []))
    assert top_k.search(top_k.build_index(vectors), vectors, 5).isEmpty()


def test_duplicates_query_finds_injected_near_duplicates(spark, medium_data, tmp_path):
    rows = read_stored_rows(medium_data, "embeddings", *COLUMNS)
    rng = np.random.default_rng(0)
    for n, (_, vector, label) in enumerate(rows[:40] * 3, start=10_000):
        rows.append((n, rng.normal(vector, 0.015).tolist(), label))
    expected = reference_duplicates(rows)
    assert sum(n_links for _, n_links, _, _ in expected) == 40 * 4 * 3
    assert_rows(
        queries.embedding_duplicates(
            spark, write_embeddings_folder(spark, tmp_path, rows)
        ),
        expected,
    )


@settings(deadline=None)
@given(
    st.integers(1, 150),
    st.integers(1, 9),
    st.sampled_from([1, 3, 1000]),
    st.integers(0, 99),
)
def test_bit_sliced_arithmetic_selects_top_k_rows(n_rows, n_attributes, bound, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(bound, size=(n_attributes, n_rows))
    weights = rng.integers(-bound, bound, size=(4, n_attributes))
    eligible = rng.random((4, n_rows)) < 0.8
    sums = bit_slices.weighted_sums(bit_slices.to_slices(values), weights)
    columns, top_rows = bit_slices.select_top_k_rows(
        sums, bit_slices.to_bitmap(eligible), 5
    )
    for column, scores in enumerate(weights @ values):
        ranked = [
            row for row in np.argsort(-scores, kind="stable") if eligible[column, row]
        ]
        assert sorted(top_rows[columns == column]) == sorted(ranked[:5])


def reference_search(rows, k):
    codes = {n: [math.floor(256 * x) for x in vector] for n, vector, _ in rows}
    for query_id, query_codes in codes.items():
        scores = {
            n: sum(a * b for a, b in zip(query_codes, codes[n]))
            for n in codes
            if n != query_id
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        yield from (
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        )


@pytest.mark.parametrize("k", [3, 500])
def test_search_across_blocks_with_ties_and_edge_case_vectors(spark, k):
    edge_cases = [[], [0.0], [-0.001], [1e7, -1e6], [-1e7, 3e6], [2.5] * 40]
    rows = make_clustered_rows((60, 0), (90, 1)) + [
        (-n, vector, None) for n, vector in enumerate(edge_cases, 1)
    ]
    invalid_rows = [(900 + n, vector, 1) for n, vector in enumerate(INVALID_EMBEDDINGS)]
    vectors = top_k.quantise(
        embeddings(spark, [*rows, *rows[:9], *invalid_rows, (None, [1.0], 1)])
    )
    result = top_k.search(
        top_k.build_index(vectors, block_rows=40), vectors, k, block_rows=70
    )
    assert_rows(result, reference_search(rows, k))


def test_search_query_ranks_vectors_of_any_magnitude(spark, tmp_path):
    large_vectors = [
        [2e7, 0.0],
        [-(2.0**55), 0.0],
        [0.0, 2.0**55 - 4],
        [0.0, -(2.0**55)],
    ]
    rows = [
        (n, vector, None)
        for n, vector in enumerate([[1.0, 0.0], *large_vectors, [0.5], [0.25], [0.1]])
    ]
    expected = [row for row in reference_search(rows, 5) if row[0] == 0]
    assert expected[0] == (0, 1, 1, 256 * 256 * 2 * 10**7)
    assert_rows(
        queries.nearest_vectors(spark, write_embeddings_folder(spark, tmp_path, rows)),
        expected,
    )


@pytest.mark.parametrize("other", [[1e15], [-1e15], [1e30]])
def test_raises_when_code_or_returned_score_overflows_64_bits(spark, tmp_path, other):
    data_dir = write_embeddings_folder(
        spark, tmp_path, [(0, [1.0], None), (1, other, None)]
    )
    with pytest.raises(Exception, match="outgrows 64 bits"):
        queries.nearest_vectors(spark, data_dir).collect()


def test_task_merges_results_from_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BAND_CODES", 1000)
    rows = make_clustered_rows((60, 0), (90, 1))
    vectors = top_k.quantise(embeddings(spark, rows))
    result = top_k.search(
        top_k.build_index(vectors, block_rows=4), vectors, 3, block_rows=10
    )
    assert "hashpartitioning(cell" not in get_physical_plan(result)
    assert_rows(result, reference_search(rows, 3))


@pytest.mark.parametrize("vectors", [10**7, 10**8, 10**9])
def test_large_search_replicates_far_fewer_blocks_than_it_compares(vectors):
    index_blocks = vectors // top_k.BLOCK_ROWS
    n_codes = vectors // 50 * 64
    query_blocks = index_blocks // 50
    index_bands, query_bands = top_k.plan_bands(
        index_blocks, query_blocks, n_codes, 200
    )
    assert (
        index_bands * query_bands >= 200 and n_codes / query_bands <= top_k.BAND_CODES
    )
    n_replicas = index_blocks * query_bands + query_blocks * index_bands
    assert n_replicas < index_blocks * query_blocks / 10


def test_search_query_matches_sql(spark, large_data):
    result = queries.nearest_vectors(spark, large_data)
    assert_matches_sql(result, duckdb_sql.NEAREST_VECTORS_SQL, large_data)
