"""Test grouping by Jaccard similarity against a brute-force pairwise comparison."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyglass.operators import similarity, skew
from tallyglass.operators.overlaps import subset_count
from tallyglass.operators.similarity import similar_set_groups
from tests.comparison import assert_rows
from tests.frames import make_df


def reference_groups(rows, threshold):
    sets = {n: (block, set(items or ()) - {None}) for n, block, items in rows}

    def are_linked(a, b):
        (block_a, items_a), (block_b, items_b) = sets[a], sets[b]
        can_link = (
            a != b and block_a is not None and block_a == block_b and bool(items_a)
        )
        return can_link and len(items_a & items_b) >= threshold * len(items_a | items_b)

    links = {a: [b for b in sets if are_linked(a, b)] for a in sets}
    groups = {}
    for root in sorted(sets):
        queue = [root]
        for node in queue:
            if node not in groups:
                groups[node] = root
                queue += links[node]
    return [(n, len(links[n]), groups[n]) for n in sets]


@pytest.mark.parametrize(
    ("threshold", "subset_cost"),
    [
        (Fraction(2, 3), math.inf),
        (Fraction(2, 3), 2),
        (Fraction(2, 5), 0),
        (Fraction(2, 5), 8),
        (Fraction(1), 0),
    ],
)
def test_links_and_groups_match_brute_force(spark, monkeypatch, threshold, subset_cost):
    monkeypatch.setattr(similarity, "BLOCK_CLASSES", 8)
    monkeypatch.setattr(similarity, "SUBSET_COST", subset_cost)
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
    rng = random.Random(0)
    sets = [rng.choices(range(14), k=rng.randint(0, 9)) for _ in range(500)]
    sets = [items + [1000 + n] * (n % 3 == 0) for n, items in enumerate(sets)]
    sets += [[20, 21, 22, 23, 2000 + n] for n in range(40)]
    sets += [[30, 31, 3000 + n] for n in range(40)]
    sets += [[30, 31, 3000]] * 9 + [[1, 2]] * 250 + [None, [None], [1, None, 2]]
    ids = rng.sample(range(-5000, 5000), len(sets))
    rows = [(n, rng.choice(["a", "a", "", None]), items) for n, items in zip(ids, sets)]
    df = make_df(spark, "id long, block string, items array<int>", rows)
    result_df = similar_set_groups(df, "id", "block", "items", threshold)
    assert_rows(
        result_df.select("id", "link_count", "group_id"),
        reference_groups(rows, threshold),
    )


def test_counts_billions_of_links_without_enumerating_pairs(spark):
    title_expr = "CASE id % 3 WHEN 0 THEN 'hit' WHEN 1 THEN 'a b c take ' || id ELSE 'a b ' || id END"
    df = spark.range(120_000).select(
        "id", F.lit(0).alias("all"), F.split(F.expr(title_expr), " ")
    )
    titles_df = df.toDF("id", "all", "words")
    result_df = similar_set_groups(titles_df, "id", "all", "words", Fraction(2, 3))
    summary_df = result_df.groupBy(F.col("id") % 3, "link_count").agg(
        F.count_distinct("group_id")
    )
    assert_rows(summary_df, [(0, 39_999, 1), (1, 39_999, 1), (2, 0, 40_000)])


def test_dense_groups_of_distinct_sets_skip_pairwise_comparison(spark, monkeypatch):
    original_similar_classes = similarity.similar_classes
    compared_counts = []

    def spy(classes_df, threshold):
        compared_counts.append(classes_df.filter("NOT is_crowded").count())
        return original_similar_classes(classes_df, threshold)

    monkeypatch.setattr(similarity, "similar_classes", spy)
    grid_size = 80
    long_title = [*"abcdefghijklmnopqrstuvwxyz"]
    words_expr = f"array('my', 'song', 'live', 'night' || id div {grid_size}, 'take' || id % {grid_size})"
    dense_df = spark.range(grid_size * grid_size).selectExpr("id", words_expr)
    long_titles_df = make_df(
        spark, "id long, words array<string>", [(-1, long_title), (-2, long_title[1:])]
    )
    df = long_titles_df.union(dense_df).withColumn("all", F.lit(0))
    result_df = similar_set_groups(df, "id", "all", "words", Fraction(2, 5))
    summary_df = result_df.groupBy("group_id", "link_count").count()
    assert_rows(
        summary_df, [(0, grid_size * grid_size - 1, grid_size * grid_size), (-2, 1, 2)]
    )
    assert compared_counts == [2]


def test_subset_count_matches_binomial_sum(spark):
    shapes = [(size, shared) for size in range(1, 20) for shared in range(size + 1)]
    shapes = [(size, shared) for size, shared in shapes if 3 * shared >= 2 * size]
    classes_df = make_df(
        spark, "size int, shared array<int>", [(s, [*range(n)]) for s, n in shapes]
    )
    result_df = classes_df.select(
        "size", F.size("shared"), F.round(subset_count(Fraction(2, 3)))
    )
    counts = [
        sum(math.comb(n, j) for j in range(n + 1) if 3 * j >= 2 * s) for s, n in shapes
    ]
    assert_rows(
        result_df, [(*shape, float(count)) for shape, count in zip(shapes, counts)]
    )
