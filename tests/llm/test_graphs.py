import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyglass.llm import components, tiles
from tests.comparison import assert_rows
from tests.frames import make_df
from tests.llm.corpus import reference_connected_components


@pytest.mark.parametrize("local_step", [True, False])
def test_connected_components_of_chain_star_and_isolated_edges(
    spark, monkeypatch, local_step
):
    if not local_step:
        monkeypatch.setattr(components, "_local_stars", lambda batches: batches)
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, n) for n in range(100, 900)),
        (50, 50),
        (60, 61),
    ] * 2
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = components.connected_components(
        make_df(spark, "x long, y long", [*edges, (70, None)])
    )
    assert_rows(result, [(node, root) for node, root in roots.items() if node != root])


def count_tile_pairs(tiles_df):
    members = tiles_df.toArrow()["members"].combine_chunks()
    ids = members.flatten().field("id").to_numpy()
    pair_batches = (
        zip(ids[left], ids[right]) for left, right in tiles.pairs_in_tiles(members)
    )
    return Counter(
        tuple(sorted(pair)) for batch in pair_batches for pair in batch
    ), list(map(len, members))


def test_hot_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    df = spark.range(500).withColumn("buckets", F.array(F.lit(-1), F.col("id")))
    pair_counts, tile_sizes = count_tile_pairs(tiles.into_tiles(df, block_rows=64))
    assert pair_counts == Counter(combinations(range(500), 2))
    assert max(tile_sizes) < 3 * 64


def test_clique_is_paired_with_non_members_at_linear_cost(spark):
    df = spark.range(2000).withColumn("buckets", F.array(F.lit(0)))
    pair_counts, tile_sizes = count_tile_pairs(
        tiles.into_tiles(df, 64, clique=F.when(F.col("id") >= 5, 1))
    )
    assert all(pair_counts[a, b] == 1 for a in range(5) for b in range(a + 1, 2000))
    assert sum(tile_sizes) < 2500
