"""Test sketch error bounds and column profile counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyglass.operators.profiling import profile_columns
from tallyglass.operators.sketches import (
    approx_distinct,
    heavy_hitters,
    with_approx_tiles,
)
from tests.comparison import assert_rows
from tests.frames import make_df


def test_approx_distinct_is_within_tolerance_across_cardinalities(spark):
    id_col = F.col("id")
    df = spark.range(1, 400_000).select(F.length(id_col).alias("digits"), id_col)
    estimates = dict(
        df.union(df).groupBy("digits").agg(approx_distinct("id")).collect()
    )
    exact_counts = {1: 9, 2: 90, 3: 900, 4: 9000, 5: 90_000, 6: 300_000}
    assert estimates == pytest.approx(exact_counts, rel=0.03)
    assert df.agg(approx_distinct(F.when(id_col < 0, id_col))).first()[0] == 0


def test_approx_tiles_are_ordered_and_balanced(spark):
    df = spark.range(40_001).select(
        F.when(F.col("id") > 0, F.col("id") % 10_000).alias("v")
    )
    tiled_rows = with_approx_tiles(df, "v", 4).collect()
    assert Counter(row.tile for row in tiled_rows) == pytest.approx(
        {**dict.fromkeys(range(1, 5), 10_000), None: 1}, rel=0.005
    )
    tiles_by_value = [
        tile
        for _, tile in sorted({row for row in tiled_rows if row.tile}, reverse=True)
    ]
    assert len(tiles_by_value) == 10_000
    assert tiles_by_value == sorted(tiles_by_value)


def test_heavy_hitters_are_found_among_many_rare_keys(spark):
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, -1).when(id_col < 450, -2).when(id_col > 29_700, -3)
    df = spark.range(0, 30_000, numPartitions=9).select(
        key.otherwise(id_col).alias("k")
    )
    with_nulls_df = df.union(spark.range(50_000).select(F.lit(None)))
    assert_rows(heavy_hitters(with_nulls_df, "k", 0.01), [(-1, 10_000), (-2, 300)])


def test_profile_counts_nan_as_null_and_empty_string_as_non_null(spark):
    rows = [(0.0, ""), (-0.0, "\\N"), (math.nan, None), (None, "")]
    profile_df = profile_columns(
        make_df(spark, "`a.b` double, t string", rows), count_distinct=True
    )
    assert_rows(
        profile_df, [("a.b", 1, "double", 4, 2, 1), ("t", 2, "string", 4, 1, 2)]
    )
