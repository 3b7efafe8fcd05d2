"""Approximate aggregates from fixed-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName

# Maximum rank error of an approximate percentile, as a fraction of the value count.
RANK_ERROR = 0.0002

# HyperLogLog uses 2^15 registers, for a standard error of 0.6 percent.
REGISTER_BITS = 15

MAX_PARTIAL_SKETCHES = 4096


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count for a global sketch, since one task merges all partial sketches."""
    return df.coalesce(MAX_PARTIAL_SKETCHES)


def approx_distinct(column: ColumnOrName) -> Column:
    """Estimate the distinct non-null count with HyperLogLog; exact at low cardinality."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, REGISTER_BITS))


def approx_percentiles(column: ColumnOrName, quantiles: Sequence[float]) -> Column:
    """Estimate an array of percentiles from a single sketch, which keeps them monotonic."""
    return F.percentile_approx(column, list(quantiles), round(1 / RANK_ERROR))


def with_approx_tiles(df: DataFrame, column: str, num_tiles: int) -> DataFrame:
    """Add an approximate quantile bucket, ``tile``: 1 for the largest values, null for nulls.

    Equal values share a tile, so many ties produce uneven tile sizes.
    """
    quantiles = [index / num_tiles for index in range(1, num_tiles)]
    boundaries = (
        limit_sketch_partitions(df).agg(approx_percentiles(column, quantiles)).scalar()
    )
    num_boundaries_above = F.size(
        F.filter("_cuts", lambda boundary: boundary > F.col(column))
    )
    tile = F.when(F.col(column).isNotNull(), num_boundaries_above + 1)
    return df.withColumn("_cuts", boundaries).select(*df.columns, tile.alias("tile"))


def heavy_hitters(df: DataFrame, key: str, min_support: float) -> DataFrame:
    """Return keys found in at least ``min_support`` of the non-null-key rows, with their ``count``.

    A frequent-items sketch yields at most ``2 / min_support`` candidates with no false negatives
    (Karp, Shenker and Papadimitriou, 2003). Only candidates are counted, so the shuffle does not
    grow with key cardinality.
    """
    keys = df.dropna(subset=[key]).select(key, F.xxhash64(key).alias("_hash"))
    candidates = (
        limit_sketch_partitions(keys)
        .stat.freqItems(["_hash"], min_support / 2)
        .first()[0]
    )
    is_candidate = f"_hash IN ({', '.join(map(str, candidates)) or 'NULL'})"
    counts = keys.filter(is_candidate).groupBy(key).count()
    return counts.filter(
        F.col("count") >= min_support * keys.agg(F.count("*")).scalar()
    )
