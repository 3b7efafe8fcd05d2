"""Poisson bootstrap confidence intervals for correlations on clustered data.

Rows in a cluster, such as one creator's videos, are not independent, so whole clusters are
resampled. Each cluster gets a Poisson(1) weight in each draw (Chamandy et al., 2012). The weight is
derived from a hash of the cluster and the draw, so tasks need no coordination and the weight is
deterministic across retries and partitionings.

A single pass aggregates the rows into per-cluster moments, from which all draws are computed.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.numbers import clamp, or_zero
from tallyglass.session import get_shuffle_partitions
from tallyglass.sources.tables import inline_table, stage

DRAWS, MAX_DRAWS = 1000, 100_000

# The probability of a larger weight is below 1e-14.
MAX_WEIGHT = 16

# Each draw is centred on its own mean, estimated from this many of the largest clusters.
ANCHOR_CLUSTERS = 64

# Further digits would depend on Spark's floating-point summation order.
DECIMALS = 12


def correlation_intervals(
    df: DataFrame,
    features: Mapping[str, str],
    target_col: str,
    cluster: str,
    confidence: float = 0.95,
    draws: int = DRAWS,
    seed: int = 0,
) -> DataFrame:
    """Compute Pearson's r between each feature and ``target_col``, with a percentile interval.

    Each feature uses the rows where both values and ``cluster`` are non-null. Returns one row per
    feature label: ``feature``, ``pair_count``, ``cluster_count``, ``correlation``, ``ci_low`` and
    ``ci_high``. Draws where r is undefined are excluded. The interval is null if r is null or there
    are fewer than two clusters.
    """
    if not (0 < confidence < 1 and 0 < draws <= MAX_DRAWS):
        raise ValueError(
            f"confidence must lie between 0 and 1, and draws from 1 to {MAX_DRAWS}"
        )
    exploded = F.posexplode(F.array(*features.values())).alias("number", "x")
    pairs = df.select(
        F.col(cluster).alias("cluster"), F.col(target_col).alias("y"), exploded
    )
    clusters = stage(pairs.dropna().groupBy("number", "cluster").agg(*_moments()))

    is_original, r = F.col("draw") == 0, F.col("r")
    stat_cols = "pair_count", "cluster_count", "r"
    original_stats = [
        F.max(F.when(is_original, F.col(name))).alias(name) for name in stat_cols
    ]
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    intervals = (
        _correlate_draws(clusters, draws, seed)
        .groupBy("number")
        .agg(
            *original_stats,
            F.percentile(F.when(~is_original, r), quantiles).alias("ends"),
        )
    )
    ci_bounds = F.when(r.isNotNull() & (F.col("cluster_count") > 1), F.col("ends"))
    results = {"correlation": r, "ci_low": ci_bounds[0], "ci_high": ci_bounds[1]}
    labels = inline_table(
        df.sparkSession, [*enumerate(features)], "number int, feature string"
    )
    return labels.join(intervals, "number", "left").select(
        "feature",
        *(or_zero(name).alias(name) for name in stat_cols[:2]),
        *(F.round(value, DECIMALS).alias(name) for name, value in results.items()),
    )


def poisson_weight(*keys: Column | str) -> Column:
    """Return a deterministic Poisson(1) weight derived from a hash of ``keys``."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(MAX_WEIGHT))
    key_hash, weight = F.xxhash64(*keys), F
    for k, cumulative_prob in enumerate(cdf):
        weight = weight.when(key_hash < int(cumulative_prob * 2**64) - 2**63, k)
    return weight.otherwise(MAX_WEIGHT)


def _moments() -> list[Column]:
    """Return aggregates for a cluster's count, means, min, max and population covariances."""
    moments = {
        "n": F.count("*"),
        **{a + b: F.covar_pop(a, b) for a, b in ("xx", "xy", "yy")},
    }
    for axis in "xy":
        moments |= {
            axis: F.avg(axis),
            f"{axis}_min": F.min(axis),
            f"{axis}_max": F.max(axis),
        }
    return [moment.alias(name) for name, moment in moments.items()]


def _resample(clusters: DataFrame, draws: int, seed: int) -> DataFrame:
    """Resample clusters per ``draw``, scaling ``n`` by the weight. Draw 0 is the original data."""
    weight = F.when(F.col("draw") == 0, 1).otherwise(
        poisson_weight("cluster_hash", "draw")
    )
    return (
        clusters.withColumn("cluster_hash", F.xxhash64(F.lit(seed), "cluster"))
        .withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws))))
        .withColumn("n", F.col("n") * weight)
        .filter(F.col("n") > 0)
    )


def _correlate_draws(clusters: DataFrame, draws: int, seed: int) -> DataFrame:
    """Compute the correlation ``r`` for each feature and draw.

    A centre shared by all draws would cause catastrophic cancellation in draws that omit an extreme
    outlier. Per-draw centres are broadcast instead, at two values per feature and draw.
    """
    keys = ["number", "draw"]

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("n") * value) / F.sum("n")

    size_rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("n"), "cluster")
    )
    top_clusters = clusters.withColumn("place", size_rank).filter(
        F.col("place") <= ANCHOR_CLUSTERS
    )
    means = (weighted_mean(F.col(axis)).alias(f"{axis}_centre") for axis in "xy")
    centres = _resample(top_clusters, draws, seed).groupBy(keys).agg(*means)

    def covariance(a: str, b: str) -> Column:
        da, db = (F.col(axis) - or_zero(f"{axis}_centre") for axis in (a, b))
        return weighted_mean(F.col(a + b) + da * db) - weighted_mean(
            da
        ) * weighted_mean(db)

    r = F.try_divide(
        covariance("x", "y"), F.sqrt(covariance("x", "x") * covariance("y", "y"))
    )
    x_varies, y_varies = (F.min(f"{axis}_min") < F.max(f"{axis}_max") for axis in "xy")
    repartitioned = clusters.repartition(
        get_shuffle_partitions(clusters.sparkSession), "cluster"
    )
    return (
        _resample(repartitioned, draws, seed)
        .join(F.broadcast(centres), keys, "left")
        .groupBy(keys)
        .agg(
            F.sum("n").alias("pair_count"),
            F.count("*").alias("cluster_count"),
            F.when(x_varies & y_varies, clamp(r, -1.0, 1.0)).alias("r"),
        )
    )
