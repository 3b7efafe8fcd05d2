"""Engagement distributions and top-quartile labels for videos."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.columns import unpivot_columns
from tallyglass.functions.numbers import row_sum
from tallyglass.operators import correlation
from tallyglass.operators.percentiles import percentiles_by_group
from tallyglass.operators.profiling import value_histograms
from tallyglass.operators.ranking import with_tiles
from tallyglass.operators.scoring import Thresholds
from tallyglass.operators.sketches import approx_percentiles, limit_sketch_partitions
from tallyglass.operators.skew import salted_sort
from tallyglass.plans.video.metrics import (
    ATTRIBUTES,
    COUNT_COLUMNS,
    HIGH_PERCENTILE,
    LENGTH_CATEGORY,
    METRICS,
    REACTIONS,
    VIEWS,
    explode_metrics,
    length_category,
)
from tallyglass.sources.tables import inline_table


def high_thresholds(
    videos: DataFrame, columns: Sequence[str] = COUNT_COLUMNS
) -> Thresholds:
    """Compute the top-quartile threshold for each metric column."""
    return Thresholds.fit(videos, columns, HIGH_PERCENTILE)


def threshold_table(spark: SparkSession, thresholds: Thresholds) -> DataFrame:
    """Return the thresholds as a DataFrame with one row per metric."""
    rows = [(metric, thresholds.values[column]) for metric, column in METRICS.items()]
    return inline_table(spark, rows, "metric string, threshold double")


def metric_histograms(videos: DataFrame) -> DataFrame:
    """Count videos per distinct value of each metric, including null."""
    histograms = value_histograms(videos, METRICS).toDF(
        "metric", "metric_value", "video_count"
    )
    return histograms.orderBy("metric", F.asc_nulls_last("metric_value"))


def length_segments(videos: DataFrame) -> DataFrame:
    """Return each video's length category and metrics, sorted by category."""
    segments = videos.select("video_id", length_category(), *COUNT_COLUMNS)
    return salted_sort(segments, F.asc_nulls_last(LENGTH_CATEGORY), "video_id")


def engagement_labels(videos: DataFrame) -> DataFrame:
    """Label every video 'High' or 'Low' on each metric."""
    thresholds = high_thresholds(videos)
    labels = {
        f"{metric}_engagement": thresholds.label(col) for metric, col in METRICS.items()
    }
    return videos.withColumns(labels).select("video_id", *labels)


def verified_engagement(
    videos: DataFrame, thresholds: Thresholds | None = None
) -> DataFrame:
    """Count high-view and low-view videos by verification status."""
    thresholds = thresholds or high_thresholds(videos, [VIEWS])
    by_status = videos.groupBy(
        "verified_status", thresholds.label(VIEWS).alias("view_engagement")
    )
    return by_status.agg(F.count("*").alias("video_count"))


def high_on_any_metric(videos: DataFrame) -> DataFrame:
    """Count videos in the top quartile of at least one metric, by verification status."""
    is_high = reduce(operator.or_, map(high_thresholds(videos).is_high, COUNT_COLUMNS))
    return (
        videos.groupBy("verified_status")
        .agg(F.count("*").alias("video_count"), F.count_if(is_high).alias("high_count"))
        .withColumn("high_share", F.col("high_count") / F.col("video_count"))
    )


def approx_thresholds(
    videos: DataFrame, levels: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of each metric in a single pass."""
    quantiles = [level / 100 for level in levels]

    def build_sketch(column: str) -> Column:
        estimates = approx_percentiles(column, quantiles).cast("array<double>")
        return F.struct(
            F.count(column).alias("value_count"), estimates.alias("estimates")
        )

    sketches = {metric: build_sketch(column) for metric, column in METRICS.items()}
    by_level = {
        level: F.col("sketch.estimates")[index] for index, level in enumerate(levels)
    }
    return (
        limit_sketch_partitions(videos)
        .agg(unpivot_columns(sketches, "metric", "sketch"))
        .select("*", unpivot_columns(by_level, "percentile_level", "threshold"))
        .select("metric", "percentile_level", "sketch.value_count", "threshold")
    )


def engagement_by_segment(videos: DataFrame) -> DataFrame:
    """Compute each metric's count, mean and exact median per segment of the four dimensions."""
    dimensions = {**{name: name for name in ATTRIBUTES}, "length": length_category()}
    keys = ["dimension", "segment", "metric"]
    value_counts = (
        videos.select(
            *COUNT_COLUMNS, unpivot_columns(dimensions, "dimension", "segment")
        )
        .select("dimension", "segment", explode_metrics())
        .groupBy(*keys, "value")
        .count()
    )
    totals = [
        F.sum("count").alias("video_count"),
        F.sum(F.col("value").cast("double") * F.col("count")).alias("total"),
    ]
    summary = percentiles_by_group(
        value_counts, keys, "value", {"median_value": 0.5}, weight="count", also=totals
    )
    mean = F.try_divide("total", "value_count").alias("mean_value")
    return summary.select(*keys, "video_count", "value_count", mean, "median_value")


def engagement_rate_deciles(videos: DataFrame) -> DataFrame:
    """Summarise videos with at least one view by decile of reactions per view (1 is highest)."""
    rate = (row_sum(REACTIONS.values()) / F.col(VIEWS)).alias("rate")
    rates = videos.filter(F.col(VIEWS) > 0).select(
        "video_id", VIEWS, "video_duration_seconds", rate
    )
    return (
        with_tiles(rates, "rate", 10, descending=True, tiebreak=["video_id"])
        .groupBy(F.col("tile").alias("decile"))
        .agg(
            F.count("*").alias("video_count"),
            F.min("rate").alias("min_rate"),
            F.avg("rate").alias("mean_rate"),
            F.max("rate").alias("max_rate"),
            F.avg(VIEWS).alias("mean_views"),
            F.avg("video_duration_seconds").alias("mean_duration"),
        )
    )


def metric_correlations(videos: DataFrame) -> DataFrame:
    """Compute Pearson's r of likes, shares and comments with views."""
    correlations = correlation.correlations(videos, REACTIONS, VIEWS)
    return correlations.toDF("metric", "pair_count", "correlation")


def rank_correlations(videos: DataFrame) -> DataFrame:
    """Compute Spearman's rho of likes, shares and comments with views; robust to viral outliers."""
    correlations = correlation.rank_correlations(videos, REACTIONS, VIEWS)
    return correlations.toDF("metric", "pair_count", "rank_correlation")
