"""Statistical significance tests for engagement differences between video segments."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import unpivot_columns
from tallyglass.functions.numbers import sum_or_zero
from tallyglass.operators.bootstrap import correlation_intervals
from tallyglass.operators.contingency import chi_square_test, count_cells
from tallyglass.operators.rank_tests import kruskal_wallis, mann_whitney, rank_sums
from tallyglass.operators.shift import hodges_lehmann
from tallyglass.plans.video.metrics import (
    ATTRIBUTES,
    COUNT_COLUMNS,
    LENGTH_CATEGORY,
    METRICS,
    REACTIONS,
    VIEWS,
    explode_metrics,
    length_category,
)
from tallyglass.sources.tables import inline_table


def count_videos_by_length_and_views(videos_df: DataFrame) -> DataFrame:
    """Count videos by length category and view count, which is sufficient to compute ranks."""
    return videos_df.groupBy(length_category(), VIEWS).count()


def length_rank_sums(counts: DataFrame) -> DataFrame:
    """Sum view ranks per length category from aggregated counts, using the minimum rank for ties.

    All videos are ranked and those with a null category get their own row, but they are excluded
    from ``total_videos``. ``sum_of_ranks`` is an exact decimal because it overflows 64 bits at
    about four billion videos.
    """
    rank_sums_df = rank_sums(counts, LENGTH_CATEGORY, VIEWS, weight="count")
    categorised_size = F.when(F.col(LENGTH_CATEGORY).isNotNull(), F.col("group_size"))
    # There are at most four rows, so it is safe to collect them into an array to attach the total.
    totals_df = rank_sums_df.agg(
        F.collect_list(F.struct(LENGTH_CATEGORY, "rank_sum", "group_size")).alias(
            "categories"
        ),
        sum_or_zero(categorised_size).alias("total_videos"),
    )
    return totals_df.select(F.inline("categories"), "total_videos").select(
        LENGTH_CATEGORY,
        F.col("rank_sum").alias("sum_of_ranks"),
        "group_size",
        "total_videos",
        (F.pow("rank_sum", 2) / F.col("group_size")).alias("rank_squared_over_size"),
    )


def length_kruskal(counts: DataFrame) -> DataFrame:
    """Run min-rank and standard Kruskal-Wallis tests of views by length on aggregated counts."""
    result_df = kruskal_wallis(counts, LENGTH_CATEGORY, VIEWS, weight="count")
    return result_df.select(
        F.col("row_count").alias("video_count"), "h_min_rank", "h", "dof", "p_value"
    )


def segment_kruskal_screen(videos_df: DataFrame) -> DataFrame:
    """Run a Kruskal-Wallis test for each attribute and metric pair. P-values are unadjusted."""
    keys = ["dimension", "metric"]
    segments = unpivot_columns(
        {name: name for name in ATTRIBUTES}, "dimension", "segment"
    )
    metrics_df = videos_df.select(*COUNT_COLUMNS, segments).select(
        "dimension", "segment", explode_metrics()
    )
    all_tests_df = inline_table(
        videos_df.sparkSession,
        list(product(ATTRIBUTES, METRICS)),
        "dimension string, metric string",
    )
    return (
        all_tests_df.join(
            kruskal_wallis(metrics_df, "segment", "value", keys), keys, "left"
        )
        .select(
            *keys,
            F.col("row_count").alias("video_count"),
            "group_count",
            "h",
            "p_value"
        )
        .fillna(0, ["video_count", "group_count"])
    )


def verified_mann_whitney(videos_df: DataFrame) -> DataFrame:
    """Run a Mann-Whitney U test per metric. z > 0 means verified accounts rank above unverified."""
    metrics_df = videos_df.select("verified_status", explode_metrics())
    results_df = mann_whitney(
        metrics_df, "verified_status", "value", "verified", "not verified", ["metric"]
    )
    all_tests_df = inline_table(
        videos_df.sparkSession, [(name,) for name in METRICS], "metric string"
    )
    return all_tests_df.join(results_df, "metric", "left").fillna(0, ["n1", "n2", "u"])


def estimate_verified_shift(videos_df: DataFrame) -> DataFrame:
    """Estimate each metric's Hodges-Lehmann shift and confidence interval for verified accounts."""
    shifts_df = hodges_lehmann(
        videos_df, METRICS, "verified_status", "verified", "not verified"
    )
    return shifts_df.withColumnRenamed("feature", "metric")


def bootstrap_reaction_correlations(videos_df: DataFrame) -> DataFrame:
    """Correlate each reaction with views, with a 95% bootstrap interval clustered by creator.

    Videos are deduplicated, and those without a creator are excluded.
    """
    deduplicated_df = videos_df.select(
        "video_id", "creator_id", *COUNT_COLUMNS
    ).distinct()
    intervals_df = correlation_intervals(
        deduplicated_df, REACTIONS, VIEWS, cluster="creator_id"
    )
    return intervals_df.withColumnsRenamed(
        {"feature": "metric", "cluster_count": "creator_count"}
    )


def verified_content_chi_square(videos_df: DataFrame) -> DataFrame:
    """Run a chi-square test of verified status against content type, a potential confounder."""
    return chi_square_test(
        count_cells(videos_df, "verified_status", "content_type")
    ).select(
        F.col("row_count").alias("video_count"),
        "dof",
        "chi2_uncorrected",
        "chi2",
        "p_value",
        "low_expected_count",
    )
