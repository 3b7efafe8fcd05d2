"""Video study queries over a data directory. Jobs write to a new path in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.functions.columns import to_bigint_or_fail
from tallyglass.operators.contingency import expected_counts
from tallyglass.plans.video import (
    creators,
    engagement,
    jobs,
    models,
    performance,
    significance,
)
from tallyglass.session import generate_output_path
from tallyglass.sources.tables import read_table


def engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full engagement study and return the ``verified_engagement`` report."""
    return jobs.run_engagement_study(
        spark, data_dir, generate_output_path(spark, "video-engagement")
    )


def scores_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scored videos as CSV and read the export back."""
    return jobs.export_scores(
        spark, data_dir, generate_output_path(spark, "video-scores")
    )


def performance_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the high- and low-performing cohorts and summarise each one."""
    return jobs.build_cohorts(
        spark, data_dir, generate_output_path(spark, "video-cohorts")
    )


def caption_tone_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise engagement and agreement with the annotated sentiment, by caption tone."""
    return jobs.summarise_tones(
        spark, data_dir, generate_output_path(spark, "video-tone")
    )


def tone_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether computed caption tone is associated with high performance."""
    return jobs.run_tone_study(
        spark, data_dir, generate_output_path(spark, "video-tone-study")
    )


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full distribution of views, likes, shares and comments."""
    return engagement.metric_histograms(_read_videos(spark, data_dir))


def length_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's length category and metrics."""
    return engagement.length_segments(_read_videos(spark, data_dir))


def engagement_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every video high or low on each metric."""
    return engagement.engagement_labels(_read_videos(spark, data_dir))


def verified_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-view and low-view videos by verification status."""
    return engagement.verified_engagement(_read_videos(spark, data_dir))


def high_on_any_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos in the top quartile of at least one metric, by verification status."""
    return engagement.high_on_any_metric(_read_videos(spark, data_dir))


def approx_engagement_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each metric."""
    return engagement.approx_thresholds(_read_videos(spark, data_dir))


def engagement_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metric means and medians by content type, verification, sentiment and length."""
    return engagement.engagement_by_segment(_read_videos(spark, data_dir))


def engagement_rate_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise videos by decile of reactions per view."""
    return engagement.engagement_rate_deciles(_read_videos(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of likes, shares and comments with views."""
    return engagement.metric_correlations(_read_videos(spark, data_dir))


def correlation_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the correlations with views, clustered by creator."""
    return significance.bootstrap_reaction_correlations(_read_videos(spark, data_dir))


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation of likes, shares and comments with views."""
    return engagement.rank_correlations(_read_videos(spark, data_dir))


def rank_within_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's view rank, percent rank and quartile among its creator's videos."""
    return creators.rank_within_creator(_read_videos(spark, data_dir))


def creator_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view count quartiles per creator."""
    return creators.creator_percentiles(_read_videos(spark, data_dir))


def creator_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos with view counts well above their creator's mean."""
    return creators.find_breakout_videos(_read_videos(spark, data_dir))


def approx_dominant_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find creators with enough videos to skew the statistics."""
    return creators.dominant_creators(_read_videos(spark, data_dir))


def length_rank_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of view ranks per length category; an error if one outgrows 64 bits."""
    counts = significance.count_videos_by_length_and_views(
        _read_videos(spark, data_dir)
    )
    rank_sums = significance.length_rank_sums(counts)
    return rank_sums.withColumn("sum_of_ranks", to_bigint_or_fail("sum_of_ranks"))


def length_kruskal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kruskal-Wallis test of views across length categories."""
    counts = significance.count_videos_by_length_and_views(
        _read_videos(spark, data_dir)
    )
    return significance.length_kruskal(counts)


def segment_kruskal_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kruskal-Wallis test for each attribute and metric pair."""
    return significance.segment_kruskal_screen(_read_videos(spark, data_dir))


def verified_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare verified and unverified accounts on each metric with a Mann-Whitney U test."""
    return significance.verified_mann_whitney(_read_videos(spark, data_dir))


def verified_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate verified accounts' Hodges-Lehmann shift per metric, with a confidence interval."""
    return significance.estimate_verified_shift(_read_videos(spark, data_dir))


def verified_content_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether verification status and content type are independent."""
    return significance.verified_content_chi_square(_read_videos(spark, data_dir))


def performance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's composite score and flag the top quartile."""
    return performance.performance_scores(_read_videos(spark, data_dir))


def sentiment_expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected counts by sentiment and performance flag."""
    scored = performance.score_videos(_read_videos(spark, data_dir))
    return expected_counts(performance.performance_contingency_cells(scored))


def sentiment_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether sentiment and high performance are independent."""
    scored = performance.score_videos(_read_videos(spark, data_dir))
    return performance.independence(performance.performance_contingency_cells(scored))


def sentiment_exact_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test sentiment against high performance overall and per creator; valid for sparse tables."""
    return performance.sentiment_exact_tests(_read_videos(spark, data_dir))


def caption_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each caption's tone using the sentiment lexicon."""
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    return performance.caption_sentiment(_read_videos(spark, data_dir), lexicon)


def high_views_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout video's probability of reaching the top quartile of views."""
    return models.predict_high_views(_read_videos(spark, data_dir))


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment labels for new and unlabelled videos."""
    return models.classify_sentiment(_read_videos(spark, data_dir))


def _read_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "videos")
