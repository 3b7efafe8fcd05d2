"""Query entry points for the music study.

Each query reads from ``data_dir``. Jobs write to a new subdirectory of the shared directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyglass.plans.music import features, jobs, models, performance, tempo, variants
from tallyglass.session import generate_output_path
from tallyglass.sources.tables import read_table


def study_job(
    spark: SparkSession, data_dir: str, titles: Sequence[str] = jobs.PICKED_TITLES
) -> DataFrame:
    """Run the full study and return the z-scores for the selected titles."""
    return jobs.run_study(
        spark, data_dir, generate_output_path(spark, "music-study"), titles
    )


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracks into up to six segments by audio features and return the assignments."""
    return jobs.build_segments(
        spark, data_dir, generate_output_path(spark, "music-segments")
    )


def streams_by_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean streams per tempo band."""
    return tempo.streams_by_tempo(_read_tracks(spark, data_dir))


def tempo_stream_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stream statistics and the count of overall top-quartile tracks per tempo band."""
    return tempo.stream_spread(_read_tracks(spark, data_dir))


def artist_versatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average per-artist mean streams, grouped by the artist's number of distinct tempo bands."""
    return tempo.artist_versatility(_read_tracks(spark, data_dir))


def tempo_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tempo outliers with their z-scores and their artist's tempo band count."""
    return tempo.tempo_outliers(_read_tracks(spark, data_dir))


def picked_tracks(
    spark: SparkSession, data_dir: str, titles: Sequence[str] = jobs.PICKED_TITLES
) -> DataFrame:
    """Compute z-scores for the given titles without running the full study."""
    return tempo.picked_tracks(_read_tracks(spark, data_dir), titles)


def artist_tempo_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concordance between tempo and streams for each artist."""
    return tempo.artist_tempo_concordance(_read_tracks(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each audio feature with streams."""
    return features.feature_correlations(_read_tracks(spark, data_dir))


def feature_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's absolute z-scores for the seven scored features."""
    return features.feature_zscores(_read_tracks(spark, data_dir))


def new_release_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for new releases, using the back catalogue as the baseline."""
    return features.new_release_zscores(_read_tracks(spark, data_dir))


def outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's range after iteratively removing outliers."""
    return features.trimmed_feature_ranges(_read_tracks(spark, data_dir))


def track_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's exact rank and quartile by streams."""
    return performance.track_quartiles(_read_tracks(spark, data_dir))


def approx_track_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track a stream quartile using approximate quantile boundaries."""
    return performance.approx_track_quartiles(_read_tracks(spark, data_dir))


def quartile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean audio features per stream quartile."""
    return performance.quartile_profile(_read_tracks(spark, data_dir))


def quartile_feature_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each audio feature per stream quartile."""
    return performance.quartile_feature_spread(_read_tracks(spark, data_dir))


def same_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tempo and streams for each pair of tracks with the same artist and title."""
    return performance.same_title_pairs(_read_tracks(spark, data_dir))


def title_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each artist's tracks by title similarity and sum the streams per group."""
    return variants.title_variant_groups(_read_tracks(spark, data_dir))


def streams_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple linear regression of ln(1 + streams) on the audio features."""
    return models.streams_regression(_read_tracks(spark, data_dir))


def _read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracks")
