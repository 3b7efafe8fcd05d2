"""Audio feature analysis: correlations with streams, z-scores and outlier trimming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.aggregates import pearson
from tallyglass.operators.scaling import compute_scales
from tallyglass.operators.skew import salted_sort
from tallyglass.operators.trimming import trim_outliers

# Maps each feature's short name, used in output columns, to its source column.
ALL_FEATURES = {
    "bpm": "bpm",
    "energy": "energy_percent",
    "danceability": "danceability_percent",
    "valence": "valence_percent",
    "acousticness": "acousticness_percent",
    "liveness": "liveness_percent",
    "instrumentalness": "instrumentalness_percent",
    "speechiness": "speechiness_percent",
}
SOUND_FEATURES = {
    name: column for name, column in ALL_FEATURES.items() if name != "speechiness"
}
SCORED_FEATURES = (
    "bpm",
    "energy",
    "danceability",
    "valence",
    "instrumentalness",
    "liveness",
    "speechiness",
)


def feature_correlations(tracks: DataFrame) -> DataFrame:
    """Return one row of Pearson correlations between each audio feature and streams.

    Nulls are excluded pairwise.
    """
    correlations = (
        pearson(column, "streams").alias(f"{name}_stream_correlation")
        for name, column in SOUND_FEATURES.items()
    )
    return tracks.agg(*correlations).withColumnRenamed(
        "acousticness_stream_correlation", "acoustic_stream_correlation"
    )


def feature_zscores(tracks: DataFrame) -> DataFrame:
    """Compute absolute z-scores over tracks with all scored features, by ascending streams."""
    feature_cols = [ALL_FEATURES[name] for name in SCORED_FEATURES]
    complete_tracks = tracks.dropna(subset=feature_cols)
    scales = compute_scales(complete_tracks, feature_cols)
    zscores = (
        F.abs(scales[column].zscore()).alias(f"{name}_abs_zscore")
        for name, column in zip(SCORED_FEATURES, feature_cols)
    )
    percent_cols = (column for column in feature_cols if column != "bpm")
    output_cols = (
        "track_id",
        "track_name",
        "artist_name",
        "bpm",
        "streams",
        *percent_cols,
    )
    return salted_sort(
        complete_tracks.select(*output_cols, *zscores), F.asc_nulls_last("streams")
    )


def new_release_zscores(tracks: DataFrame, first_new_year: int = 2023) -> DataFrame:
    """Compute z-scores for new releases, using the back catalogue as the baseline.

    New releases are excluded from the baseline so they do not affect each other's scores.
    """
    metric_cols = {"bpm": "bpm", "energy": "energy_percent", "streams": "streams"}
    is_new = F.col("released_year") >= first_new_year
    baseline = compute_scales(tracks.filter(~is_new), list(metric_cols.values()))
    return tracks.filter(is_new).select(
        "track_id",
        *(
            baseline[col].zscore().alias(f"z_score_{name}")
            for name, col in metric_cols.items()
        ),
    )


def trimmed_feature_ranges(tracks: DataFrame, num_stddevs: float = 3) -> DataFrame:
    """Return each feature's range after iteratively removing outliers, including masked ones."""
    trimmed_stats = trim_outliers(tracks, list(ALL_FEATURES.values()), num_stddevs)
    return trimmed_stats.withColumnsRenamed(
        {"column_name": "feature", "steps": "rounds"}
    )
