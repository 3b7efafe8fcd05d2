"""Audio feature models: linear regression of streams and k-means clustering of tracks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.regression import fit_least_squares
from tallyglass.operators.scaling import compute_scales
from tallyglass.operators.sketches import approx_distinct
from tallyglass.plans.music.features import SOUND_FEATURES
from tallyglass.sources.tables import inline_table, stage

FEATURES = list(SOUND_FEATURES.values())


def streams_regression(tracks: DataFrame) -> DataFrame:
    """Fit a multiple linear regression of ln(1 + streams) on the audio features."""
    valid_df = (
        tracks.filter(F.col("streams") >= 0)
        .select("track_id", "streams", *FEATURES)
        .dropna()
    )
    training_df = valid_df.distinct().withColumn("log_streams", F.log1p("streams"))
    fit = fit_least_squares(training_df, FEATURES, "log_streams")
    terms = {"intercept": fit.intercept, **fit.coefficients}
    return inline_table(
        tracks.sparkSession,
        [
            (term, coefficient, fit.row_count, fit.r_squared)
            for term, coefficient in terms.items()
        ],
        "term string, coefficient double, track_count bigint, r_squared double",
    )


def segment_tracks(
    tracks: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign a 1-based ``segment`` to each distinct track with no null audio features.

    Segments are k-means clusters of the standardised features; streams are not a model input.
    """
    complete_tracks = tracks.select("track_id", "streams", *FEATURES).dropna(
        subset=FEATURES
    )
    distinct_tracks = stage(complete_tracks.distinct())
    # MLlib fails if k exceeds the number of distinct points.
    k = min(
        num_segments,
        distinct_tracks.agg(approx_distinct(F.xxhash64(*FEATURES))).first()[0],
    )
    if k < 2:
        return distinct_tracks.withColumn("segment", F.lit(1))
    scales = compute_scales(distinct_tracks, FEATURES).values()
    scaled_features = F.array(*(scale.standardized() for scale in scales))
    training_df = distinct_tracks.withColumn(
        "features", array_to_vector(scaled_features)
    )
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-3).fit(training_df)
    segment = (F.col("prediction") + 1).alias("segment")
    return model.transform(training_df).select(*distinct_tracks.columns, segment)


def segment_profiles(segmented_tracks: DataFrame) -> DataFrame:
    """Compute size, mean features and mean streams per segment from :func:`segment_tracks`."""
    metric_cols = {**SOUND_FEATURES, "streams": "streams"}
    return segmented_tracks.groupBy("segment").agg(
        F.count("*").alias("track_count"),
        *(F.avg(column).alias(f"avg_{name}") for name, column in metric_cols.items()),
    )
