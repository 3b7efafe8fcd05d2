"""Track rankings by streams and pairwise comparisons of re-releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.bands import map_codes_to_labels
from tallyglass.functions.columns import unpivot_columns
from tallyglass.operators.pairs import pairs_by_key
from tallyglass.operators.percentiles import percentiles_by_group
from tallyglass.operators.ranking import tile, with_ranks, with_tiles
from tallyglass.operators.sketches import with_approx_tiles
from tallyglass.plans.music.features import SOUND_FEATURES
from tallyglass.session import cut_lineage

# Quartile 1 contains the most streamed tracks.
QUARTILE_LABELS = {
    1: "Upper Quartile",
    2: "Second Interquartile Range",
    3: "Third Interquartile Range",
    4: "Lower Quartile",
}


def track_quartiles(tracks: DataFrame) -> DataFrame:
    """Compute each track's exact rank and quartile by streams. Ties can span quartiles."""
    track_streams = tracks.select("track_id", "streams")
    return with_ranks(
        track_streams, "streams", descending=True, tiebreak=["track_id"]
    ).select(
        *track_streams.columns,
        F.col("rank").alias("stream_rank"),
        tile(4).alias("stream_quartile"),
    )


def approx_track_quartiles(tracks: DataFrame) -> DataFrame:
    """Assign a quartile to each distinct track with non-null streams.

    Uses approximate quantile boundaries to avoid a sort.
    """
    valid_df = tracks.select("track_id", "streams").dropna().distinct()
    return with_approx_tiles(valid_df, "streams", 4).withColumnRenamed(
        "tile", "stream_quartile"
    )


def quartile_profile(tracks: DataFrame) -> DataFrame:
    """Compute mean audio features and streams per stream quartile, top quartile first."""
    metric_cols = {**SOUND_FEATURES, "streams": "streams"}
    track_metrics = tracks.select("track_id", *metric_cols.values())
    return (
        with_tiles(track_metrics, "streams", 4, descending=True, tiebreak=["track_id"])
        .groupBy("tile")
        .agg(
            map_codes_to_labels("tile", QUARTILE_LABELS).alias("stream_bucket"),
            *(
                F.avg(column).alias(f"avg_{name}")
                for name, column in metric_cols.items()
            ),
        )
        .orderBy("tile")
        .drop("tile")
    )


def quartile_feature_spread(tracks: DataFrame) -> DataFrame:
    """Compute the mean, variance and exact quartiles of each audio feature per stream quartile.

    Tracks are pre-aggregated to counts by quartile, feature and value.
    """
    features = list(SOUND_FEATURES.values())
    keys = ["stream_quartile", "feature"]
    track_metrics = tracks.select("track_id", "streams", *features)
    unpivot_expr = unpivot_columns(
        {name: name for name in features}, "feature", "value"
    )
    counts = cut_lineage(
        with_tiles(track_metrics, "streams", 4, descending=True, tiebreak=["track_id"])
        .select(F.col("tile").alias("stream_quartile"), unpivot_expr)
        .groupBy(*keys, "value")
        .count()
    )
    value = F.col("value").cast("double")
    weight = F.when(value.isNotNull(), F.col("count"))
    means = counts.groupBy(keys).agg(
        (F.sum(weight * value) / F.sum(weight)).alias("mean")
    )
    variance = F.try_divide(
        F.sum(weight * F.pow(value - F.col("mean"), 2)), F.sum(weight) - 1
    )
    moments = {"mean": F.max("mean"), "variance": variance, "stddev": F.sqrt(variance)}
    aggs = [moment.alias(f"{name}_value") for name, moment in moments.items()]
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    joined_df = counts.join(F.broadcast(means), keys)
    stats = percentiles_by_group(
        joined_df, keys, "value", quantiles, weight="count", also=aggs
    )
    return stats.select(*stats.drop(*quantiles).columns, *quantiles)


def same_title_pairs(tracks: DataFrame) -> DataFrame:
    """Pair tracks by artist and title, with bpm and stream differences (second minus first)."""
    keys = ["artist_name", "track_name"]
    pairs = pairs_by_key(
        tracks.select(*keys, "track_id", "bpm", "streams"), keys, "track_id"
    )
    first, second = F.col("first"), F.col("second")
    return pairs.select(
        first["track_id"].alias("first_track_id"),
        second["track_id"].alias("second_track_id"),
        *keys,
        *(
            (second[name] - first[name]).alias(f"{name}_difference")
            for name in ("bpm", "streams")
        ),
    )
