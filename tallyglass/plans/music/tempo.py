"""Tempo analysis: streams by tempo band, artist versatility and tempo outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.bands import Band, band_number, map_codes_to_labels
from tallyglass.functions.numbers import or_zero
from tallyglass.operators.pairs import concordance
from tallyglass.operators.percentiles import percentiles
from tallyglass.operators.scaling import ColumnScale, compute_scales
from tallyglass.operators.skew import Lookup, salted_sort

# Tempo bands in beats per minute. A value on a shared boundary belongs to the slower band.
TEMPO_BANDS = (
    Band("60-80 bpm", 60, 80),
    Band("80-100 bpm", 80, 100),
    Band("100-120 bpm", 100, 120),
    Band("120-140 bpm", 120, 140),
    Band("140-160 bpm", 140, 160),
    Band("160+ bpm", 160),
)
BAND_LABELS = {number: band.label for number, band in enumerate(TEMPO_BANDS, start=1)}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def streams_by_tempo(tracks: DataFrame) -> DataFrame:
    """Compute mean streams per tempo band. Null and sub-60 bpm values default to the last band."""
    sort_order = band_number("bpm", TEMPO_BANDS, default=len(TEMPO_BANDS))
    label = map_codes_to_labels("sort_order", BAND_LABELS)
    return (
        tracks.groupBy(sort_order.alias("sort_order"))
        .agg(F.avg("streams").alias("avg_streams"))
        .select(label.alias("bpm_range"), "avg_streams", "sort_order")
        .orderBy("sort_order")
    )


def stream_spread(tracks: DataFrame) -> DataFrame:
    """Compute stream statistics and the count of overall top-quartile tracks per tempo band.

    The bands are a small fixed set, so they are pivoted to columns to get quartiles without a sort.
    """
    streams, band = F.col("streams"), F.col("band")
    df = tracks.select(
        streams, band_number("bpm", TEMPO_BANDS, 0).alias("band")
    ).dropna()
    band_cols = {
        f"band_{number}": F.when(band == number, streams)
        for number in (0, *BAND_LABELS)
    }
    stats = percentiles(
        df.withColumns(band_cols), ["streams", *band_cols], [*QUARTILES.values()]
    )

    def get_band_quartile(index: int) -> Column:
        return F.array(
            *(F.lit(stats[column][index]).cast("double") for column in band_cols)
        )[band]

    return (
        df.groupBy("band")
        .agg(
            map_codes_to_labels(band, BAND_LABELS).alias("bpm_range"),
            F.count("*").alias("track_count"),
            F.avg(streams).alias("avg_streams"),
            F.stddev_samp(streams).alias("stddev_streams"),
            *(
                get_band_quartile(index).alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            F.count_if(streams > stats["streams"][-1]).alias("top_quarter_count"),
        )
        .drop("band")
    )


def artist_versatility(tracks: DataFrame) -> DataFrame:
    """Average per-artist mean streams, grouped by the artist's number of distinct tempo bands."""
    artists = tracks.groupBy("artist_name").agg(
        _count_distinct_bands(), F.avg("streams").alias("streams")
    )
    return artists.groupBy("bpm_bucket_count").agg(
        F.avg("streams").alias("avg_streams")
    )


def tempo_outliers(tracks: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Return tracks whose absolute bpm z-score exceeds ``threshold``, with artist band counts."""
    scales = compute_scales(tracks, ["bpm", "streams"])
    outliers = tracks.filter(scales["bpm"].is_outlier(threshold))
    return _with_zscores_and_band_count(
        outliers, tracks, ["track_id"], [scales["bpm"], scales["streams"]]
    )


def picked_tracks(tracks: DataFrame, titles: Sequence[str]) -> DataFrame:
    """Compute z-scores for the given titles against the full catalogue, sorted by tempo.

    Tracks with a null artist are excluded from the result.
    """
    scales = compute_scales(tracks, ["streams", "bpm"])
    selected_df = tracks.filter(
        F.col("track_name").isin(*titles) & F.col("artist_name").isNotNull()
    )
    artist_lookup = Lookup.of(
        selected_df.select("artist_name").distinct(), ["artist_name"]
    )
    artist_tracks = artist_lookup.join_to(tracks, "left_semi")
    scored_df = _with_zscores_and_band_count(
        selected_df, artist_tracks, [], [scales["streams"], scales["bpm"]]
    )
    return salted_sort(scored_df, F.asc_nulls_last("bpm"))


def artist_tempo_concordance(tracks: DataFrame) -> DataFrame:
    """Compute Kendall's tau-a between tempo and streams over each artist's distinct tracks."""
    distinct_tracks = (
        tracks.select("track_id", "artist_name", "bpm", "streams").dropna().distinct()
    )
    track_count = F.col("row_count")
    pair_count = F.shiftright(track_count * (track_count - 1), 1)
    return (
        concordance(distinct_tracks, ["artist_name"], "bpm", "streams")
        .filter(track_count > 1)
        .select(
            "artist_name",
            track_count.alias("track_count"),
            pair_count.alias("pair_count"),
            F.col("concordant").alias("faster_wins"),
            F.col("discordant").alias("slower_wins"),
            ((F.col("concordant") - F.col("discordant")) / pair_count).alias(
                "concordance"
            ),
        )
    )


def _count_distinct_bands() -> Column:
    """Count the distinct tempo bands in a group, using a bitmask to avoid a second shuffle."""
    band_mask = F.call_function("shiftleft", F.lit(1), band_number("bpm", TEMPO_BANDS))
    return (
        or_zero(F.bit_count(F.bit_or(band_mask)))
        .cast("bigint")
        .alias("bpm_bucket_count")
    )


def _with_zscores_and_band_count(
    tracks: DataFrame,
    catalogue: DataFrame,
    id_cols: Sequence[str],
    scales: Sequence[ColumnScale],
) -> DataFrame:
    output_cols = [*id_cols, "artist_name", "track_name", "bpm", "streams"]
    band_counts = Lookup.of(
        catalogue.groupBy("artist_name").agg(_count_distinct_bands()), ["artist_name"]
    )
    return band_counts.join_to(tracks.select(output_cols), "left").select(
        *output_cols,
        "bpm_bucket_count",
        *(scale.zscore().alias(f"z_score_{scale.column}") for scale in scales),
    )
