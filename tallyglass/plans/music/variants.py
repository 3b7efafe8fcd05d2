"""Fuzzy title matching to group variants of a song, such as remixes and live versions."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import or_zero, sum_or_zero
from tallyglass.functions.text import normalize_text, words
from tallyglass.operators.similarity import similar_set_groups
from tallyglass.operators.skew import salted_join
from tallyglass.sources.tables import stage

TITLE_SIMILARITY_THRESHOLD = Fraction(2, 3)


def title_variant_groups(
    tracks: DataFrame, threshold: Fraction = TITLE_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Group distinct tracks into connected components by title similarity.

    Two tracks are linked if they have the same artist and the Jaccard similarity of their title
    words is at least ``threshold``. Matching ignores case, Unicode form, title punctuation and word
    order, and spaces around the artist name. Each row has the track's link count and its group's
    ID (the smallest ``track_id``), size and total streams.
    """
    distinct_tracks = tracks.select(
        "track_id", "streams", "artist_name", "track_name"
    ).distinct()
    artist = F.trim(normalize_text("artist_name"))
    title_words = words(normalize_text("track_name"))
    match_cols = artist.alias("artist"), title_words.alias("words")
    normalized_tracks = stage(
        distinct_tracks.select("track_id", "streams", *match_cols)
    )
    components = similar_set_groups(
        normalized_tracks, "track_id", "artist", "words", threshold
    )
    track_groups = stage(components.drop("artist", "words"))

    aggs = F.count("*").alias("size"), sum_or_zero("streams").alias("total")
    group_totals = (
        track_groups.filter(F.col("link_count") > 0).groupBy("group_id").agg(*aggs)
    )
    return salted_join(track_groups, group_totals, ["group_id"], "left").select(
        "track_id",
        "link_count",
        "group_id",
        F.coalesce("size", F.lit(1)).alias("group_size"),
        or_zero(F.coalesce("total", "streams")).alias("group_streams"),
    )
