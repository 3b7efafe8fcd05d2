"""Batch jobs for the music study. Rerunning a job overwrites its reports in ``output_dir``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.bands import map_codes_to_labels
from tallyglass.operators.profiling import profile_columns
from tallyglass.operators.skew import salted_sort
from tallyglass.plans.music import features, models, performance, tempo
from tallyglass.sources.csv import read_csv
from tallyglass.sources.tables import read_checked_tables, write_reports, write_table

# Default titles for the picked_tracks report.
PICKED_TITLES = (
    "Velmorique",
    "Tin Orchardry",
    "Quillfira",
    "ZUNDRAVO - Remix",
    'Who Hid "Mossvane"?',
    "Brûlewind",
)


def run_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    titles: Sequence[str] = PICKED_TITLES,
) -> DataFrame:
    """Write all study reports and return the z-scores for the selected titles."""
    (tracks,) = read_checked_tables(spark, data_dir, "tracks")
    report_builders = {
        "streams_by_tempo": partial(tempo.streams_by_tempo, tracks),
        "feature_correlations": partial(features.feature_correlations, tracks),
        "quartile_profile": partial(performance.quartile_profile, tracks),
        "artist_versatility": partial(tempo.artist_versatility, tracks),
        "feature_zscores": partial(features.feature_zscores, tracks),
        "picked_tracks": partial(tempo.picked_tracks, tracks, titles),
    }
    reports = write_reports(spark, output_dir, report_builders)
    return salted_sort(reports["picked_tracks"], F.asc_nulls_last("bpm"))


def build_segments(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Cluster tracks, write them and the segment profiles, and return the segment assignments."""
    (tracks,) = read_checked_tables(spark, data_dir, "tracks")
    segmented_tracks = write_table(
        models.segment_tracks(tracks), output_dir, "segmented_tracks"
    )
    write_table(
        models.segment_profiles(segmented_tracks), output_dir, "segment_profiles"
    )
    return segmented_tracks.select("track_id", "segment")


def ingest_csv(
    spark: SparkSession, csv_path: str, output_dir: str, split: bool | None = None
) -> DataFrame:
    """Load a CSV export into the tracks table with schema inference and return a column profile.

    Each column is inferred as 'integer', 'number' or 'text'. Nulls and empty strings count as
    missing. Large files are split across tasks even if they contain multiline values; set ``split``
    to force or disable splitting.
    """
    raw_tracks = read_csv(spark, csv_path, split=split)
    tracks = write_table(raw_tracks, output_dir, "tracks.parquet")
    kind = map_codes_to_labels(
        "data_type", {"bigint": "integer", "double": "number", "string": "text"}
    )
    return profile_columns(tracks.replace("", None)).select(
        "column_name",
        "column_position",
        kind.alias("inferred_kind"),
        "row_count",
        F.col("null_count").alias("missing_count"),
    )
