"""Engagement totals and performance flags over a stream of videos."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.dates import start_of_day_literal
from tallyglass.functions.numbers import sum_or_zero
from tallyglass.operators.scoring import Scorer
from tallyglass.plans.video.metrics import (
    COUNT_COLUMNS,
    LENGTH_CATEGORY,
    METRICS,
    length_category,
)
from tallyglass.plans.video.performance import fit_deduplicated_scorer, score_videos
from tallyglass.session import cut_lineage
from tallyglass.sources.batches import Batch, read_batches, write_batch
from tallyglass.sources.files import Folder
from tallyglass.sources.merged import MergedTable
from tallyglass.streaming.runner import LiveTable, deduplicate_stream, start_merge_query

BASELINE_END = date(2023, 7, 1)
BASELINE_FILE = "baseline.json"

DAILY_ENGAGEMENT_SCHEMA = """
    date date, video_length_category string, video_count bigint, views bigint, likes bigint,
    shares bigint, comments bigint"""
SCORES_SCHEMA = "video_id bigint, composite_score double, high_performing int"


def track_daily_engagement(
    videos: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Maintain distinct video counts and engagement totals per posting date and length category."""
    path = f"{output_dir}/daily_engagement"
    table = MergedTable(videos.sparkSession, path, DAILY_ENGAGEMENT_SCHEMA)
    dated_df = videos.dropna(subset=["posted_at"]).select(
        "video_id",
        F.col("posted_at").cast("date").alias("date"),
        length_category(),
        *(F.col(column).alias(f"{metric}s") for metric, column in METRICS.items()),
    )

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        batch_totals = _sum_daily_totals(batch_df.withColumn("video_count", F.lit(1)))
        table.merge(batch, cut_lineage(batch_totals), _sum_daily_totals)

    return LiveTable(
        start_merge_query(deduplicate_stream(dated_df), merge_batch, output_dir, every),
        table.read,
    )


def load_or_create_baseline(
    history: DataFrame, output_dir: str, baseline_end: date
) -> Scorer:
    """Return a scorer fitted on the distinct videos posted before ``baseline_end``.

    The first call computes and saves its statistics. Later calls load them, so that scores
    stay comparable across restarts even if the history changes.
    """
    folder = Folder(history.sparkSession, output_dir)
    if BASELINE_FILE not in folder.names():
        baseline_videos = history.filter(
            F.col("posted_at") < start_of_day_literal(baseline_end)
        )
        folder.publish_json(
            BASELINE_FILE, fit_deduplicated_scorer(baseline_videos).as_dict()
        )
    return Scorer.from_dict(folder.read_json(BASELINE_FILE))


def score_new_videos(
    videos: DataFrame,
    history: DataFrame,
    output_dir: str,
    every: str | None = None,
    baseline_end: date = BASELINE_END,
) -> LiveTable:
    """Score distinct videos posted from ``baseline_end`` on against the baseline and append them.

    ``history`` is a static table that must contain all earlier videos.
    """
    path = f"{output_dir}/scores"
    baseline = load_or_create_baseline(history, output_dir, baseline_end)
    new_videos = videos.filter(
        F.col("posted_at") >= start_of_day_literal(baseline_end)
    ).select("video_id", *COUNT_COLUMNS)
    scored_videos = score_videos(deduplicate_stream(new_videos), baseline)
    scores = scored_videos.select("video_id", "composite_score", "high_performing")

    def append_batch(batch: Batch, batch_df: DataFrame) -> None:
        write_batch(batch_df, path, batch.version)

    query = start_merge_query(scores, append_batch, output_dir, every)
    return LiveTable(
        query, partial(read_batches, videos.sparkSession, path, SCORES_SCHEMA)
    )


def _sum_daily_totals(totals: DataFrame) -> DataFrame:
    measures = ["video_count", *(f"{metric}s" for metric in METRICS)]
    grouped = totals.groupBy("date", LENGTH_CATEGORY)
    return grouped.agg(*(sum_or_zero(name).alias(name) for name in measures))
