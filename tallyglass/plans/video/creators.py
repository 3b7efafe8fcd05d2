"""Per-creator video statistics. The data may be heavily skewed towards a single creator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.aggregates import varies
from tallyglass.operators.percentiles import percentiles_by_group
from tallyglass.operators.ranking import percent_rank, tile, with_ranks
from tallyglass.operators.sketches import heavy_hitters
from tallyglass.operators.skew import Lookup
from tallyglass.plans.video.metrics import VIEWS

CREATOR_KEYS = ["creator_id"]


def rank_within_creator(videos: DataFrame) -> DataFrame:
    """Compute each distinct video's rank, percent rank and quartile by views, per creator."""
    deduped = _select_non_null_views(videos).distinct()
    return with_ranks(
        deduped, VIEWS, by=CREATOR_KEYS, descending=True, tiebreak=["video_id"]
    ).select(
        "video_id",
        "creator_id",
        F.col("rank").alias("view_rank"),
        percent_rank().alias("view_percent_rank"),
        tile(4).alias("view_quartile"),
    )


def creator_percentiles(videos: DataFrame) -> DataFrame:
    """Compute exact quartiles of views over each creator's distinct videos."""
    views = _select_non_null_views(videos).distinct().drop("video_id")
    quartiles = percentiles_by_group(
        views, CREATOR_KEYS, VIEWS, {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    return quartiles.withColumnRenamed("value_count", "video_count")


def find_breakout_videos(
    videos: DataFrame, threshold: float = 1.5, min_videos: int = 10
) -> DataFrame:
    """Return distinct videos whose per-creator z-score for views exceeds ``threshold``.

    Creators with fewer than ``min_videos`` videos lack a reliable baseline and are excluded.
    """
    video_views = _select_non_null_views(videos)
    creator_stats = (
        video_views.distinct()
        .groupBy(CREATOR_KEYS)
        .agg(
            F.avg(VIEWS).alias("creator_mean"),
            F.when(
                varies(VIEWS) & (F.count("*") >= min_videos), F.stddev_samp(VIEWS)
            ).alias("sd"),
        )
        .dropna()
    )
    z_score = F.try_divide(F.col(VIEWS) - F.col("creator_mean"), "sd")
    return (
        Lookup.of(creator_stats, CREATOR_KEYS)
        .join_to(video_views)
        .select(*video_views.columns, "creator_mean", z_score.alias("z_score"))
        .filter(F.col("z_score") > threshold)
        .distinct()
    )


def dominant_creators(videos: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find creators with at least ``min_share`` of all rows, who can skew the statistics."""
    return heavy_hitters(videos, "creator_id", min_share).toDF(
        "creator_id", "estimated_videos"
    )


def _select_non_null_views(videos: DataFrame) -> DataFrame:
    return videos.select("video_id", "creator_id", VIEWS).dropna()
