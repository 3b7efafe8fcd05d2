"""Engagement metrics and the attributes used to segment videos."""

from pyspark.sql import Column

from tallyglass.functions.bands import Band, band_label
from tallyglass.functions.columns import unpivot_columns

# Maps each metric name used in results to its source column.
METRICS = {
    "view": "video_view_count",
    "like": "video_like_count",
    "share": "video_share_count",
    "comment": "video_comment_count",
}
COUNT_COLUMNS = tuple(METRICS.values())
VIEWS = METRICS["view"]
REACTIONS = {name: column for name, column in METRICS.items() if column != VIEWS}

ATTRIBUTES = ("content_type", "verified_status", "sentiment")

# Length categories in seconds. Videos over 60 seconds get a null category.
LENGTH_BANDS = (
    Band("0-10 sec", high=10),
    Band("11-30 sec", 11, 30),
    Band("31-60 sec", 31, 60),
)
LENGTH_CATEGORY = "video_length_category"

# Percentile threshold for high engagement.
HIGH_PERCENTILE = 0.75


def length_category() -> Column:
    """Bucket the video duration into a length category."""
    return band_label("video_duration_seconds", LENGTH_BANDS).alias(LENGTH_CATEGORY)


def explode_metrics() -> Column:
    """Unpivot the engagement metric columns into rows of ``metric`` and ``value``."""
    return unpivot_columns(METRICS, "metric", "value")
