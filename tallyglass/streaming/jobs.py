"""Entry points that run streaming jobs on a data folder. Streamed tables must be landing folders.

Each job processes any new files and returns its result. If ``every`` is set, it keeps polling for
files at that trigger interval until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.sources.tables import read_table, read_tables
from tallyglass.streaming import airline, epidemic, video
from tallyglass.streaming.runner import read_stream


def epidemic_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update daily cases and deaths per continent."""
    cases = read_stream(spark, data_dir, "case_reports")
    return epidemic.track_daily_totals(cases, output_dir, every).wait()


def vaccination_coverage(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update vaccination coverage per country."""
    cases = read_stream(spark, data_dir, "case_reports")
    vaccinations = read_stream(spark, data_dir, "vaccination_reports")
    return epidemic.track_vaccination_coverage(
        cases, vaccinations, output_dir, every
    ).wait()


def daily_ticket_sales(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update daily bookings, tickets and revenue."""
    bookings = read_stream(spark, data_dir, "bookings")
    tickets = read_stream(spark, data_dir, "tickets")
    return airline.track_daily_sales(bookings, tickets, output_dir, every).wait()


def flight_occupancy(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update occupancy per flight."""
    boarding_passes = read_stream(spark, data_dir, "boarding_passes")
    flights, seats = read_tables(spark, data_dir, "flights", "seats")
    return airline.track_flight_occupancy(
        boarding_passes, flights, seats, output_dir, every
    ).wait()


def video_daily_engagement(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update daily engagement per length category."""
    videos = read_stream(spark, data_dir, "videos")
    return video.track_daily_engagement(videos, output_dir, every).wait()


def video_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    history: str,
    every: str | None = None,
) -> DataFrame:
    """Score new videos against a baseline of earlier videos from the ``history`` data folder.

    The baseline is computed once, on the first run, and is independent of which files have landed.
    """
    videos = read_stream(spark, data_dir, "videos")
    history_df = read_table(spark, history, "videos")
    return video.score_new_videos(videos, history_df, output_dir, every).wait()
