"""Jobs for the video study. A rerun overwrites the reports and exports in ``output_dir``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyglass.operators.contingency import expected_counts
from tallyglass.plans.video import engagement, performance, significance
from tallyglass.session import run_steps_concurrently
from tallyglass.sources.csv import read_csv, read_split_csv, write_csv
from tallyglass.sources.schemas import TABLE_SCHEMAS
from tallyglass.sources.tables import (
    read_checked_tables,
    stage,
    write_partitioned_table,
    write_reports,
    write_table,
)


def run_engagement_study(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write all engagement reports and return the ``verified_engagement`` report."""
    (videos,) = read_checked_tables(spark, data_dir, "videos")
    write = partial(write_reports, spark, output_dir)

    def write_threshold_reports() -> DataFrame:
        thresholds = engagement.high_thresholds(videos)
        reports = {
            "thresholds": partial(engagement.threshold_table, spark, thresholds),
            "verified_engagement": partial(
                engagement.verified_engagement, videos, thresholds
            ),
        }
        return write(reports)["verified_engagement"]

    def write_rank_reports() -> None:
        counts = stage(significance.count_videos_by_length_and_views(videos))
        reports = {
            "length_rank_sums": partial(significance.length_rank_sums, counts),
            "length_kruskal": partial(significance.length_kruskal, counts),
        }
        write(reports)

    standalone_reports = {
        "metric_histograms": partial(engagement.metric_histograms, videos),
        "length_segments": partial(engagement.length_segments, videos),
    }
    return run_steps_concurrently(
        spark,
        write_threshold_reports,
        write_rank_reports,
        partial(write, standalone_reports),
    )[0]


def ingest_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    infer: bool = False,
    split: bool | None = None,
) -> DataFrame:
    """Load CSV exports into the videos table and return it.

    Headers must match the declared schema unless ``infer`` is set. Large files are split across
    tasks even if they contain multiline captions; ``split`` forces or disables splitting.
    """
    schema = None if infer else TABLE_SCHEMAS["videos"]
    videos = read_csv(spark, csv_path, schema, split=split)
    return write_table(videos, output_dir, "videos.parquet")


def load_large_csv(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Load a large CSV file of videos in parallel, keeping each record's position in the file.

    ``record_no`` is the zero-based record index, and ``line_no`` is the record's starting line.
    """
    videos = read_split_csv(spark, csv_path, TABLE_SCHEMAS["videos"], numbered=True)
    return write_table(videos, output_dir, "videos.parquet")


def run_sentiment_study(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    infer: bool = False,
    split: bool | None = None,
) -> DataFrame:
    """Score labelled videos from CSV, export them and test sentiment against high performance.

    The CSV is parsed once into Parquet so that later passes benefit from column pruning. With
    ``infer``, only the four metric columns and sentiment are required. If the contingency table is
    too sparse for the chi-square test, use the p-value in the ``exact_test`` report; otherwise
    that report is empty.
    """
    scored = performance.score_videos(
        ingest_csv(spark, csv_path, output_dir, infer, split)
    )

    def run_independence_test() -> DataFrame:
        cells = performance.performance_contingency_cells(scored)
        reports = {
            "expected_counts": partial(expected_counts, cells),
            "independence_test": partial(performance.independence, cells),
        }
        chi_square = write_reports(spark, output_dir, reports)["independence_test"]
        write_table(
            performance.exact_test_if_sparse(cells, chi_square),
            output_dir,
            "exact_test",
        )
        return chi_square

    export = partial(write_csv, scored, output_dir, "scored_videos")
    return run_steps_concurrently(spark, run_independence_test, export)[0]


def export_scores(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Export the scored videos as CSV and read the export back."""
    (videos,) = read_checked_tables(spark, data_dir, "videos")
    scored = performance.score_videos(videos)
    return read_csv(
        spark, write_csv(scored, output_dir, "scored_videos"), scored.schema.toDDL()
    )


def build_cohorts(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write scored videos partitioned by ``high_performing``, and summarise the written table."""
    (videos,) = read_checked_tables(spark, data_dir, "videos")
    scored = performance.score_videos(videos)
    cohorts = scored.select(*videos.columns, "composite_score", "high_performing")
    output_df = write_partitioned_table(
        cohorts, output_dir, "cohorts", by="high_performing"
    )
    return performance.cohort_summary(output_df)


def summarise_tones(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the videos with their caption tone and performance flag, and summarise by tone."""
    return performance.tone_summary(_write_toned_videos(spark, data_dir, output_dir))


def run_tone_study(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Score raw captions and test whether their tone is associated with high performance."""
    videos_with_tone = _write_toned_videos(spark, data_dir, output_dir)
    cells = performance.performance_contingency_cells(videos_with_tone, by="tone")
    reports = {
        "expected_counts": partial(expected_counts, cells),
        "tone_tests": partial(performance.tone_tests, videos_with_tone, cells),
    }
    return write_reports(spark, output_dir, reports)["tone_tests"]


def _write_toned_videos(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    tables = read_checked_tables(spark, data_dir, "videos", "sentiment_lexicon")
    return write_table(
        performance.with_tone_and_performance(*tables), output_dir, "toned_videos"
    )
