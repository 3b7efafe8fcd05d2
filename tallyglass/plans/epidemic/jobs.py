"""Jobs for the epidemic study. A rerun overwrites the reports in ``output_dir``."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.dates import start_of_day_literal
from tallyglass.plans.epidemic import cases, quality, series, store, vaccinations, views
from tallyglass.session import run_concurrently, run_steps_concurrently
from tallyglass.sources.files import Folder
from tallyglass.sources.ledger import arrivals
from tallyglass.sources.tables import (
    append_table,
    read_checked_tables,
    write_reports,
    write_table,
)
from tallyglass.sources.views import ViewStore

FEEDS = ("case_reports", "vaccination_reports")

# Maps each dashboard extract's measure columns to the shared names used in the union.
STACKED_MEASURES = {
    "highest_infection_count": "case_count",
    "total_cases": "case_count",
    "total_death_count": "death_count",
    "total_deaths": "death_count",
    "percent_population_infected": "percentage",
    "death_percentage": "percentage",
}


def run_exploration(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write every exploratory report, publish the coverage view and return its rows."""
    case_reports, vaccination_reports = read_checked_tables(spark, data_dir, *FEEDS)

    def write_coverage_outputs() -> DataFrame:
        paired_df = vaccinations.pair_reports(case_reports, vaccination_reports)
        report_coverage_df = vaccinations.vaccination_coverage(paired_df)
        published_df, _ = run_steps_concurrently(
            spark,
            partial(views.publish_coverage, paired_df, output_dir),
            partial(
                write_table, report_coverage_df, output_dir, "vaccination_coverage"
            ),
        )
        return published_df

    report_builders = {
        "country_rows": partial(cases.country_rows, case_reports),
        "base_series": partial(cases.base_series, case_reports),
        "fatality_rate": partial(cases.fatality_rate, case_reports),
        "infection_rate": partial(cases.infection_rate, case_reports),
        "peak_infection": partial(cases.peak_infection, case_reports),
        "deaths_by_country": partial(cases.deaths_by_country, case_reports),
        "continent_peak_deaths": partial(cases.continent_peak_deaths, case_reports),
        "global_totals": partial(cases.global_totals, case_reports),
    }
    write_case_outputs = partial(write_reports, spark, output_dir, report_builders)
    coverage_df, _ = run_steps_concurrently(
        spark, write_coverage_outputs, write_case_outputs
    )
    return coverage_df


def build_clean_series(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write a gap-filled daily series per country from both raw feeds, and return the table."""
    series_df = series.clean_series(*read_checked_tables(spark, data_dir, *FEEDS))
    return write_table(series_df, output_dir, "clean_series")


def refresh_dashboard(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the four dashboard extracts and return their union, labelled by ``extract_name``."""
    (case_reports,) = read_checked_tables(spark, data_dir, "case_reports")
    extract_builders = {
        "continent_deaths": partial(cases.continent_deaths, case_reports),
        "peak_infection": partial(cases.peak_infection, case_reports),
        "timeline": partial(cases.infection_timeline, case_reports),
        "totals": partial(cases.global_totals, case_reports),
    }
    extract_dfs = (
        df.withColumnsRenamed(STACKED_MEASURES).withColumn("extract_name", F.lit(name))
        for name, df in write_reports(spark, output_dir, extract_builders).items()
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), extract_dfs
    )
    measure_columns = dict.fromkeys(STACKED_MEASURES.values())
    return union_df.select(
        "extract_name", "location", "population", "date", *measure_columns
    )


def validate_reports(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Split both feeds into accepted and quarantined reports, and return all validation results.

    Accepted reports are deduplicated and written with integer counts. Quarantined reports keep
    their raw values, along with their verdict and delivery count.
    """
    feed_dfs = dict(zip(FEEDS, read_checked_tables(spark, data_dir, *FEEDS)))

    def validate_feed(feed: str) -> DataFrame:
        feed_dir = f"{output_dir}/{feed}"
        checked_df = write_table(
            quality.with_validation_verdicts(feed_dfs[feed]), feed_dir, "checked"
        )
        is_accepted = F.col("verdict") == quality.ACCEPTED
        accepted_df = checked_df.filter(is_accepted).select(feed_dfs[feed].columns)
        output_builders = {
            "accepted": partial(cases.with_integer_counts, accepted_df),
            "quarantine": partial(checked_df.where, ~is_accepted),
        }
        write_reports(spark, feed_dir, output_builders)
        return checked_df.select(
            F.lit(feed).alias("table_name"), "report_id", "deliveries", "verdict"
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, validate_feed, feed_dfs)
    )


def upsert_reports(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Upsert case reports into the current reports table, resuming from the previous run."""
    with arrivals(spark, data_dir, "case_reports", output_dir) as (
        reports_df,
        new_reports_df,
    ):
        return store.upsert_reports(
            reports_df if new_reports_df is None else new_reports_df, output_dir
        )


def publish_views(
    spark: SparkSession, data_dir: str, output_dir: str, before: date | None = None
) -> DataFrame:
    """Save both feeds and the dashboard views over them for use by later applications.

    Tables and views from an earlier run are overwritten. If ``before`` is set, only reports filed
    before that date are saved. Returns the daily coverage view.
    """
    predicate = (
        F.col("reported_at") < start_of_day_literal(before) if before else F.lit(True)
    )
    _copy_feeds(spark, data_dir, output_dir, predicate, write_table)
    view_store = ViewStore(spark, output_dir)
    view_store.publish(views.DASHBOARD_VIEWS)
    return view_store.open(views.DAILY_COVERAGE_VIEW)


def append_reports(
    spark: SparkSession, data_dir: str, output_dir: str, since: date | None = None
) -> DataFrame:
    """Append reports to the base tables of the published views. No republishing is needed.

    If ``since`` is set, only reports filed on or after that date are appended. The views select
    each day's latest report, so appending duplicates does not change their results. Returns the
    daily coverage view.
    """
    predicate = (
        F.col("reported_at") >= start_of_day_literal(since) if since else F.lit(True)
    )
    _copy_feeds(spark, data_dir, output_dir, predicate, append_table)
    return ViewStore(spark, output_dir).open(views.DAILY_COVERAGE_VIEW)


def _copy_feeds(
    spark: SparkSession, data_dir: str, output_dir: str, wanted: Column, write: Callable
) -> None:
    if Folder(spark, data_dir).full_path() == Folder(spark, output_dir).full_path():
        raise ValueError("The feeds cannot be copied into their own folder")
    feed_dfs = dict(zip(FEEDS, read_checked_tables(spark, data_dir, *FEEDS)))

    def copy_feed(feed: str) -> None:
        write(feed_dfs[feed].filter(wanted), output_dir, f"{feed}.parquet")

    run_concurrently(spark, copy_feed, feed_dfs)
