"""Epidemic dashboards over streams of reports and their revisions.

A revision must retract the previous report's values, which a streaming sum cannot do. Each job
therefore merges a batch into a table of current reports, then re-aggregates the affected days or
months. Every table writes only what the batch changed.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.plans.epidemic import store, vaccinations
from tallyglass.plans.epidemic.cases import is_country
from tallyglass.session import cut_lineage, run_steps_concurrently
from tallyglass.sources.batches import Batch
from tallyglass.sources.merged import LayeredTable, UpsertTable
from tallyglass.streaming.runner import LiveTable, start_merge_query

DAILY_TOTALS_SCHEMA = """
    continent string, date date, countries bigint, new_cases bigint, new_deaths bigint"""
DAYS_SCHEMA = """
    location string, date date,
    case struct<reported_at timestamp_ntz, report_id bigint, continent string, population bigint>,
    vaccination struct<reported_at timestamp_ntz, report_id bigint, doses bigint>"""
MONTHS_SCHEMA = (
    "location string, date date, population bigint, doses bigint, month date"
)
COVERAGE_SCHEMA = """
    location string, last_date date, population bigint, people_vaccinated bigint,
    percent_population_vaccinated double"""


def track_daily_totals(
    cases: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Maintain daily cases and deaths per continent, using each country's current report."""
    spark = cases.sparkSession
    reports = store.current_reports_table(spark, output_dir)
    totals = UpsertTable(
        spark, f"{output_dir}/daily_totals", DAILY_TOTALS_SCHEMA, ["date"]
    )

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        affected_dates, _ = run_steps_concurrently(
            spark,
            lambda: cut_lineage(batch_df.select("date").distinct()),
            lambda: store.merge_reports(reports, batch, batch_df),
        )
        is_affected = F.col("date").isin([row.date for row in affected_dates.collect()])
        totals.revise(
            batch,
            affected_dates,
            _aggregate_daily_totals(reports.read().filter(is_affected)),
        )

    return LiveTable(
        start_merge_query(cases, merge_batch, output_dir, every), totals.read
    )


def track_vaccination_coverage(
    cases: DataFrame,
    vaccination_reports: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> LiveTable:
    """Maintain coverage per country. A day counts once both feeds have reported it, in any order.

    Coverage spans the full history, so it is aggregated from monthly subtotals, not daily rows.
    """
    spark = cases.sparkSession
    merge_days = vaccinations.current_days
    days = LayeredTable(
        spark, f"{output_dir}/days", DAYS_SCHEMA, merge_days, order="date"
    )
    subtotals = UpsertTable(
        spark, f"{output_dir}/months", MONTHS_SCHEMA, ["location", "month"]
    )
    coverage = UpsertTable(
        spark, f"{output_dir}/coverage", COVERAGE_SCHEMA, ["location"]
    )

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        months, _ = run_steps_concurrently(
            spark,
            lambda: cut_lineage(batch_df.select("location", _month()).distinct()),
            lambda: days.add(batch, batch_df),
        )
        subtotals.revise(
            batch,
            months,
            _aggregate_monthly_doses(_filter_days_by_months(days.read(), months)),
        )
        locations = months.select("location").distinct()
        location_subtotals = (
            subtotals.read().drop("month").join(locations, "location", "left_semi")
        )
        coverage.revise(
            batch, locations, vaccinations.latest_coverage(location_subtotals)
        )

    combined_feeds = vaccinations.union_feeds(cases, vaccination_reports)
    return LiveTable(
        start_merge_query(combined_feeds, merge_batch, output_dir, every), coverage.read
    )


def _aggregate_daily_totals(current_reports: DataFrame) -> DataFrame:
    return (
        current_reports.filter(is_country())
        .groupBy("continent", "date")
        .agg(
            F.count("*").alias("countries"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
        )
    )


def _month() -> Column:
    return F.trunc("date", "month").alias("month")


def _filter_days_by_months(days: DataFrame, months: DataFrame) -> DataFrame:
    """Filter days to the given (location, month) pairs. Date ranges allow Parquet data skipping."""
    month_starts = (
        F.lit(row.month) for row in months.select("month").distinct().collect()
    )
    range_filters = (
        F.col("date").between(start, F.last_day(start)) for start in month_starts
    )
    candidates = days.filter(reduce(operator.or_, range_filters, F.lit(False))).select(
        "*", _month()
    )
    return candidates.join(months, months.columns, "left_semi").drop("month")


def _aggregate_monthly_doses(days: DataFrame) -> DataFrame:
    return vaccinations.aggregate_paired_days(
        vaccinations.filter_paired_days(days), _month()
    ).select("*", _month())
