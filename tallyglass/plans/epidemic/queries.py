"""Epidemic queries over a data directory. Jobs write to a new folder in the shared directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyglass.plans.epidemic import cases, jobs, quality, series, vaccinations, views
from tallyglass.session import generate_output_path, clone_session
from tallyglass.sources.tables import read_table, read_tables
from tallyglass.sources.views import ViewStore

DASHBOARD_START = date(2020, 10, 1)
PUBLISHING_DAY = date(2021, 3, 25)


def exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole study and return the published vaccination coverage."""
    return jobs.run_exploration(
        spark, data_dir, generate_output_path(spark, "epidemic-exploration")
    )


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four dashboard extracts and return their union."""
    return jobs.refresh_dashboard(
        spark, data_dir, generate_output_path(spark, "epidemic-dashboard")
    )


def clean_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per country from both raw feeds."""
    return jobs.build_clean_series(
        spark, data_dir, generate_output_path(spark, "epidemic-series")
    )


def report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both feeds, quarantine invalid reports and return all validation results."""
    return jobs.validate_reports(
        spark, data_dir, generate_output_path(spark, "epidemic-validation")
    )


def report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert case reports in quarterly batches, keeping the latest row per location and date."""
    return jobs.upsert_reports(
        spark, data_dir, generate_output_path(spark, "epidemic-upsert")
    )


def staged_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day vaccination coverage per location via the typed staging table."""
    output_dir = generate_output_path(spark, "epidemic-coverage")
    return views.publish_coverage(_read_paired_reports(spark, data_dir), output_dir)


def view_query(
    spark: SparkSession, data_dir: str, from_date: date = DASHBOARD_START
) -> DataFrame:
    """Return monthly cases and deaths per continent via parameterised SQL on the published view."""
    return views.query_country_reports(
        _read_cases(spark, data_dir),
        views.MONTHLY_CONTINENT_TOTALS_SQL,
        {"from_date": from_date},
    )


def stored_views_job(
    spark: SparkSession, data_dir: str, day: date = PUBLISHING_DAY
) -> DataFrame:
    """Publish the dashboard views, append later reports and read coverage in a new session."""
    output_dir = generate_output_path(spark, "epidemic-views")
    jobs.publish_views(spark, data_dir, output_dir, before=day)
    jobs.append_reports(spark, data_dir, output_dir, since=day)
    return ViewStore(clone_session(spark), output_dir).open(views.DAILY_COVERAGE_VIEW)


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily continent and world roll-ups with the sum over their countries."""
    return quality.rollup_reconciliation(_read_cases(spark, data_dir))


def location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location names that are case or whitespace variants of a more frequent name."""
    return quality.find_location_variants(*read_tables(spark, data_dir, *jobs.FEEDS))


def country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all country reports with all columns, sorted by location and date."""
    return cases.country_rows(_read_cases(spark, data_dir))


def base_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cases, deaths and population for each country."""
    return cases.base_series(_read_cases(spark, data_dir))


def fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case fatality rate by date for countries whose name contains 'states'."""
    return cases.fatality_rate(_read_cases(spark, data_dir))


def infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative cases as a percentage of population for each location and date."""
    return cases.infection_rate(_read_cases(spark, data_dir))


def peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by the peak percentage of their population infected."""
    return cases.peak_infection(_read_cases(spark, data_dir))


def infection_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest reported infection rate for each location and date."""
    return cases.infection_timeline(_read_cases(spark, data_dir))


def deaths_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their highest reported death count."""
    return cases.deaths_by_country(_read_cases(spark, data_dir))


def deaths_per_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their latest death count per million people."""
    return cases.deaths_per_population(_read_cases(spark, data_dir))


def continent_deaths_per_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank continents by deaths per million people, aggregated over their countries."""
    return series.continent_deaths_per_population(_read_cases(spark, data_dir))


def continent_peak_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest single-country death count for each continent."""
    return cases.continent_peak_deaths(_read_cases(spark, data_dir))


def continent_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continent's total deaths from its roll-up rows."""
    return cases.continent_deaths(_read_cases(spark, data_dir))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worldwide cases, deaths and the case fatality rate."""
    return cases.global_totals(_read_cases(spark, data_dir))


def rolling_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's running total of doses."""
    return vaccinations.rolling_vaccinations(_read_paired_reports(spark, data_dir))


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's running total of doses as a percentage of its population."""
    return vaccinations.vaccination_coverage(_read_paired_reports(spark, data_dir))


def population_vs_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between country population and vaccination coverage."""
    return vaccinations.population_vs_coverage(
        *read_tables(spark, data_dir, *jobs.FEEDS)
    )


def _read_paired_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return vaccinations.pair_reports(*read_tables(spark, data_dir, *jobs.FEEDS))


def _read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_reports")
