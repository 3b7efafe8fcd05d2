"""Typed views of country reports and vaccination coverage for SQL-based dashboards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyglass.functions.numbers import NUMBER_PATTERN
from tallyglass.operators.skew import salted_sort
from tallyglass.plans.epidemic.cases import (
    LOCATION_DAY_KEYS,
    is_country,
    with_integer_counts,
)
from tallyglass.plans.epidemic.vaccinations import (
    end_of_day_vaccinations,
    percent_vaccinated,
)
from tallyglass.sources.catalog import StagingTable

COUNTRY_REPORTS_VIEW = "country_reports"
COVERAGE_VIEW = "vaccination_coverage"
STAGING_SCHEMA = """
    continent string, location string, date timestamp_ntz, population decimal(18,0),
    new_vaccinations decimal(18,0), rolling_people_vaccinated decimal(18,0)"""

MONTHLY_CONTINENT_TOTALS_SQL = f"""
    SELECT continent, trunc(date, 'month') AS month_start, count(DISTINCT location) AS countries,
        sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
    FROM {COUNTRY_REPORTS_VIEW}
    WHERE date >= :from_date
    GROUP BY continent, trunc(date, 'month')"""


def _latest_reports_sql(feed: str, value_columns: str) -> str:
    """Return SQL for the latest reports. Aggregating avoids sending all of a hot key to one task."""
    return f"""
    SELECT location, date, latest.*
    FROM (
        SELECT location, date, max(struct(reported_at, report_id, {value_columns})) AS latest
        FROM {{{feed}}}
        GROUP BY location, date)"""


# Persistent dashboard views. The daily coverage window has one row per location and calendar day.
DAILY_COVERAGE_VIEW = "daily_coverage"
DASHBOARD_VIEWS = {
    "latest_cases": _latest_reports_sql(
        "case_reports",
        "continent, population, total_cases, new_cases, total_deaths, new_deaths",
    ),
    "latest_vaccinations": _latest_reports_sql(
        "vaccination_reports", "new_vaccinations"
    ),
    DAILY_COVERAGE_VIEW: f"""
    WITH days AS (
        SELECT location, date, continent, population,
            CASE WHEN new_vaccinations RLIKE r'{NUMBER_PATTERN}'
                THEN try_cast(substring_index(new_vaccinations, '.', 1) AS bigint)
            END AS new_vaccinations
        FROM {{latest_cases}} JOIN {{latest_vaccinations}} USING (location, date)
    ), totals AS (
        SELECT *, sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date)
            AS rolling_people_vaccinated
        FROM days
    )
    SELECT *, try_divide(100D * rolling_people_vaccinated, population)
        AS percent_population_vaccinated
    FROM totals""",
}


def publish_country_reports(cases: DataFrame) -> None:
    """Create or replace the country reports temp view in this session."""
    with_integer_counts(cases.filter(is_country())).createOrReplaceTempView(
        COUNTRY_REPORTS_VIEW
    )


def query_country_reports(
    cases: DataFrame, sql: str, parameters: Mapping[str, object]
) -> DataFrame:
    """Publish the view and run SQL against it. ``:name`` parameters are bound, not interpolated."""
    publish_country_reports(cases)
    return cases.sparkSession.sql(sql, args=dict(parameters))


def publish_coverage(paired: DataFrame, output_dir: str) -> DataFrame:
    """Rebuild the typed staging table from paired reports, publish a view and return its rows.

    The view uses the staging table's short name, which is unique to the output directory.
    ``COVERAGE_VIEW`` is an alias for the coverage most recently published in this session.
    """
    spark = paired.sparkSession
    staging_table = StagingTable(
        spark, COVERAGE_VIEW, STAGING_SCHEMA, f"{output_dir}/staging"
    )
    staging_table.drop()
    staging_table.create()
    staging_table.append(end_of_day_vaccinations(paired))
    coverage_df = staging_table.read().select("*", percent_vaccinated())
    for view_name in (staging_table.short_name, COVERAGE_VIEW):
        coverage_df.createOrReplaceTempView(view_name)
    return salted_sort(spark.table(staging_table.short_name), *LOCATION_DAY_KEYS)
