"""Reports on cases and deaths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import parse_count, parse_number, percent_of
from tallyglass.operators.skew import salted_sort
from tallyglass.operators.versions import get_latest_per_key

LOCATION_DAY_KEYS = ("location", "date")
REPORT_VERSION = ("reported_at", "report_id")
TEXT_COUNT_COLUMNS = ("total_deaths", "new_deaths", "new_vaccinations")

# Roll-up locations that are not continents.
WORLD = "World"
NON_CONTINENTS = (WORLD, "European Union", "International")


def is_country() -> Column:
    """Return a predicate that matches country rows and excludes roll-up rows."""
    return F.col("continent").isNotNull()


def current_reports(reports: DataFrame) -> DataFrame:
    """Return the latest case or vaccination report for each location and date."""
    return get_latest_per_key(reports, LOCATION_DAY_KEYS, REPORT_VERSION)


def with_integer_counts(reports: DataFrame) -> DataFrame:
    """Parse either feed's string count columns as integers; invalid values become null."""
    parsed_counts = {
        name: parse_count(name)
        for name in TEXT_COUNT_COLUMNS
        if name in reports.columns
    }
    return reports.withColumns(parsed_counts)


def country_rows(cases: DataFrame) -> DataFrame:
    """Return all columns of the country reports, sorted by location and date."""
    return salted_sort(cases.filter(is_country()), *LOCATION_DAY_KEYS)


def base_series(cases: DataFrame) -> DataFrame:
    """Return daily cases, deaths and population for countries, sorted by location and date."""
    columns = (
        *LOCATION_DAY_KEYS,
        "total_cases",
        "new_cases",
        "total_deaths",
        "population",
    )
    return salted_sort(cases.filter(is_country()).select(*columns), 1, 2)


def fatality_rate(cases: DataFrame, pattern: str = "%states%") -> DataFrame:
    """Return the daily case fatality rate for countries matching a ``LIKE`` pattern.

    Matching is case-insensitive.
    """
    rate = percent_of(parse_number("total_deaths"), "total_cases").alias(
        "death_percentage"
    )
    matching = cases.filter(is_country() & F.col("location").ilike(pattern))
    return salted_sort(
        matching.select(*LOCATION_DAY_KEYS, "total_cases", "total_deaths", rate),
        *LOCATION_DAY_KEYS
    )


def infection_rate(cases: DataFrame) -> DataFrame:
    """Return cumulative cases as a percentage of the population for every report."""
    rate = percent_of("total_cases", "population").alias("percent_population_infected")
    return salted_sort(
        cases.select(*LOCATION_DAY_KEYS, "population", "total_cases", rate),
        *LOCATION_DAY_KEYS
    )


def peak_infection(cases: DataFrame) -> DataFrame:
    """Return peak case count and infection rate per location and population, highest rate first."""
    return _max_infections_by(cases, ["location", "population"])


def infection_timeline(cases: DataFrame) -> DataFrame:
    """Compute :func:`peak_infection` independently for each date, not as a running maximum."""
    return _max_infections_by(cases, ["location", "population", "date"])


def deaths_by_country(cases: DataFrame) -> DataFrame:
    """Return each country's maximum reported death count in descending order."""
    return _max_deaths_by(cases, "location")


def deaths_per_population(cases: DataFrame) -> DataFrame:
    """Return each country's latest deaths per million people in descending order.

    Uses the most recent date whose latest report has a parseable death count and a positive
    population, so superseded figures are ignored.
    """
    projected = cases.select(
        *LOCATION_DAY_KEYS, *REPORT_VERSION, "continent", "population", "total_deaths"
    )
    latest_reports = current_reports(with_integer_counts(projected))
    valid_reports = latest_reports.filter(is_country() & (F.col("population") > 0))
    death_counts = valid_reports.select(
        *LOCATION_DAY_KEYS, "population", "total_deaths"
    ).dropna()
    return (
        get_latest_per_key(death_counts, ["location"], ["date"])
        .withColumn(
            "deaths_per_million", F.col("total_deaths") / F.col("population") * 1e6
        )
        .orderBy(F.desc("deaths_per_million"), "location")
    )


def continent_peak_deaths(cases: DataFrame) -> DataFrame:
    """Return the max country death count per continent. For totals see :func:`continent_deaths`."""
    return _max_deaths_by(cases, "continent")


def continent_deaths(
    cases: DataFrame, exclude: Sequence[str] = NON_CONTINENTS
) -> DataFrame:
    """Sum each continent's deaths from its roll-up rows and sort in descending order."""
    return (
        cases.filter(~is_country() & ~F.col("location").isin(*exclude))
        .groupBy("location")
        .agg(F.sum(parse_count("new_deaths")).alias("total_death_count"))
        .orderBy(F.desc_nulls_last("total_death_count"), "location")
    )


def global_totals(cases: DataFrame) -> DataFrame:
    """Return one row of global cases, deaths and case fatality rate from country rows only."""
    return (
        cases.filter(is_country())
        .agg(
            F.sum("new_cases").alias("total_cases"),
            F.sum(parse_count("new_deaths")).alias("total_deaths"),
        )
        .withColumn("death_percentage", percent_of("total_deaths", "total_cases"))
    )


def _max_infections_by(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        cases.groupBy(*keys)
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            F.max(percent_of("total_cases", "population")).alias(
                "percent_population_infected"
            ),
        )
        .orderBy(F.desc_nulls_last("percent_population_infected"), *keys)
    )


def _max_deaths_by(cases: DataFrame, key: str) -> DataFrame:
    return (
        cases.filter(is_country())
        .groupBy(key)
        .agg(F.max(parse_count("total_deaths")).alias("total_death_count"))
        .orderBy(F.desc_nulls_last("total_death_count"), key)
    )
