"""Vaccination coverage: cumulative doses as a percentage of population.

Coverage counts doses, not people, so it can exceed 100 percent. Doses count only on days that also
have a case report, because that is where the population comes from.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.aggregates import pearson
from tallyglass.functions.numbers import parse_count, percent_of, sum_or_zero
from tallyglass.operators.running import (
    range_frame_total,
    rows_frame_total,
    with_totals,
)
from tallyglass.operators.skew import salted_pair_join, salted_sort
from tallyglass.plans.epidemic.cases import (
    LOCATION_DAY_KEYS,
    REPORT_VERSION,
    is_country,
)

PAIR_COLUMNS = ("continent", "location", "date", "population")
ROLLING = "rolling_people_vaccinated"


def percent_vaccinated(doses: str = ROLLING) -> Column:
    """Return the given dose column as a percentage of the row's population."""
    return percent_of(doses, "population").alias("percent_population_vaccinated")


def pair_reports(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Join all case and vaccination reports on location and date, and add two running dose totals.

    ``by_report`` accumulates row by row for countries only. ``by_day`` includes roll-ups and is
    shared by rows with the same join key. The join is materialised so several results can reuse it.
    """
    report_id = F.col("report_id")
    doses = parse_count("new_vaccinations").alias("doses")
    joined_df = salted_pair_join(
        cases.select(
            *LOCATION_DAY_KEYS, "continent", "population", report_id.alias("case_id")
        ),
        vaccinations.select(
            *LOCATION_DAY_KEYS,
            "new_vaccinations",
            doses,
            report_id.alias("vaccination_id")
        ),
        LOCATION_DAY_KEYS,
    )
    return with_totals(
        joined_df,
        [*LOCATION_DAY_KEYS, "case_id", "vaccination_id"],
        rows_frame_total(
            "by_report", F.when(is_country(), F.col("doses")), group_keys=1
        ),
        range_frame_total(
            "by_day", F.col("doses"), group_keys=1, tie_keys=len(LOCATION_DAY_KEYS)
        ),
    )


def rolling_vaccinations(paired: DataFrame) -> DataFrame:
    """Return cumulative doses per country from :func:`pair_reports`, sorted by location and date."""
    columns = *PAIR_COLUMNS, "new_vaccinations", F.col("by_report").alias(ROLLING)
    return salted_sort(paired.filter(is_country()).select(*columns), *LOCATION_DAY_KEYS)


def vaccination_coverage(paired: DataFrame) -> DataFrame:
    """Extend :func:`rolling_vaccinations` with cumulative doses as a percentage of population."""
    return rolling_vaccinations(paired).select("*", percent_vaccinated())


def end_of_day_vaccinations(paired: DataFrame) -> DataFrame:
    """Return each location's end-of-day cumulative doses from :func:`pair_reports`.

    Unlike in :func:`rolling_vaccinations`, roll-ups are included, reports for the same date share a
    total, and the total is null until the first dose is reported.
    """
    dose_columns = F.col("doses").alias("new_vaccinations"), F.col("by_day").alias(
        ROLLING
    )
    return paired.select(*PAIR_COLUMNS, *dose_columns)


def union_feeds(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Union both feeds into rows of location, date and a ``case`` or ``vaccination`` struct."""
    case_struct = F.struct(*REPORT_VERSION, "continent", "population")
    vaccination_struct = F.struct(
        *REPORT_VERSION, parse_count("new_vaccinations").alias("doses")
    )
    return cases.select(*LOCATION_DAY_KEYS, case_struct.alias("case")).unionByName(
        vaccinations.select(
            *LOCATION_DAY_KEYS, vaccination_struct.alias("vaccination")
        ),
        allowMissingColumns=True,
    )


def current_days(stacked: DataFrame) -> DataFrame:
    """Select and pair each feed's latest record per location and date in a single shuffle."""
    return stacked.groupBy(*LOCATION_DAY_KEYS).agg(
        *(F.max(feed).alias(feed) for feed in ("case", "vaccination"))
    )


def filter_paired_days(daily_df: DataFrame) -> DataFrame:
    """Filter :func:`current_days` to country rows with both a case and a vaccination record."""
    paired_df = daily_df.filter(
        F.col("case.continent").isNotNull() & F.col("vaccination").isNotNull()
    )
    return paired_df.select(*LOCATION_DAY_KEYS, "case.population", "vaccination.doses")


def aggregate_paired_days(paired: DataFrame, *period_columns: Column) -> DataFrame:
    """Sum :func:`filter_paired_days` doses by location and optional period, keeping the last date."""
    return (
        paired.groupBy("location", *period_columns)
        .agg(
            F.max("date").alias("date"),
            F.max_by("population", "date").alias("population"),
            sum_or_zero("doses").alias("doses"),
        )
        .select(paired.columns)
    )


def latest_coverage(paired: DataFrame) -> DataFrame:
    """Return each country's latest coverage from :func:`filter_paired_days` rows or subtotals."""
    column_renames = {"date": "last_date", "doses": "people_vaccinated"}
    totals_df = aggregate_paired_days(paired).withColumnsRenamed(column_renames)
    return totals_df.select("*", percent_vaccinated("people_vaccinated"))


def population_vs_coverage(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Compute Pearson's r between country population and latest coverage, using current reports."""
    coverage_df = latest_coverage(
        filter_paired_days(current_days(union_feeds(cases, vaccinations)))
    )
    return coverage_df.filter(F.col("population") > 0).agg(
        F.count("*").alias("countries"),
        pearson("population", "percent_population_vaccinated").alias("correlation"),
    )
