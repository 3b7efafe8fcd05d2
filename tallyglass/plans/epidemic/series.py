"""Cleaned daily time series per country, and comparisons that require deduplicated countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.numbers import or_zero
from tallyglass.operators.skew import Lookup
from tallyglass.plans.epidemic.cases import (
    LOCATION_DAY_KEYS,
    current_reports,
    is_country,
    with_integer_counts,
)
from tallyglass.plans.epidemic.quality import (
    find_location_variants,
    normalised_location,
)
from tallyglass.sources.tables import stage

ROLLING_WINDOW_DAYS = 7
FORWARD_FILL_COLUMNS = ("continent", "population", "total_cases", "total_deaths")


def clean_series(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return one row per country and date, from the country's first to its last case report.

    Locations are mapped to canonical names before selecting the latest revisions. Continent,
    population and totals are forward-filled, and cumulative doses include dates with no case
    report. Each window partition has at most one row per calendar day, so partitions stay small.
    """
    location_lookup = Lookup.of(
        find_location_variants(cases, vaccinations), ["location"]
    )

    def normalise_and_deduplicate(df: DataFrame) -> DataFrame:
        canonical_location = F.coalesce("usual_location", "location")
        normalised_df = location_lookup.join_to(df, "left").withColumn(
            "location", canonical_location
        )
        return current_reports(with_integer_counts(normalised_df.select(df.columns)))

    reports_df = stage(normalise_and_deduplicate(cases).filter(is_country()))
    date_ranges_df = reports_df.groupBy("location").agg(
        F.sequence(F.min("date"), F.max("date")).alias("days")
    )
    date_spine_df = date_ranges_df.selectExpr(
        "location", "explode(days) AS date", "true AS listed"
    )
    doses_df = normalise_and_deduplicate(vaccinations).select(
        *LOCATION_DAY_KEYS, "new_vaccinations"
    )
    daily_df = date_spine_df.join(reports_df, list(LOCATION_DAY_KEYS), "left").join(
        doses_df, list(LOCATION_DAY_KEYS), "full"
    )

    location_window = Window.partitionBy("location").orderBy("date")
    cumulative_window = location_window.rowsBetween(Window.unboundedPreceding, 0)
    fill_columns = {name: F.col(name) for name in FORWARD_FILL_COLUMNS}
    fill_columns["population"] = F.when(F.col("population") > 0, F.col("population"))
    rolling_avg = F.avg("new_cases").over(
        location_window.rowsBetween(1 - ROLLING_WINDOW_DAYS, 0)
    )
    series_df = daily_df.select(
        *LOCATION_DAY_KEYS,
        F.col("report_id").isNotNull().alias("reported"),
        *(
            F.last(column, True).over(cumulative_window).alias(name)
            for name, column in fill_columns.items()
        ),
        rolling_avg.alias("avg_new_cases_7d"),
        or_zero(F.sum("new_vaccinations").over(cumulative_window)).alias(
            "total_vaccinations"
        ),
        "listed",
    )
    return series_df.filter("listed").drop("listed")


def continent_deaths_per_population(cases: DataFrame) -> DataFrame:
    """Aggregate countries into deaths per million people for each continent, highest first.

    Names that differ only in case or whitespace are treated as one country. Its death count is the
    maximum across its current reports, and its continent and population come from the latest date
    with a positive population.
    """
    normalised_df = with_integer_counts(cases).withColumn(
        "location", normalised_location()
    )
    population_record = F.when(
        F.col("population") > 0, F.struct("date", "continent", "population")
    )
    return (
        current_reports(normalised_df.drop("total_cases", "new_cases", "new_deaths"))
        .filter(is_country())
        .groupBy("location")
        .agg(
            F.max("total_deaths").alias("toll"), F.max(population_record).alias("last")
        )
        .filter(F.col("toll").isNotNull() & F.col("last").isNotNull())
        .groupBy("last.continent")
        .agg(
            F.count("*").alias("countries"),
            F.sum("toll").alias("total_death_count"),
            F.sum("last.population").alias("population"),
        )
        .withColumn(
            "deaths_per_million", F.col("total_death_count") * 1e6 / F.col("population")
        )
        .orderBy(F.desc("deaths_per_million"), "continent")
    )
