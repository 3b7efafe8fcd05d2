"""Data quality checks for invalid reports, location name variants and roll-up mismatches."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import is_invalid_number, or_zero
from tallyglass.plans.epidemic.cases import (
    LOCATION_DAY_KEYS,
    REPORT_VERSION,
    TEXT_COUNT_COLUMNS,
    WORLD,
    current_reports,
    is_country,
)
from tallyglass.session import cut_lineage

ACCEPTED = "accepted"


def with_validation_verdicts(reports: DataFrame) -> DataFrame:
    """Deduplicate either feed's reports, adding a ``deliveries`` count and a ``verdict``.

    The verdict is 'unreadable_count' if a string count is neither blank nor numeric, else
    'bad_population' if a country has no positive population, else 'accepted'. Negative counts are
    valid because they represent corrections.
    """
    invalid_count_flags = (
        is_invalid_number(name)
        for name in TEXT_COUNT_COLUMNS
        if name in reports.columns
    )
    verdict = F.when(reduce(operator.or_, invalid_count_flags), "unreadable_count")
    if "population" in reports.columns:
        verdict = verdict.when(
            is_country() & (or_zero("population") <= 0), "bad_population"
        )
    deduplicated_df = reports.groupBy(reports.columns).agg(
        F.count("*").alias("deliveries")
    )
    return deduplicated_df.withColumn("verdict", verdict.otherwise(ACCEPTED))


def normalised_location() -> Column:
    """Lowercase and trim the location and collapse its whitespace, so name variants share a key."""
    return F.lower(F.trim(F.regexp_replace("location", r"[\s\p{Z}]+", " ")))


def find_location_variants(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Map case and whitespace variants of each location name to its most frequent spelling.

    Reports compare names exactly, so each variant appears as a separate country.
    """
    locations_df = cases.select("location").union(vaccinations.select("location"))
    counts_df = locations_df.groupBy("location").agg(F.count("*").alias("report_count"))
    keyed_df = cut_lineage(counts_df.withColumn("plain", normalised_location()))
    canonical_location = F.min_by(
        "location", F.struct(-F.col("report_count"), "location")
    )
    return (
        keyed_df.join(
            keyed_df.groupBy("plain").agg(canonical_location.alias("usual_location")),
            "plain",
        )
        .filter(F.col("location") != F.col("usual_location"))
        .select("location", "usual_location", "report_count")
    )


def rollup_reconciliation(cases: DataFrame) -> DataFrame:
    """Reconcile daily cases in continent and world roll-ups with the sum over their countries.

    Uses the latest report per location and date. Each is exploded into one row per area it
    contributes to, so a single aggregation replaces two sums and a join.
    """
    latest_df = current_reports(
        cases.select(*LOCATION_DAY_KEYS, *REPORT_VERSION, "continent", "new_cases")
    )
    parent_areas = F.array_distinct(F.array("continent", F.lit(WORLD)))
    areas = F.when(is_country(), parent_areas).otherwise(F.array("location"))
    return (
        latest_df.withColumn("area", F.explode(areas))
        .groupBy("area", "date")
        .agg(
            F.count_if(is_country()).alias("countries"),
            F.sum(F.when(is_country(), F.col("new_cases"))).alias("summed_cases"),
            F.max(F.when(~is_country(), F.col("new_cases"))).alias("reported_cases"),
        )
        .filter(F.col("countries") > 0)
        .withColumn("difference", F.col("reported_cases") - F.col("summed_cases"))
    )
