"""Airline data quality checks: completeness, uniqueness, foreign keys and booking totals."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.operators.profiling import profile_tables
from tallyglass.operators.skew import Lookup, salted_join, surplus_rows
from tallyglass.plans.airline.facts import ROUTE_KEYS
from tallyglass.sources.catalog import list_tables, registered

LEG_KEY = ["ticket_no", "flight_id"]


@dataclass(frozen=True)
class IntegrityRule:
    """A named table constraint and the function that returns the rows violating it."""

    name: str
    table: str
    failing_rows: Callable[[DataFrame], DataFrame]


def audit_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register the tables in the catalog and return each column's data type and null count."""
    with registered(spark, tables) as prefix:
        return profile_tables(list_tables(spark, prefix))


def integrity_rules(tables: Mapping[str, DataFrame]) -> list[IntegrityRule]:
    """Return the foreign key and uniqueness rules the reports rely on. Null foreign keys fail."""
    bookings = tables["bookings"].select("book_ref")
    tickets = tables["tickets"].select("ticket_no")
    flights = tables["flights"].select("flight_id")
    legs = tables["ticket_flights"].select(LEG_KEY).distinct()
    aircraft = Lookup.of(
        tables["seats"].select("aircraft_code").distinct(), ["aircraft_code"]
    )
    return [
        IntegrityRule(
            "ticket_booking", "tickets", partial(_find_unmatched_rows, bookings)
        ),
        IntegrityRule(
            "leg_ticket", "ticket_flights", partial(_find_unmatched_rows, tickets)
        ),
        IntegrityRule(
            "leg_flight", "ticket_flights", partial(_find_unmatched_rows, flights)
        ),
        IntegrityRule(
            "pass_leg", "boarding_passes", partial(_find_unmatched_rows, legs)
        ),
        IntegrityRule(
            "flight_aircraft", "flights", partial(_anti_join_lookup, aircraft)
        ),
        IntegrityRule(
            "flight_airports",
            "flights",
            partial(_find_flights_with_unknown_airport, tables["airports_data"]),
        ),
        IntegrityRule(
            "leg_repeat", "ticket_flights", partial(surplus_rows, keys=LEG_KEY)
        ),
        IntegrityRule(
            "pass_repeat", "boarding_passes", partial(surplus_rows, keys=LEG_KEY)
        ),
    ]


def booking_reconciliation(
    bookings: DataFrame, tickets: DataFrame, legs: DataFrame
) -> DataFrame:
    """Return bookings whose total is null or differs from the sum of their leg fares."""
    per_ticket = legs.groupBy("ticket_no").agg(
        F.count("*").alias("legs"), F.sum("amount").alias("amount")
    )
    per_booking = (
        tickets.join(per_ticket, "ticket_no")
        .groupBy("book_ref")
        .agg(F.sum("legs").alias("leg_count"), F.sum("amount").alias("legs_amount"))
    )
    return (
        bookings.select("book_ref", "total_amount")
        .join(per_booking, "book_ref", "left")
        .fillna(0, ["leg_count", "legs_amount"])
        .withColumn("difference", F.col("total_amount") - F.col("legs_amount"))
        .filter(~F.col("difference").eqNullSafe(0))
    )


def _find_unmatched_rows(known: DataFrame, rows: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on all columns of ``known``, which must not contain duplicates."""
    return salted_join(rows, known, known.columns, "left_anti").select(rows.columns)


def _anti_join_lookup(known: Lookup, rows: DataFrame) -> DataFrame:
    return known.join_to(rows, "left_anti").select(rows.columns)


def _find_flights_with_unknown_airport(
    airports: DataFrame, flights: DataFrame
) -> DataFrame:
    joined = flights
    for key in ROUTE_KEYS:
        airport_codes = airports.select(
            F.col("airport_code").alias(key), F.lit(1).alias(f"{key}_known")
        )
        joined = Lookup.of(airport_codes, [key]).join_to(
            joined, "left", skew_source=flights
        )
    departure_match, arrival_match = (F.col(f"{key}_known") for key in ROUTE_KEYS)
    return joined.filter(departure_match.isNull() | arrival_match.isNull()).select(
        flights.columns
    )
