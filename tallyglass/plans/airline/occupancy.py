"""Occupancy per aircraft type and the revenue impact of increasing it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.numbers import or_zero
from tallyglass.plans.airline.facts import (
    CABIN_KEYS,
    boarded_flights,
    cabin_seat_counts,
    sales_per_flight,
    seat_counts,
    with_sales,
)
from tallyglass.plans.airline.sales import total_revenue
from tallyglass.sources.tables import inline_table

MAX_SCENARIOS = 1000


def large_aircraft(seats: DataFrame, min_seats: int = 100) -> DataFrame:
    """Return the aircraft types with strictly more than ``min_seats`` seats."""
    return seat_counts(seats).filter(F.col("num_seats") > min_seats)


def aircraft_occupancy(
    flights: DataFrame, passes: DataFrame, seats: DataFrame
) -> DataFrame:
    """Compute mean occupancy per aircraft type, excluding flights with no boarded passengers."""
    return (
        boarded_flights(flights, passes, seats)
        .groupBy("aircraft_code")
        .agg(
            F.avg("boarded").alias("booked_seats"),
            F.max("num_seats").alias("num_seats"),
        )
        .withColumn("occupancy_rate", F.col("booked_seats") / F.col("num_seats"))
    )


def occupancy_uplift(
    flights: DataFrame, passes: DataFrame, seats: DataFrame, factor: float = 1.1
) -> DataFrame:
    """Extend :func:`aircraft_occupancy` with the rate scaled by ``factor``, not capped at 1."""
    scaled_rate = F.col("occupancy_rate") * factor
    return aircraft_occupancy(flights, passes, seats).withColumn(
        "inc_occupancy_rate", scaled_rate
    )


def turnover_uplift(
    flights: DataFrame,
    legs: DataFrame,
    passes: DataFrame,
    seats: DataFrame,
    factor: float = 1.1,
) -> DataFrame:
    """Extend :func:`occupancy_uplift` with the projected turnover at unchanged fares.

    The projection is the new total across all years in the data, not the increase, and it ignores
    seat capacity. Use :func:`occupancy_scenarios` to cap growth at capacity.
    """
    turnover = (
        F.col("total_revenue") / F.col("occupancy_rate") * F.col("inc_occupancy_rate")
    )
    return (
        occupancy_uplift(flights, passes, seats, factor)
        .join(total_revenue(legs, flights), "aircraft_code", "left")
        .withColumn("inc_total_annual_turnover", turnover)
    )


def scenario_table(
    spark: SparkSession, percents: Sequence[int] = (5, 10, 20)
) -> DataFrame:
    """Build the table of uplift percentages for :func:`occupancy_scenarios`."""
    return inline_table(
        spark, [(percent,) for percent in percents], "uplift_percent int"
    )


def occupancy_scenarios(
    flights: DataFrame,
    legs: DataFrame,
    passes: DataFrame,
    seats: DataFrame,
    scenarios: DataFrame,
    max_scenarios: int = MAX_SCENARIOS,
) -> DataFrame:
    """Project revenue per aircraft type and ``uplift_percent``, capping growth at seat capacity.

    Flights with the same aircraft type and passenger count share a growth factor, so they are
    pre-aggregated. Scenarios are sent to every task, so more than ``max_scenarios`` is an error.
    """
    percents = [
        row[0] for row in scenarios.select("uplift_percent").take(max_scenarios + 1)
    ]
    if len(percents) > max_scenarios:
        raise ValueError(f"Give at most {max_scenarios} scenarios at a time")
    boarded = F.col("boarded")
    capacity = F.col("num_seats")
    uplift = F.col("uplift_percent")
    growth_factor = F.greatest(
        F.least(1 + uplift / 100, capacity / boarded), F.lit(1.0)
    )
    is_capped = boarded * (100 + uplift) > 100 * capacity
    return (
        boarded_flights(with_sales(flights, legs), passes, seats)
        .groupBy("aircraft_code", "num_seats", "boarded")
        .agg(F.count("*").alias("flights"), F.sum("revenue").alias("revenue"))
        .withColumn("uplift_percent", F.explode(F.array_distinct(F.lit(percents))))
        .groupBy("aircraft_code", "uplift_percent")
        .agg(
            F.sum("flights").alias("flight_count"),
            F.sum(F.when(is_capped, F.col("flights")).otherwise(0)).alias(
                "capped_flights"
            ),
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("revenue") * growth_factor).alias("scenario_revenue"),
        )
    )


def cabin_yield(flights: DataFrame, legs: DataFrame, seats: DataFrame) -> DataFrame:
    """Compute each cabin's share of seats sold and revenue per offered seat on arrived flights."""
    arrived = flights.filter(F.col("status") == "Arrived").select(
        "flight_id", "aircraft_code"
    )
    cabin_sales = (
        sales_per_flight(legs, "fare_conditions")
        .join(arrived, "flight_id")
        .groupBy(CABIN_KEYS)
        .agg(
            F.sum("ticket_count").alias("seats_sold"), F.sum("revenue").alias("revenue")
        )
    )
    return (
        cabin_seat_counts(seats)
        .join(arrived.groupBy("aircraft_code").count(), "aircraft_code")
        .join(cabin_sales, CABIN_KEYS, "left")
        .select(
            *CABIN_KEYS,
            (F.col("cabin_seats") * F.col("count")).alias("seats_offered"),
            or_zero("seats_sold").alias("seats_sold"),
            or_zero("revenue").alias("revenue"),
        )
        .withColumn("sold_share", F.col("seats_sold") / F.col("seats_offered"))
        .withColumn("revenue_per_seat", F.col("revenue") / F.col("seats_offered"))
    )
