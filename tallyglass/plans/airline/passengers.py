"""Monthly passenger bitmaps per route, supporting exact distinct counts over any period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.dates import format_year_month
from tallyglass.operators import bitmaps
from tallyglass.operators.skew import salted_join
from tallyglass.plans.airline.facts import MONTH_COLUMN, ROUTE_KEYS


def monthly_passengers(
    legs: DataFrame, tickets: DataFrame, flights: DataFrame
) -> DataFrame:
    """Build bitmaps of known passenger IDs per route and departure month, for any flight status."""
    month_start = F.trunc(F.col("scheduled_departure").cast("date"), "month").alias(
        "month_start"
    )
    dated_flights = flights.select("flight_id", *ROUTE_KEYS, month_start).dropna(
        subset="month_start"
    )
    route_legs = salted_join(
        legs.select("ticket_no", "flight_id"), dated_flights, ["flight_id"]
    )
    ticket_passengers = tickets.select("ticket_no", "passenger_id").dropna()
    passenger_legs = salted_join(
        route_legs, ticket_passengers, ["ticket_no"], skew_source=legs
    )
    monthly_bitmaps = bitmaps.to_bitmaps(
        passenger_legs, [*ROUTE_KEYS, "month_start"], "passenger_id"
    )
    return monthly_bitmaps.withColumn(MONTH_COLUMN, format_year_month("month_start"))


def passenger_retention(monthly_bitmaps: DataFrame) -> DataFrame:
    """Count distinct, returning and cumulative passengers per route and month."""
    metric_cols = "passengers", "returning_passengers", "passengers_to_date"
    return bitmaps.compute_retention(monthly_bitmaps, ROUTE_KEYS, "month_start").toDF(
        *ROUTE_KEYS, "month_start", *metric_cols
    )
