"""Flight, booking and leg transformations shared by the airline analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.dates import parse_local_date
from tallyglass.operators.skew import salted_join

ROUTE_KEYS = ["departure_airport", "arrival_airport"]
CABIN_KEYS = ["aircraft_code", "fare_conditions"]
MONTH_COLUMN = "departure_month"


def dated_bookings(bookings: DataFrame) -> DataFrame:
    """Add the local booking date as ``date``, dropping rows whose ``book_date`` fails to parse."""
    return bookings.withColumn("date", booking_day()).dropna(subset=["date"])


def booking_day() -> Column:
    """Parse the local date from ``book_date``, ignoring its UTC offset; null if unparseable."""
    return parse_local_date("book_date")


def lead_days() -> Column:
    """Return the days from ``booked_on`` to scheduled departure; negative if booked afterwards."""
    return F.datediff(F.col("scheduled_departure").cast("date"), "booked_on")


def with_booking_day(
    legs: DataFrame,
    tickets: DataFrame,
    bookings: DataFrame,
    skew_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``booked_on`` to legs; null if a leg has no ticket, booking or valid booking date."""
    dates = dated_bookings(bookings).select(
        "book_ref", F.col("date").alias("booked_on")
    )
    ticket_dates = salted_join(
        tickets.select("ticket_no", "book_ref").dropna(), dates, ["book_ref"]
    )
    return salted_join(
        legs,
        ticket_dates.drop("book_ref"),
        ["ticket_no"],
        "left",
        skew_source=skew_source,
    )


def seat_counts(seats: DataFrame) -> DataFrame:
    """Count seats per aircraft type as ``num_seats``."""
    return seats.groupBy("aircraft_code").agg(F.count("*").alias("num_seats"))


def cabin_seat_counts(seats: DataFrame) -> DataFrame:
    """Count seats per aircraft type and fare class as ``cabin_seats``, excluding null keys."""
    return (
        seats.dropna(subset=CABIN_KEYS)
        .groupBy(CABIN_KEYS)
        .agg(F.count("*").alias("cabin_seats"))
    )


def sales_per_flight(legs: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the leg count, non-null amount count and revenue by flight and ``keys``."""
    return legs.groupBy("flight_id", *keys).agg(
        F.count("*").alias("ticket_count"),
        F.count("amount").alias("priced_count"),
        F.sum("amount").alias("revenue"),
    )


def with_sales(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Add ``ticket_count`` and ``revenue`` to flights; both are 0 for flights with no legs."""
    sales = sales_per_flight(legs).drop("priced_count")
    return flights.join(sales, "flight_id", "left").fillna(
        0, ["ticket_count", "revenue"]
    )


def with_occupancy(
    flights: DataFrame, passes: DataFrame, seats: DataFrame
) -> DataFrame:
    """Add ``boarded``, ``num_seats`` and their uncapped ratio ``occupancy_rate`` to flights."""
    boarding_counts = passes.groupBy("flight_id").agg(F.count("*").alias("boarded"))
    return (
        flights.join(boarding_counts, "flight_id", "left")
        .fillna(0, ["boarded"])
        .join(seat_counts(seats), "aircraft_code", "left")
        .withColumn("occupancy_rate", F.col("boarded") / F.col("num_seats"))
    )


def has_occupancy() -> Column:
    """Check that a :func:`with_occupancy` row has boarded passengers and a known seat count."""
    return (F.col("boarded") > 0) & F.col("num_seats").isNotNull()


def boarded_flights(
    flights: DataFrame, passes: DataFrame, seats: DataFrame
) -> DataFrame:
    """Apply :func:`with_occupancy` and keep the flights that satisfy :func:`has_occupancy`."""
    return with_occupancy(flights, passes, seats).filter(has_occupancy())
