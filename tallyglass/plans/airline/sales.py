"""Ticket sales, revenue and fare reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.dates import parse_local_time, parse_offset_minutes
from tallyglass.functions.numbers import percent_of, sum_or_zero
from tallyglass.operators.skew import salted_join
from tallyglass.plans.airline.facts import (
    dated_bookings,
    lead_days,
    sales_per_flight,
    with_booking_day,
)

# Ad hoc query against the operational database: per-flight sales for a single fare class.
CLASS_SALES_BY_FLIGHT_SQL = """
    SELECT flight_id, scheduled_departure, aircraft_code, count(*) AS ticket_count,
        sum(amount) AS total_revenue, avg(amount) AS avg_amount
    FROM flights JOIN ticket_flights USING (flight_id)
    WHERE status = :status AND scheduled_departure >= :from_date AND fare_conditions = :fare_class
    GROUP BY flight_id, scheduled_departure, aircraft_code"""


def daily_tickets(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Count the tickets booked per day, omitting days with no tickets."""
    per_booking = tickets.groupBy("book_ref").count()
    joined = dated_bookings(bookings).join(per_booking, "book_ref")
    return joined.groupBy("date").agg(F.sum("count").alias("ticket_count"))


def daily_revenue(bookings: DataFrame) -> DataFrame:
    """Return the total booking amount per day, omitting days with no bookings."""
    by_day = dated_bookings(bookings).groupBy("date")
    return by_day.agg(sum_or_zero("total_amount").alias("total_amount"))


def booking_times(bookings: DataFrame) -> DataFrame:
    """Return each booking's local time, UTC time and ingestion delay in whole seconds.

    If ``book_date`` has no UTC offset, none is assumed and only the local time is populated.
    """
    local_time = parse_local_time("book_date")
    utc_offset = parse_offset_minutes("book_date")
    return (
        bookings.withColumns(
            {"booked_at": local_time, "utc_offset_minutes": utc_offset}
        )
        .withColumn(
            "booked_at_utc",
            F.expr("timestampadd(MINUTE, -utc_offset_minutes, booked_at)"),
        )
        .selectExpr(
            "book_ref",
            "booked_at",
            "utc_offset_minutes",
            "booked_at_utc",
            "(recorded_at - booked_at_utc) div INTERVAL 1 SECOND AS recording_delay_seconds",
        )
    )


def average_fare(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the mean fare by fare class and aircraft type."""
    return (
        sales_per_flight(legs, "fare_conditions")
        .join(flights, "flight_id")
        .groupBy("fare_conditions", "aircraft_code")
        .agg(F.try_divide(F.sum("revenue"), F.sum("priced_count")).alias("avg_amount"))
    )


def revenue_per_ticket(
    legs: DataFrame, flights: DataFrame, whole_units: bool = False
) -> DataFrame:
    """Return legs sold, revenue and revenue per leg for each aircraft type across all years.

    With ``whole_units``, revenue per leg is truncated toward zero, as in SQL integer division.
    """
    return _aggregate_sales(legs, flights, ["aircraft_code"], whole_units)


def yearly_revenue(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Return :func:`revenue_per_ticket` by departure year; undated flights have a null year."""
    flights_with_year = flights.withColumn(
        "departure_year", F.year("scheduled_departure")
    )
    return _aggregate_sales(
        legs, flights_with_year, ["aircraft_code", "departure_year"]
    )


def yearly_growth(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Return :func:`yearly_revenue` for dated flights, with year-over-year growth in percent.

    Growth is null if the aircraft type had no revenue in the prior year, even if it had some earlier.
    """
    prior_year_window = (
        Window.partitionBy("aircraft_code")
        .orderBy("departure_year")
        .rangeBetween(-1, -1)
    )
    growth = (
        percent_of("total_revenue", F.sum("total_revenue").over(prior_year_window))
        - 100
    )
    dated_flights = flights.dropna(subset=["scheduled_departure"])
    return yearly_revenue(legs, dated_flights).withColumn(
        "revenue_growth_percent", growth
    )


def with_archive(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Union current and archived flights or legs, tagging IDs by source to avoid collisions."""

    def tag_flight_id(df: DataFrame, is_archived: bool) -> DataFrame:
        return df.withColumn("flight_id", F.struct("flight_id", F.lit(is_archived)))

    return tag_flight_id(current, False).unionByName(tag_flight_id(archive, True))


def total_revenue(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Return total revenue per aircraft type."""
    return revenue_per_ticket(legs, flights).select("aircraft_code", "total_revenue")


def fare_by_lead_time(
    legs: DataFrame, tickets: DataFrame, bookings: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return legs sold and mean fare by fare class and booking lead time in whole weeks."""
    booked_legs = with_booking_day(legs, tickets, bookings).filter(
        F.col("booked_on").isNotNull()
    )
    departures = flights.select("flight_id", "scheduled_departure").dropna()
    return (
        salted_join(booked_legs, departures, ["flight_id"], skew_source=legs)
        .groupBy("fare_conditions", F.floor(lead_days() / 7).alias("weeks_ahead"))
        .agg(F.count("*").alias("ticket_count"), F.avg("amount").alias("avg_amount"))
    )


def _aggregate_sales(
    legs: DataFrame, flights: DataFrame, keys: list[str], whole_units: bool = False
) -> DataFrame:
    revenue = F.col("total_revenue")
    count = F.col("ticket_count")
    avg_revenue = (
        F.call_function("div", revenue, count) if whole_units else revenue / count
    )
    return (
        sales_per_flight(legs)
        .join(flights, "flight_id")
        .groupBy(keys)
        .agg(
            F.sum("ticket_count").alias("ticket_count"),
            F.sum("revenue").alias("total_revenue"),
        )
        .withColumn("avg_revenue_per_ticket", avg_revenue)
    )
