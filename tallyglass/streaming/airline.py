"""Sales and boarding metrics over streams of bookings, tickets and boarding passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import as_flag, sum_or_zero
from tallyglass.plans.airline.facts import dated_bookings, seat_counts
from tallyglass.sources.batches import Batch
from tallyglass.sources.merged import LayeredTable
from tallyglass.streaming.runner import LiveTable, deduplicate_stream, start_merge_query

DAILY_SALES_SCHEMA = (
    "date date, booking_count bigint, ticket_count bigint, total_amount bigint"
)
BOARDINGS_SCHEMA = "flight_id bigint, boarded bigint"


def track_daily_sales(
    bookings: DataFrame, tickets: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Maintain booking counts, ticket counts and revenue per booking date.

    The two streams are unioned into one stateful aggregation keyed by booking. Unlike a
    stream-stream join, this holds counts in state rather than ticket rows. Each batch contains its
    own events and the updated totals of the affected bookings, so new bookings are detected from
    counts alone, without timestamps. A new booking adds itself and any early-arriving tickets to
    its date; an existing booking adds only the tickets in the current batch.
    """
    path = f"{output_dir}/daily_sales"
    daily_sales = LayeredTable(
        bookings.sparkSession, path, DAILY_SALES_SCHEMA, _sum_by_first_column
    )
    one = F.lit(1).cast("bigint")
    dated_df = dated_bookings(bookings)
    booking_events = dated_df.select(
        "book_ref", "date", "total_amount", one.alias("booked")
    )
    ticket_events = tickets.select("book_ref", one.alias("tickets"))
    events = booking_events.unionByName(ticket_events, allowMissingColumns=True).dropna(
        subset="book_ref"
    )
    totals = events.groupBy("book_ref").agg(
        *(F.max(name).alias(name) for name in ("date", "total_amount")),
        *(F.sum(name).alias(f"{name}_so_far") for name in ("booked", "tickets")),
    )

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        daily_sales.add(batch, _compute_sales_deltas(batch_df))

    changes = totals.unionByName(
        events.drop("date", "total_amount"), allowMissingColumns=True
    )
    return LiveTable(
        start_merge_query(changes, merge_batch, output_dir, every), daily_sales.read
    )


def track_flight_occupancy(
    boarding_passes: DataFrame,
    flights: DataFrame,
    seats: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> LiveTable:
    """Maintain occupancy per boarded flight, deduplicating boarding passes by flight and ticket.

    Only ``boarding_passes`` is a stream. Each batch stores the new boardings of the affected
    flights. Flights and seats are joined at read time, which drops passes for unknown flights.
    """
    path = f"{output_dir}/boardings"
    boardings = LayeredTable(
        boarding_passes.sparkSession, path, BOARDINGS_SCHEMA, _sum_by_first_column
    )

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        boardings.add(batch, batch_df.select("flight_id", F.lit(1).alias("boarded")))

    def read_occupancy() -> DataFrame:
        flight_capacity = flights.join(seat_counts(seats), "aircraft_code", "left")
        rate = (F.col("boarded") / F.col("num_seats")).alias("occupancy_rate")
        boarded_flights = boardings.read().join(flight_capacity, "flight_id")
        return boarded_flights.select(
            "flight_id", "aircraft_code", "boarded", "num_seats", rate
        )

    unique_passes = deduplicate_stream(boarding_passes.select("flight_id", "ticket_no"))
    return LiveTable(
        start_merge_query(unique_passes, merge_batch, output_dir, every), read_occupancy
    )


def _compute_sales_deltas(totals_and_events: DataFrame) -> DataFrame:
    is_new = F.sum("booked") == F.sum("booked_so_far")
    ticket_delta = F.when(is_new, F.sum("tickets_so_far")).otherwise(F.sum("tickets"))
    booking_deltas = totals_and_events.groupBy("book_ref").agg(
        F.max("date").alias("date"),
        as_flag(is_new).alias("booking_count"),
        ticket_delta.alias("ticket_count"),
        F.when(is_new, F.max("total_amount")).alias("total_amount"),
    )
    return booking_deltas.drop("book_ref").dropna(subset="date")


def _sum_by_first_column(additions: DataFrame) -> DataFrame:
    """Group by the first column and sum the remaining columns."""
    key, *measures = additions.columns
    return additions.groupBy(key).agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )
