"""Persisted tables that are updated incrementally by departure month or ingestion quarter."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.dates import format_year_month
from tallyglass.functions.numbers import sum_or_zero
from tallyglass.plans.airline.facts import (
    MONTH_COLUMN,
    booking_day,
    dated_bookings,
    with_occupancy,
    with_sales,
)
from tallyglass.sources.batches import iter_quarterly_batches, write_batch
from tallyglass.sources.merged import MergedTable
from tallyglass.sources.tables import write_partitioned_table, write_table

# Each daily row stores subtotals by ingestion quarter so that a quarter can be reprocessed.
TOTALS_SCHEMA = (
    "booking_count bigint, total_amount bigint, last_recorded_at timestamp_ntz"
)
DAILY_TOTALS_SCHEMA = f"date date, {TOTALS_SCHEMA}, by_quarter array<struct<quarter string, {TOTALS_SCHEMA}>>"


def flight_mart(
    flights: DataFrame, legs: DataFrame, passes: DataFrame, seats: DataFrame
) -> DataFrame:
    """Return sales, boardings and capacity for every flight."""
    return with_occupancy(with_sales(flights, legs), passes, seats).select(
        "flight_id",
        format_year_month("scheduled_departure").alias(MONTH_COLUMN),
        "aircraft_code",
        "ticket_count",
        "revenue",
        "boarded",
        "num_seats",
        "occupancy_rate",
    )


def write_by_month(
    df: DataFrame, output_dir: str, name: str, month: str | None = None
) -> DataFrame:
    """Write all monthly partitions, or overwrite one 'YYYY-MM', and return the full table."""
    if month is None:
        return write_partitioned_table(
            df.hint("rebalance", MONTH_COLUMN), output_dir, name, by=MONTH_COLUMN
        )
    if not re.fullmatch(r"\d{4}-\d{2}", month):
        raise ValueError(f"A month is written as YYYY-MM, not {month!r}")
    path = f"{output_dir}/{name}"
    write_table(
        df.filter(F.col(MONTH_COLUMN) == month).drop(MONTH_COLUMN),
        path,
        f"{MONTH_COLUMN}={month}",
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def daily_totals_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the daily totals table, which has one row per booking date."""
    return MergedTable(spark, f"{output_dir}/daily_totals", DAILY_TOTALS_SCHEMA)


def load_bookings(
    bookings: DataFrame, output_dir: str, new_rows: DataFrame | None = None
) -> DataFrame:
    """Merge new or changed ingestion quarters and return the daily totals.

    Each quarter replaces its previous subtotals, so the load is idempotent and safe to run at any
    time. Quarters removed from the source are retained. Bookings without a parseable date are first
    quarantined in a directory per quarter. If ``new_rows`` is given, only its quarters are read.
    """
    table = daily_totals_table(bookings.sparkSession, output_dir)
    for batch, batch_df in iter_quarterly_batches(bookings, "recorded_at", new_rows):
        if not table.has(batch):
            write_batch(
                batch_df.filter(booking_day().isNull()),
                f"{output_dir}/undated",
                batch.name,
            )
            table.replace(batch, _upsert_quarter(table.read(), batch.name, batch_df))
    return table.read().drop("by_quarter")


def _upsert_quarter(
    daily_totals: DataFrame, quarter: str, bookings: DataFrame
) -> DataFrame:
    """Return the daily totals with the subtotals for ``quarter`` recomputed from ``bookings``."""
    per_booking = dated_bookings(bookings).withColumns(
        {"booking_count": F.lit(1), "last_recorded_at": F.col("recorded_at")}
    )
    quarter_totals = per_booking.groupBy("date", F.lit(quarter).alias("quarter")).agg(
        *_totals()
    )
    other_quarters = daily_totals.select("date", F.inline("by_quarter")).filter(
        F.col("quarter") != quarter
    )
    subtotals = F.collect_list(F.struct(quarter_totals.drop("date").columns)).alias(
        "by_quarter"
    )
    return (
        other_quarters.unionByName(quarter_totals)
        .groupBy("date")
        .agg(*_totals(), subtotals)
    )


def _totals() -> list[Column]:
    return [
        F.sum("booking_count").alias("booking_count"),
        sum_or_zero("total_amount").alias("total_amount"),
        F.max("last_recorded_at").alias("last_recorded_at"),
    ]
