"""Jobs for the airline study. Rerunning a job overwrites its reports in ``output_dir``."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.operators.profiling import profile_tables
from tallyglass.plans.airline import (
    facts,
    occupancy,
    passengers,
    profit,
    quality,
    routes,
    sales,
    store,
)
from tallyglass.session import run_concurrently
from tallyglass.sources import sqlite
from tallyglass.sources.bucketed import BucketedTables
from tallyglass.sources.ledger import arrivals
from tallyglass.sources.tables import (
    inline_table,
    read_checked_tables,
    stage,
    write_reports,
    write_table,
)

FLIGHT_TABLES = ("flights", "ticket_flights", "boarding_passes", "seats")
TABLES = ("bookings", "tickets", *FLIGHT_TABLES, "airports_data")


def ingest_database(
    spark: SparkSession, files: str | Sequence[str], output_dir: str
) -> DataFrame:
    """Ingest SQLite files into ``output_dir``; return row, null and distinct counts per column."""
    tables = sqlite.ingest_database(spark, files, output_dir)
    return profile_tables(tables, count_distinct=True).drop(
        "column_position", "data_type"
    )


def query_database(
    spark: SparkSession,
    files: str | Sequence[str],
    output_dir: str,
    sql: str = sales.CLASS_SALES_BY_FLIGHT_SQL,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL with ``:name`` parameters directly against SQLite files and write the result."""
    return write_table(
        sqlite.query_database(spark, files, sql, parameters), output_dir, "answer"
    )


def run_operations_study(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write all operations reports and return occupancy and turnover per aircraft type."""
    tables = dict(zip(TABLES, read_checked_tables(spark, data_dir, *TABLES)))
    bookings, tickets, flights, legs, passes, seats, _ = tables.values()
    reports = {
        "data_audit": partial(quality.audit_tables, spark, tables),
        "large_aircraft": partial(occupancy.large_aircraft, seats),
        "daily_tickets": partial(sales.daily_tickets, tickets, bookings),
        "daily_revenue": partial(sales.daily_revenue, bookings),
        "average_fare": partial(sales.average_fare, legs, flights),
        "revenue_per_ticket": partial(sales.revenue_per_ticket, legs, flights),
        "turnover_uplift": partial(
            occupancy.turnover_uplift, flights, legs, passes, seats
        ),
    }
    return write_reports(spark, output_dir, reports)["turnover_uplift"]


def run_profit_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    seat_cost: float = profit.SEAT_COST,
    seat_km_cost: float = profit.SEAT_KM_COST,
) -> DataFrame:
    """Write profit per route at the given unit costs, and the flights that cannot be costed."""
    tables = read_checked_tables(spark, data_dir, *FLIGHT_TABLES, "airports_data")
    flight_costs = stage(profit.compute_flight_costs(*tables, seat_cost, seat_km_cost))
    reports = {
        "route_profit": partial(profit.route_profit, flight_costs),
        "uncosted_flights": partial(
            flight_costs.drop("cost").dropna, subset="uncosted_because"
        ),
    }
    return write_reports(spark, output_dir, reports)["route_profit"]


def check_integrity(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write each rule's failing rows to ``quarantine/<rule>``; return checked and failed counts."""
    tables = dict(zip(TABLES, read_checked_tables(spark, data_dir, *TABLES)))

    def check_rule(rule: quality.IntegrityRule) -> tuple[str, int, int]:
        df = tables[rule.table]
        violations = rule.failing_rows(df).withColumn("rule_name", F.lit(rule.name))
        quarantined = write_table(violations, f"{output_dir}/quarantine", rule.name)
        return rule.name, df.count(), quarantined.count()

    results = run_concurrently(spark, check_rule, quality.integrity_rules(tables))
    return inline_table(
        spark, results, "rule_name string, rows_checked bigint, rows_failed bigint"
    )


def build_flight_mart(
    spark: SparkSession, data_dir: str, output_dir: str, month: str | None = None
) -> DataFrame:
    """Build the flight mart, or rebuild one 'YYYY-MM' partition, and return the stored table."""
    mart = store.flight_mart(*read_checked_tables(spark, data_dir, *FLIGHT_TABLES))
    return store.write_by_month(mart, output_dir, "flight_mart", month)


def bucket_by_flight(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write flights, legs and passes bucketed by ``flight_id``; return the mart built from them.

    Later per-flight analyses can use ``BucketedTables.open`` to avoid shuffling these tables.
    """
    *fact_tables, seats = read_checked_tables(spark, data_dir, *FLIGHT_TABLES)
    tables = dict(zip(("flights", "legs", "passes"), fact_tables))
    bucketed = BucketedTables.write(tables, "flight_id", f"{output_dir}/by_flight")
    return bucketed.per_key(
        lambda flight_tables: store.flight_mart(**flight_tables, seats=seats)
    )


def summarise_passengers(
    spark: SparkSession, data_dir: str, output_dir: str, month: str | None = None
) -> DataFrame:
    """Write passenger bitmaps per route and month, or rebuild one 'YYYY-MM', and return retention.

    Retention uses only the stored monthly bitmaps, so tickets for past months are no longer needed.
    """
    tables = read_checked_tables(
        spark, data_dir, "ticket_flights", "tickets", "flights"
    )
    monthly_bitmaps = passengers.monthly_passengers(*tables)
    stored_bitmaps = store.write_by_month(
        monthly_bitmaps, output_dir, "route_passengers", month
    )
    return passengers.passenger_retention(stored_bitmaps)


def load_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally update the stored daily booking totals, resuming from the previous run."""
    with arrivals(spark, data_dir, "bookings", output_dir) as (bookings, added):
        return store.load_bookings(bookings, output_dir, added)


def explain_occupancy(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write route and aircraft effects on occupancy, and return fitted values per combination.

    A route's effect includes the overall mean, so the two effects add up to the fitted occupancy.
    """
    flights, passes, seats = read_checked_tables(
        spark, data_dir, "flights", "boarding_passes", "seats"
    )
    valid_flights = facts.boarded_flights(
        flights.dropna(subset=facts.ROUTE_KEYS), passes, seats
    )
    training_data = stage(
        valid_flights.select(*facts.ROUTE_KEYS, "aircraft_code", "occupancy_rate")
    )
    model = routes.fit_route_and_aircraft(training_data)
    by_route, by_aircraft = (effect.table for effect in model.effects)
    reports = {
        "route_effects": lambda: by_route.withColumn(
            "effect", F.col("effect") + model.baseline
        ),
        "aircraft_effects": lambda: by_aircraft,
    }
    write_reports(spark, output_dir, reports)
    return routes.fitted_occupancy(training_data, model)
