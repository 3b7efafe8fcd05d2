"""Airline queries over a data directory. Jobs write to a new subdirectory of shared storage."""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.plans.airline import (
    jobs,
    models,
    occupancy,
    offers,
    pricing,
    quality,
    routes,
    sales,
)
from tallyglass.session import generate_output_path
from tallyglass.sources.tables import discover_tables, read_tables

OCCUPANCY_TABLES = ("flights", "boarding_passes", "seats")
SALES_TABLES = ("ticket_flights", "tickets", "bookings", "flights")


def operations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study and return the projected turnover at 10% higher occupancy."""
    return jobs.run_operations_study(
        spark, data_dir, generate_output_path(spark, "airline-operations")
    )


def route_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute costs for arrived flights and return profit and break-even occupancy per route."""
    return jobs.run_profit_study(
        spark, data_dir, generate_output_path(spark, "airline-profit")
    )


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate unique and foreign keys, quarantine the failing rows and count them by rule."""
    return jobs.check_integrity(
        spark, data_dir, generate_output_path(spark, "airline-integrity")
    )


def flight_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-flight table of sales, boardings and capacity."""
    return jobs.build_flight_mart(
        spark, data_dir, generate_output_path(spark, "airline-mart")
    )


def bucketed_flight_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket flights, legs and boarding passes, then join them into the mart without a shuffle."""
    return jobs.bucket_by_flight(
        spark, data_dir, generate_output_path(spark, "airline-buckets")
    )


def route_passenger_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct, returning and cumulative passengers per route from stored monthly sets."""
    return jobs.summarise_passengers(
        spark, data_dir, generate_output_path(spark, "airline-passengers")
    )


def revenue_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load bookings into the daily totals table in quarterly batches."""
    return jobs.load_daily_revenue(
        spark, data_dir, generate_output_path(spark, "airline-revenue")
    )


def route_aircraft_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose occupancy into route and aircraft type effects."""
    return jobs.explain_occupancy(
        spark, data_dir, generate_output_path(spark, "airline-effects")
    )


def data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored data type and null count of every column in the airline tables."""
    return quality.audit_tables(spark, discover_tables(spark, data_dir, jobs.TABLES))


def booking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings whose total does not match the sum of their leg fares."""
    tables = read_tables(spark, data_dir, "bookings", "tickets", "ticket_flights")
    return quality.booking_reconciliation(*tables)


def daily_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets booked per day."""
    return sales.daily_tickets(*read_tables(spark, data_dir, "tickets", "bookings"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total booking amount per day."""
    return sales.daily_revenue(*read_tables(spark, data_dir, "bookings"))


def booking_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's local time, UTC time and ingestion delay."""
    return sales.booking_times(*read_tables(spark, data_dir, "bookings"))


def average_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare by fare class and aircraft type."""
    return sales.average_fare(
        *read_tables(spark, data_dir, "ticket_flights", "flights")
    )


def revenue_per_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legs sold, revenue and revenue per leg for each aircraft type."""
    return sales.revenue_per_ticket(
        *read_tables(spark, data_dir, "ticket_flights", "flights")
    )


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per aircraft type."""
    return sales.total_revenue(
        *read_tables(spark, data_dir, "ticket_flights", "flights")
    )


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legs sold, revenue and revenue per leg for each aircraft type and year."""
    return sales.yearly_revenue(
        *read_tables(spark, data_dir, "ticket_flights", "flights")
    )


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and year-over-year growth per aircraft type, including archived years."""
    legs, flights = (
        sales.with_archive(*read_tables(spark, data_dir, table, f"{table}_archive"))
        for table in ("ticket_flights", "flights")
    )
    return sales.yearly_growth(legs, flights)


def fare_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legs sold and mean fare by fare class and weeks to departure."""
    return sales.fare_by_lead_time(*read_tables(spark, data_dir, *SALES_TABLES))


def large_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aircraft types with more than 100 seats."""
    return occupancy.large_aircraft(*read_tables(spark, data_dir, "seats"))


def aircraft_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean occupancy rate per aircraft type."""
    return occupancy.aircraft_occupancy(
        *read_tables(spark, data_dir, *OCCUPANCY_TABLES)
    )


def occupancy_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft type's occupancy before and after a 10% uplift."""
    return occupancy.occupancy_uplift(*read_tables(spark, data_dir, *OCCUPANCY_TABLES))


def turnover_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected turnover at 10% higher occupancy without running the full study."""
    return occupancy.turnover_uplift(*read_tables(spark, data_dir, *jobs.FLIGHT_TABLES))


def occupancy_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project revenue with 5, 10 and 20% more passengers, capped at each flight's capacity."""
    tables = read_tables(spark, data_dir, *jobs.FLIGHT_TABLES)
    return occupancy.occupancy_scenarios(*tables, occupancy.scenario_table(spark))


def cabin_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of seats sold and the revenue per available seat for each cabin."""
    tables = read_tables(spark, data_dir, "flights", "ticket_flights", "seats")
    return occupancy.cabin_yield(*tables)


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight count, revenue and occupancy per route."""
    tables = read_tables(spark, data_dir, *jobs.FLIGHT_TABLES, "airports_data")
    return routes.route_performance(*tables)


def service_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate service ratings with occupancy and revenue."""
    return routes.service_correlations(
        *read_tables(spark, data_dir, *jobs.FLIGHT_TABLES)
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of each route's occupancy with respect to its Economy fare."""
    return routes.price_elasticity(*read_tables(spark, data_dir, *jobs.FLIGHT_TABLES))


def approx_route_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct passenger count per route."""
    tables = read_tables(spark, data_dir, "ticket_flights", "tickets", "flights")
    return routes.approx_route_passengers(*tables)


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast occupancy for later flights with a model trained on earlier ones."""
    return models.forecast_occupancy(*read_tables(spark, data_dir, *OCCUPANCY_TABLES))


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for later legs with a model trained on earlier ones."""
    return models.predict_fares(*read_tables(spark, data_dir, *SALES_TABLES))


def offer_acceptance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each later offer's acceptance probability at its quoted fare and at 10% more."""
    return offers.predict_acceptance(
        *read_tables(spark, data_dir, "fare_offers", "flights")
    )


def dynamic_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a fare for each cabin of each upcoming flight."""
    tables = read_tables(spark, data_dir, *SALES_TABLES, "seats", "fare_offers")
    return pricing.recommend_fares(*tables).drop(
        "expected_demand", "expected_revenue_gain"
    )


def demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the demand forecast's error on held-out flights with a naive mean baseline."""
    return pricing.backtest_demand(
        *read_tables(spark, data_dir, *SALES_TABLES, "seats")
    )
