"""Route performance and its relationship to service ratings, fares and aircraft type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.aggregates import pearson, varies
from tallyglass.functions.numbers import is_finite
from tallyglass.operators.effects import AdditiveModel, fit_additive_model
from tallyglass.operators.sketches import approx_distinct
from tallyglass.operators.skew import salted_join
from tallyglass.plans.airline.facts import (
    ROUTE_KEYS,
    boarded_flights,
    has_occupancy,
    with_occupancy,
    with_sales,
)


def route_performance(
    flights: DataFrame,
    legs: DataFrame,
    passes: DataFrame,
    seats: DataFrame,
    airports: DataFrame,
) -> DataFrame:
    """Return each route's cities, flight count, sales, and occupancy on flights with boardings."""

    def select_cities(prefix: str) -> DataFrame:
        return airports.select("airport_code", "city").toDF(
            f"{prefix}_airport", f"{prefix}_city"
        )

    boarded, capacity = (
        F.sum(F.when(has_occupancy(), F.col(c))) for c in ("boarded", "num_seats")
    )
    measures = {
        "flight_count": F.count("*"),
        "ticket_count": F.sum("ticket_count"),
        "revenue": F.sum("revenue"),
        "occupancy_rate": boarded / capacity,
    }
    return (
        with_occupancy(with_sales(flights, legs), passes, seats)
        .groupBy(ROUTE_KEYS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(select_cities("departure"), "departure_airport", "left")
        .join(select_cities("arrival"), "arrival_airport", "left")
        .select(*ROUTE_KEYS, "departure_city", "arrival_city", *measures)
    )


def service_correlations(
    flights: DataFrame, legs: DataFrame, passes: DataFrame, seats: DataFrame
) -> DataFrame:
    """Return Pearson's r of ``service_score`` with occupancy and revenue on rated, boarded flights."""
    rated_flights = with_sales(flights.filter(is_finite("service_score")), legs)
    return boarded_flights(rated_flights, passes, seats).agg(
        F.count("*").alias("flight_count"),
        pearson("service_score", "occupancy_rate").alias("occupancy_correlation"),
        pearson("service_score", "revenue").alias("revenue_correlation"),
    )


def price_elasticity(
    flights: DataFrame,
    legs: DataFrame,
    passes: DataFrame,
    seats: DataFrame,
    min_flights: int = 3,
) -> DataFrame:
    """Fit a least-squares regression of ln(occupancy) on ln(mean paid Economy fare) per route."""
    economy_legs = legs.filter(
        (F.col("fare_conditions") == "Economy") & (F.col("amount") > 0)
    )
    fares = economy_legs.groupBy("flight_id").agg(F.avg("amount").alias("fare"))
    priced_flights = flights.dropna(subset=ROUTE_KEYS).join(fares, "flight_id")
    y, x = F.log("occupancy_rate"), F.log("fare")
    return (
        boarded_flights(priced_flights, passes, seats)
        .groupBy(ROUTE_KEYS)
        .agg(
            F.count("*").alias("flight_count"),
            F.when(varies("fare"), F.regr_slope(y, x)).alias("elasticity"),
            F.when(varies("fare"), F.regr_intercept(y, x)).alias("intercept"),
        )
        .filter(F.col("flight_count") >= min_flights)
    )


def fit_route_and_aircraft(flight_occupancy: DataFrame) -> AdditiveModel:
    """Fit an additive model of boarded flights' occupancy with route and aircraft type effects."""
    return fit_additive_model(
        flight_occupancy, "occupancy_rate", ROUTE_KEYS, ["aircraft_code"]
    )


def fitted_occupancy(flight_occupancy: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return observed and fitted occupancy per route and aircraft type."""
    observed = flight_occupancy.groupBy(*ROUTE_KEYS, "aircraft_code").agg(
        F.count("*").alias("flight_count"),
        F.avg("occupancy_rate").alias("mean_occupancy"),
    )
    return model.predict(observed, "fitted_occupancy")


def approx_route_passengers(
    legs: DataFrame, tickets: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return the exact leg count and approximate distinct passenger count per route."""
    leg_keys = legs.select("ticket_no", "flight_id")
    passenger_legs = salted_join(
        leg_keys, tickets.select("ticket_no", "passenger_id"), ["ticket_no"]
    )
    flight_routes = flights.select("flight_id", *ROUTE_KEYS)
    return (
        salted_join(passenger_legs, flight_routes, ["flight_id"], skew_source=legs)
        .groupBy(ROUTE_KEYS)
        .agg(
            F.count("*").alias("leg_count"),
            approx_distinct("passenger_id").alias("passengers"),
        )
    )
