"""Route profitability based on caller-supplied cost rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import clamp, is_finite
from tallyglass.plans.airline.facts import ROUTE_KEYS, with_occupancy, with_sales

EARTH_RADIUS_KM = 6371

# Fixed cost per available seat per flight, and variable cost per available seat-kilometre.
SEAT_COST, SEAT_KM_COST = 1500.0, 2.0


def compute_flight_costs(
    flights: DataFrame,
    legs: DataFrame,
    passes: DataFrame,
    seats: DataFrame,
    airports: DataFrame,
    seat_cost: float = SEAT_COST,
    seat_km_cost: float = SEAT_KM_COST,
) -> DataFrame:
    """Return revenue, boardings, distance and ``cost`` per arrived flight, including empty ones.

    ``uncosted_because`` flags flights with a missing seat count or missing airport coordinates.
    """
    valid_airports = airports.filter(is_finite("latitude") & is_finite("longitude"))
    coords = F.struct(
        *(F.radians(name).alias(name) for name in ("latitude", "longitude"))
    )
    arrived_flights = flights.filter(F.col("status") == "Arrived")
    enriched = with_occupancy(with_sales(arrived_flights, legs), passes, seats)
    for airport_col, coords_col in zip(ROUTE_KEYS, ("origin", "destination")):
        airport_coords = valid_airports.select("airport_code", coords).toDF(
            airport_col, coords_col
        )
        enriched = enriched.join(airport_coords, airport_col, "left")

    distance = _great_circle_km(F.col("origin"), F.col("destination"))
    reason = F.when(F.col("num_seats").isNull(), "no seats").when(
        distance.isNull(), "no position"
    )
    return enriched.select(
        "flight_id",
        *ROUTE_KEYS,
        "aircraft_code",
        "num_seats",
        "boarded",
        "revenue",
        distance.alias("distance_km"),
        (F.col("num_seats") * (seat_cost + seat_km_cost * distance)).alias("cost"),
        reason.alias("uncosted_because"),
    )


def route_profit(costed: DataFrame) -> DataFrame:
    """Return each route's profit per seat and break-even occupancy at current fares.

    Break-even occupancy can exceed 1. It is null for routes without passengers or positive revenue.
    """
    revenue = F.sum("revenue")
    cost = F.sum("cost")
    capacity = F.sum("num_seats")
    occupancy = F.sum("boarded") / capacity
    measures = {
        "distance_km": F.max("distance_km"),
        "flight_count": F.count("*"),
        "loss_flights": F.count_if(F.col("revenue") < F.col("cost")),
        "seats_offered": capacity,
        "revenue": revenue,
        "cost": cost,
        "profit_per_seat": (revenue - cost) / capacity,
        "occupancy_rate": occupancy,
        "break_even_occupancy": F.when(
            (revenue > 0) & (occupancy > 0), occupancy * cost / revenue
        ),
    }
    by_route = costed.filter(F.col("uncosted_because").isNull()).groupBy(ROUTE_KEYS)
    return by_route.agg(*(measure.alias(name) for name, measure in measures.items()))


def _great_circle_km(a: Column, b: Column) -> Column:
    """Compute distance with the haversine formula, which stays accurate for nearby airports."""
    lat_term, lon_term = (
        F.sin((a[name] - b[name]) / 2) ** 2 for name in ("latitude", "longitude")
    )
    haversine = lat_term + F.cos(a.latitude) * F.cos(b.latitude) * lon_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamp(haversine, 0.0, 1.0)))
