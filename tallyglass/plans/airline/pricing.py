"""Fare recommendations for each cabin of upcoming flights.

Arrived flights provide the typical share of seats sold per route and cabin, and the booking curve
by days to departure. Together these forecast the remaining demand at the baseline fare. The
price test estimates how demand responds to fare changes. The recommended fare maximises
expected revenue from the remaining seats (Gallego and van Ryzin, Management Science 1994).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.dates import start_of_day_literal
from tallyglass.functions.numbers import or_zero
from tallyglass.operators.effects import AdditiveModel, fit_additive_model
from tallyglass.operators.skew import Lookup
from tallyglass.plans.airline.facts import (
    ROUTE_KEYS,
    cabin_seat_counts,
    sales_per_flight,
)
from tallyglass.plans.airline.models import SHRINKAGE, TRAINING_END, paid_legs, weekday
from tallyglass.plans.airline.offers import PriceResponse, quoted_fares
from tallyglass.session import run_steps_concurrently
from tallyglass.sources.tables import stage

FLIGHT_CABIN = ["flight_id", "fare_conditions"]
DAYS_TO_DEPARTURE = "days_to_departure"

# Min and max candidate fares as a percentage of the baseline fare. Matches the price test range.
FARE_PERCENTS = (60, 170)
PRICING_DAY = date(2023, 12, 10)


@dataclass(frozen=True)
class DemandForecast:
    """Demand model combining a cabin's typical share of seats sold with its booking curve."""

    shares: AdditiveModel
    curves: Lookup

    @classmethod
    def fit(cls, flown_cabins: DataFrame, flown_legs: DataFrame) -> "DemandForecast":
        """Fit the model on the cabins and paid legs of arrived flights."""
        factors = ROUTE_KEYS, ["fare_conditions", "aircraft_code", "weekday"]
        share_model = fit_additive_model(
            flown_cabins, "sold_share", *factors, shrinkage=SHRINKAGE, default=1.0
        )
        return cls(
            share_model,
            Lookup.of(
                _booking_curves(flown_legs), ["fare_conditions", DAYS_TO_DEPARTURE]
            ),
        )

    def predict(self, cabins: DataFrame) -> DataFrame:
        """Add ``expected_demand``, the unconstrained remaining seat demand at the baseline fare.

        Beyond a fare class's longest observed lead time, all of its demand counts as remaining.
        """
        enriched = self.curves.join_to(
            self.shares.predict(cabins, "usual_share"), "left"
        )
        total_demand = F.greatest("usual_share", F.lit(0.0)) * F.col("cabin_seats")
        remaining_demand = total_demand * F.coalesce("share_to_come", F.lit(1.0))
        return enriched.select(
            *cabins.columns, remaining_demand.alias("expected_demand")
        )


def recommend_fares(
    legs: DataFrame,
    tickets: DataFrame,
    bookings: DataFrame,
    flights: DataFrame,
    seats: DataFrame,
    offers: DataFrame,
    today: date = PRICING_DAY,
    fare_percents: tuple[int, int] = FARE_PERCENTS,
) -> DataFrame:
    """Recommend a fare per cabin, with its expected gain, for flights scheduled from ``today`` on.

    ``last_seat_fare`` applies when one seat is left and is never below ``recommended_fare``. Both
    are null if the cabin is sold out or has no baseline fare (``going_fare``). The demand forecast
    is fitted on flights before ``today``, and the price response on offers before ``today``.
    """
    if not 0 < fare_percents[0] <= 100 <= fare_percents[1]:
        raise ValueError(
            "The fares considered must be positive and include the going one"
        )
    sold_legs, cabins = _prepare_legs_and_cabins(
        legs, tickets, bookings, flights, seats
    )
    days_left = F.datediff(F.col("scheduled_departure").cast("date"), F.lit(today))
    is_flown = (F.col("status") == "Arrived") & (days_left < 0)
    upcoming_cabins = cabins.filter(
        (F.col("status") == "Scheduled") & (days_left >= 0)
    ).withColumn(DAYS_TO_DEPARTURE, days_left)
    past_offers = offers.filter(F.col("offered_at") < start_of_day_literal(today))
    forecast, price_response, priced_cabins = run_steps_concurrently(
        flights.sparkSession,
        lambda: DemandForecast.fit(cabins.filter(is_flown), sold_legs.filter(is_flown)),
        lambda: PriceResponse.fit(quoted_fares(past_offers, flights)),
        lambda: _with_mean_fare(upcoming_cabins, legs, flights),
    )

    def estimate_relative_revenue(percent: Column, seats_left: Column) -> Column:
        fare_ratio = percent / 100
        lift = price_response.chance(F.log(fare_ratio)) / price_response.chance(
            F.lit(0.0)
        )
        return (
            fare_ratio
            * lift
            * _expected_fill_rate(lift * F.col("expected_demand"), seats_left)
        )

    def find_best_percent(seats_left: Column) -> Column:
        def score_candidate(percent: Column) -> Column:
            return F.struct(
                estimate_relative_revenue(percent, seats_left), percent.alias("percent")
            )

        return F.array_max(
            F.transform(F.sequence(*map(F.lit, fare_percents)), score_candidate)
        ).percent

    remaining_seats = F.col("seats_left")
    best_percent = F.col("best")
    baseline_fare = F.when(remaining_seats > 0, F.col("going_fare"))
    gain = estimate_relative_revenue(
        best_percent, remaining_seats
    ) - estimate_relative_revenue(F.lit(100), remaining_seats)
    enriched = price_response.with_usual_odds(
        forecast.predict(priced_cabins), DAYS_TO_DEPARTURE
    )
    return enriched.withColumn("best", find_best_percent(remaining_seats)).select(
        *FLIGHT_CABIN,
        F.col(DAYS_TO_DEPARTURE).alias("days_left"),
        "seats_left",
        "going_fare",
        (baseline_fare * best_percent / 100).alias("recommended_fare"),
        (
            baseline_fare * F.greatest(find_best_percent(F.lit(1)), best_percent) / 100
        ).alias("last_seat_fare"),
        "expected_demand",
        (baseline_fare * F.col("expected_demand") * gain).alias(
            "expected_revenue_gain"
        ),
    )


def backtest_demand(
    legs: DataFrame,
    tickets: DataFrame,
    bookings: DataFrame,
    flights: DataFrame,
    seats: DataFrame,
    days_ahead: Sequence[int] = (3, 7, 14, 28),
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Backtest the remaining-demand forecast on arrived flights, split at ``training_end``.

    Return one row per horizon with the mean absolute error, in seats per cabin, of the forecast
    and of a naive baseline: the share of all seats sold within that horizon on training flights.
    """
    arrived_flights = flights.filter(F.col("status") == "Arrived")
    sold_legs, cabins = _prepare_legs_and_cabins(
        legs, tickets, bookings, arrived_flights, seats
    )
    horizon = F.explode(F.lit(list(days_ahead)))
    horizon_legs = sold_legs.withColumn(DAYS_TO_DEPARTURE, horizon).filter(
        F.col("lead_days") <= F.col(DAYS_TO_DEPARTURE)
    )
    horizon_sales = horizon_legs.groupBy(*FLIGHT_CABIN, DAYS_TO_DEPARTURE).count()
    actuals = cabins.withColumn(DAYS_TO_DEPARTURE, horizon)
    actuals = actuals.join(
        horizon_sales, [*FLIGHT_CABIN, DAYS_TO_DEPARTURE], "left"
    ).fillna(0, ["count"])

    is_train = F.col("scheduled_departure") < start_of_day_literal(training_end)
    forecast = DemandForecast.fit(cabins.filter(is_train), sold_legs.filter(is_train))
    share = (F.sum("count") / F.sum("cabin_seats")).alias("plain_share")
    baseline = Lookup.of(
        actuals.filter(is_train).groupBy(DAYS_TO_DEPARTURE).agg(share),
        [DAYS_TO_DEPARTURE],
    )
    predictions = {
        "forecast_error": F.col("expected_demand"),
        "plain_mean_error": F.col("plain_share") * F.col("cabin_seats"),
    }
    errors = (
        F.avg(F.abs(prediction - F.col("count"))).alias(name)
        for name, prediction in predictions.items()
    )
    holdout = baseline.join_to(forecast.predict(actuals.filter(~is_train)), "left")
    return holdout.groupBy(DAYS_TO_DEPARTURE).agg(
        F.count("*").alias("cabin_count"), *errors
    )


def _with_mean_fare(
    cabins: DataFrame, legs: DataFrame, flights: DataFrame
) -> DataFrame:
    """Add ``going_fare``, the mean paid fare by route and class, falling back to the class mean."""
    flight_sales = sales_per_flight(
        legs.filter(F.col("amount") > 0).distinct(), "fare_conditions"
    )
    route_sales = stage(
        flight_sales.join(flights.select("flight_id", *ROUTE_KEYS), "flight_id", "left")
    )
    mean_fare = F.sum("revenue") / F.sum("priced_count")
    enriched = cabins
    keys_by_level = {
        "on_route": [*ROUTE_KEYS, "fare_conditions"],
        "anywhere": ["fare_conditions"],
    }
    for name, keys in keys_by_level.items():
        enriched = Lookup.of(
            route_sales.groupBy(keys).agg(mean_fare.alias(name)), keys
        ).join_to(enriched, "left")
    return enriched.select(
        *cabins.columns, F.coalesce("on_route", "anywhere").alias("going_fare")
    )


def _expected_fill_rate(demand: Column, seats_left: Column) -> Column:
    """Return the expected fraction of stochastic demand that the remaining seats can serve.

    Uses a smooth minimum of demand and seats, tuned to approximate Poisson demand: when the
    two are equal, about 0.4 * sqrt(seats) seats are expected to remain empty.
    """
    sharpness = 1.75 * F.sqrt(seats_left)
    low = F.least(demand, seats_left)
    high = F.greatest(demand, seats_left)
    smoothing_factor = F.pow(1 + F.pow(low / high, sharpness), -1 / sharpness)
    return F.when(seats_left > 0, seats_left / high * smoothing_factor).otherwise(0.0)


def _prepare_legs_and_cabins(
    legs: DataFrame,
    tickets: DataFrame,
    bookings: DataFrame,
    flights: DataFrame,
    seats: DataFrame,
) -> list[DataFrame]:
    """Materialise the paid legs and flight cabins for reuse across multiple passes."""
    return run_steps_concurrently(
        flights.sparkSession,
        lambda: stage(paid_legs(legs, tickets, bookings, flights)),
        lambda: stage(_flight_cabins(flights, legs, seats)),
    )


def _flight_cabins(flights: DataFrame, legs: DataFrame, seats: DataFrame) -> DataFrame:
    """Return one row per flight and cabin with the share of seats sold and the seats left.

    Sold seats are counted as distinct tickets, so duplicate leg records count only once.
    """
    seats_sold = legs.groupBy(FLIGHT_CABIN).agg(
        F.count_distinct("ticket_no").alias("sold")
    )
    return (
        flights.join(cabin_seat_counts(seats), "aircraft_code")
        .join(seats_sold, FLIGHT_CABIN, "left")
        .select(
            *FLIGHT_CABIN,
            *ROUTE_KEYS,
            "aircraft_code",
            "status",
            "scheduled_departure",
            "cabin_seats",
            weekday().alias("weekday"),
            (or_zero("sold") / F.col("cabin_seats")).alias("sold_share"),
            (F.col("cabin_seats") - F.least(or_zero("sold"), "cabin_seats")).alias(
                "seats_left"
            ),
        )
    )


def _booking_curves(flown_legs: DataFrame) -> DataFrame:
    """Return each class's share of sales within N days of departure, up to its max lead time."""
    lead = F.greatest("lead_days", F.lit(0)).alias("lead")
    sales = (
        flown_legs.dropna(subset=["lead_days"]).groupBy("fare_conditions", lead).count()
    )
    class_window = Window.partitionBy("fare_conditions")
    lead_window = class_window.orderBy("lead")
    cumulative_share = F.sum("count").over(lead_window) / F.sum("count").over(
        class_window
    )
    range_end = F.coalesce(F.lead("lead").over(lead_window) - 1, "lead")
    return sales.withColumns(
        {"share_to_come": cumulative_share, "until": range_end}
    ).select(
        "fare_conditions",
        F.explode(F.sequence("lead", "until")).alias(DAYS_TO_DEPARTURE),
        "share_to_come",
    )
