"""Occupancy and fare models trained on flights before a cutoff date and applied to later ones."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.dates import start_of_day_literal
from tallyglass.functions.numbers import clamp
from tallyglass.operators.effects import AdditiveModel, fit_additive_model
from tallyglass.operators.skew import salted_join
from tallyglass.plans.airline.facts import (
    ROUTE_KEYS,
    has_occupancy,
    lead_days,
    with_booking_day,
    with_occupancy,
)
from tallyglass.sources.tables import stage

TRAINING_END = date(2023, 10, 1)

# Pseudo-count that shrinks each effect towards the mean, to avoid overfitting rare routes.
SHRINKAGE = 2.0


def weekday() -> Column:
    """Return the day of the week of the scheduled departure."""
    return F.dayofweek(F.col("scheduled_departure").cast("date"))


def lead_band(days: Column) -> Column:
    """Bin days before departure on a log scale, since fares change fastest close to departure.

    The bins have no upper bound. Negative lead times are treated as zero.
    """
    return F.floor(2 * F.log2(1 + F.when(days < 0, 0).otherwise(days)))


def forecast_occupancy(
    flights: DataFrame,
    passes: DataFrame,
    seats: DataFrame,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Return predicted and, where known, actual occupancy for flights from ``training_end`` on.

    The model is trained on earlier flights, with additive route, aircraft type and weekday effects.
    """
    features = (
        with_occupancy(flights, passes, seats)
        .filter(F.col("num_seats").isNotNull())
        .withColumn("occupancy_rate", F.when(has_occupancy(), F.col("occupancy_rate")))
        .withColumn("weekday", weekday())
    )
    is_training = F.col("scheduled_departure") < start_of_day_literal(training_end)
    factors = ROUTE_KEYS, ["aircraft_code", "weekday"]
    model = fit_additive_model(
        features.filter(is_training),
        "occupancy_rate",
        *factors,
        shrinkage=SHRINKAGE,
        default=0.5
    )
    forecast = clamp(F.col("forecast"), 0.0, 1.0).alias("predicted_occupancy")
    scored = model.predict(features.filter(~is_training), "forecast")
    return scored.select("flight_id", "occupancy_rate", forecast)


def paid_legs(
    legs: DataFrame, tickets: DataFrame, bookings: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return distinct paid legs with a known class and departure; add route and ``lead_days``."""
    valid_legs = legs.filter(F.col("amount") > 0).dropna(subset=["fare_conditions"])
    dated_flights = flights.dropna(subset=["scheduled_departure"])
    return salted_join(
        with_booking_day(
            valid_legs.distinct(), tickets, bookings, skew_source=valid_legs
        ),
        dated_flights.select("flight_id", "scheduled_departure", "status", *ROUTE_KEYS),
        ["flight_id"],
        skew_source=valid_legs,
    ).withColumn("lead_days", lead_days())


def fit_log_fares(fares: DataFrame) -> AdditiveModel:
    """Fit ln(amount) on :func:`paid_legs` with additive route, class and ``lead_band`` effects."""
    examples = fares.withColumns(
        {"y": F.log("amount"), "lead_band": lead_band(F.col("lead_days"))}
    )
    factor_cols = ["fare_conditions", "lead_band"]
    return fit_additive_model(
        examples, "y", ROUTE_KEYS, factor_cols, shrinkage=SHRINKAGE
    )


def with_expected_fare(
    df: DataFrame, model: AdditiveModel, days_col: str, output_col: str
) -> DataFrame:
    """Add the fare a log-fare model predicts for each row's route, class and lead time."""
    binned = df.withColumn("lead_band", lead_band(F.col(days_col)))
    return (
        model.predict(binned, output_col)
        .withColumn(output_col, F.exp(output_col))
        .drop("lead_band")
    )


def predict_fares(
    legs: DataFrame,
    tickets: DataFrame,
    bookings: DataFrame,
    flights: DataFrame,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train on departures before ``training_end``; return other legs' actual and predicted fares."""
    fares = stage(paid_legs(legs, tickets, bookings, flights))
    is_training = F.col("scheduled_departure") < start_of_day_literal(training_end)
    model = fit_log_fares(fares.filter(is_training))
    scored = with_expected_fare(
        fares.filter(~is_training), model, "lead_days", "predicted_amount"
    )
    return scored.select(
        "ticket_no", "flight_id", "fare_conditions", "amount", "predicted_amount"
    )
