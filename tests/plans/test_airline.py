"""Tests for the airline study's joins, persisted tables, estimates, models and pricing."""

import math
from datetime import date, datetime, timedelta
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyglass.functions.dates import start_of_day_literal
from tallyglass.plans.airline import (
    duckdb_sql,
    facts,
    jobs,
    models,
    occupancy,
    offers,
    profit,
    queries,
    sales,
)
from tallyglass.plans.airline.pricing import FARE_PERCENTS, recommend_fares
from tallyglass.sources.files import Folder
from tallyglass.sources.tables import read_tables, stage
from tests.awkward_data import generate_edge_case_tables
from tests.comparison import assert_matches_sql, assert_rows, connect
from tests.frames import table, write_data_folder


def is_after_training_period():
    return F.col("scheduled_departure") >= start_of_day_literal(models.TRAINING_END)


@pytest.fixture(scope="module")
def two_types(spark):
    """Aircraft type B has 4 seats and flights with 3, 1 and 0 boarding passes; A has no passes."""
    flights = [{"flight_id": n, "aircraft_code": code} for n, code in enumerate("ABBB")]
    legs = [
        {"flight_id": n, "amount": amount}
        for n, amount in enumerate([50, 600, 300, 100])
    ]
    passes = [{"flight_id": n} for n in (1, 1, 1, 2, 99)]
    seats = [{"aircraft_code": code} for code in "ABBBB"]
    table_rows = zip(jobs.FLIGHT_TABLES, (flights, legs, passes, seats))
    return [table(spark, name, rows) for name, rows in table_rows]


def test_turnover_is_per_aircraft_type_and_mean_excludes_empty_flights(two_types):
    assert_rows(
        occupancy.turnover_uplift(*two_types), [("B", 2.0, 4, 0.5, 0.55, 1000, 1100.0)]
    )


def test_revenue_per_ticket_optionally_truncates_to_whole_units(two_types):
    flights, legs, *_ = two_types
    truncated = sales.revenue_per_ticket(legs, flights, whole_units=True)
    assert_rows(truncated, [("A", 1, 50, 50), ("B", 3, 1000, 333)])


def test_occupancy_scenarios_cap_each_flight_at_seat_capacity(spark, two_types):
    result = occupancy.occupancy_scenarios(
        *two_types, occupancy.scenario_table(spark, [0, 100])
    )
    assert_rows(
        result, [("B", 0, 2, 0, 900, 900.0), ("B", 100, 2, 1, 900, 800.0 + 600.0)]
    )


def test_study_rerun_overwrites_reports(spark, small_data, awkward_data, tmp_path):
    for data_dir in (awkward_data, small_data):
        jobs.run_operations_study(spark, data_dir, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 7
    for folder in tmp_path.iterdir():
        sql = getattr(duckdb_sql, folder.name.upper())
        assert_matches_sql(spark.read.parquet(str(folder)), sql, small_data)


def test_invalid_rows_are_quarantined_by_rule(spark, awkward_data, tmp_path):
    for rule, _, failed_count in jobs.check_integrity(
        spark, awkward_data, str(tmp_path)
    ).collect():
        quarantined = spark.read.parquet(f"{tmp_path}/quarantine/{rule}")
        assert_rows(quarantined.select("rule_name"), [(rule,)] * failed_count)
    tables = generate_edge_case_tables()
    book_refs = {booking["book_ref"] for booking in tables["bookings"]}
    orphans = [
        row.values() for row in tables["tickets"] if row["book_ref"] not in book_refs
    ]
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/ticket_booking")
    assert_rows(quarantined.drop("rule_name"), orphans)


def test_rebuilding_one_mart_month_preserves_other_partitions(spark, tmp_path):
    def build_mart(name: str, flight_months: dict, month: str | None = None):
        flights = [
            {"flight_id": n, "scheduled_departure": m and datetime(2023, m, 1)}
            for n, m in flight_months.items()
        ]
        tables = {**dict.fromkeys(jobs.FLIGHT_TABLES, []), "flights": flights}
        data_dir = write_data_folder(tmp_path / name, **tables)
        mart = jobs.build_flight_mart(spark, data_dir, str(tmp_path), month)
        return dict(mart.select("flight_id", "departure_month").collect())

    assert build_mart("first", {1: 1, 2: 2, 3: None}) == {
        1: "2023-01",
        2: "2023-02",
        3: None,
    }
    assert build_mart("changed", {7: 1, 8: 2}, "2023-02") == {
        1: "2023-01",
        8: "2023-02",
        3: None,
    }
    assert build_mart("emptied", {}, "2023-01") == {8: "2023-02", 3: None}
    with pytest.raises(ValueError, match="YYYY-MM"):
        build_mart("refused", {}, "../2023-01")


def test_incremental_daily_load_matches_full_recompute(spark, tmp_path, monkeypatch):
    bookings = generate_edge_case_tables()["bookings"]
    late_booking = {
        **bookings[0],
        "book_ref": "LATE",
        "book_date": "1999-01-01 00:00:00",
    }
    commit_counts = []
    for batch in (bookings[::2], bookings[1::2], [late_booking], []):
        data_dir = write_data_folder(tmp_path / "data", bookings=batch)
        if batch:
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(
                    Folder, "publish_json", Mock(side_effect=KeyboardInterrupt)
                )
                jobs.load_daily_revenue(spark, data_dir, str(tmp_path))
        totals = jobs.load_daily_revenue(spark, data_dir, str(tmp_path))
        assert_matches_sql(totals, duckdb_sql.REVENUE_INCREMENTAL_LOAD, data_dir)
        commit_counts.append(len(list(tmp_path.glob("*/batches/*.json"))))
    assert commit_counts[1] + 1 == commit_counts[2] == commit_counts[3]
    undated_count = spark.read.parquet(str(tmp_path / "undated")).count()
    assert (
        undated_count
        == len(bookings) + 1 - totals.agg(F.sum("booking_count")).first()[0]
        > 0
    )


def test_booking_times_use_source_utc_offset(spark):
    # 02:30 on this date falls in the session time zone's DST gap.
    local = datetime(2023, 3, 12, 2, 30)
    utc = datetime(2023, 3, 12, 6)
    timestamps = [
        f"{local}-03:30",
        f"{local}-00:30",
        f"{local}",
        "2023-02-30 00:00:00+01",
    ]
    rows = [
        {"book_date": ts, "recorded_at": utc - timedelta(seconds=1.9)}
        for ts in timestamps
    ]
    assert_rows(
        sales.booking_times(table(spark, "bookings", rows)).drop("book_ref"),
        [
            (local, -210, utc, -1),
            (local, -30, datetime(2023, 3, 12, 3), 10798),
            (local, None, None, None),
            (None, None, None, None),
        ],
    )


@pytest.mark.parametrize("folder", ["large_data", "awkward_data"])
def test_route_and_aircraft_effects_sum_to_least_squares_fit(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    fitted = jobs.explain_occupancy(spark, data_dir, str(tmp_path)).toPandas()
    route = fitted.departure_airport + ">" + fitted.arrival_airport
    design = np.hstack(
        [pd.get_dummies(route), pd.get_dummies(fitted.aircraft_code)]
    ).astype(float)
    weights = np.sqrt(fitted.flight_count.to_numpy())
    y_hat = (
        design
        @ np.linalg.lstsq(design * weights[:, None], fitted.mean_occupancy * weights)[0]
    )
    assert fitted.fitted_occupancy.tolist() == pytest.approx(y_hat, abs=1e-9)
    by_route = fitted.merge(
        pd.read_parquet(tmp_path / "route_effects"), how="left"
    ).effect
    by_aircraft = fitted.merge(
        pd.read_parquet(tmp_path / "aircraft_effects"), how="left"
    ).effect
    assert (by_route + by_aircraft).tolist() == pytest.approx(y_hat, abs=1e-9)


@pytest.mark.parametrize("folder", ["large_data", "awkward_data"])
def test_approx_route_passengers_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT departure_airport, arrival_airport, count(*), count(DISTINCT passenger_id)
        FROM ticket_flights JOIN tickets USING (ticket_no) JOIN flights USING (flight_id)
        GROUP BY ALL"""
    with connect(data_dir) as conn:
        exact = {row[:3]: row[3] for row in conn.sql(sql).fetchall()}
    approx = {
        row[:3]: row[3]
        for row in queries.approx_route_passengers(spark, data_dir).collect()
    }
    assert approx == pytest.approx(exact, rel=0.05)


def test_occupancy_forecast_beats_baseline_without_leakage(spark, large_data):
    flights, passes, seats = read_tables(spark, large_data, *queries.OCCUPANCY_TABLES)
    forecast = models.forecast_occupancy(flights, passes, seats)
    training = facts.boarded_flights(
        flights.where(~is_after_training_period()), passes, seats
    )
    baseline = training.agg(F.avg("occupancy_rate")).first()[0]
    holdout = forecast.toPandas()
    assert holdout.predicted_occupancy.between(0, 1).all()
    mae = (holdout.occupancy_rate - holdout.predicted_occupancy).abs().mean()
    assert mae <= 0.85 * (holdout.occupancy_rate - baseline).abs().mean()

    train_passes = passes.join(
        flights.where(is_after_training_period()), "flight_id", "left_anti"
    )
    timetable = flights.drop("status", "service_score")
    masked_result = models.forecast_occupancy(timetable, train_passes, seats)
    assert_rows(
        masked_result.drop("occupancy_rate"), forecast.drop("occupancy_rate").collect()
    )


def test_fare_model_beats_baseline_without_leakage(spark, large_data):
    legs, tickets, bookings, flights = read_tables(
        spark, large_data, *queries.SALES_TABLES
    )
    predicted = models.predict_fares(legs, tickets, bookings, flights)
    paid_legs = legs.where("amount > 0").join(flights, "flight_id")
    baseline = dict(
        paid_legs.where(~is_after_training_period())
        .groupBy("fare_conditions")
        .avg("amount")
        .collect()
    )
    holdout = predicted.toPandas()
    assert (holdout.predicted_amount > 0).all()
    mae = (holdout.amount - holdout.predicted_amount).abs().mean()
    assert (
        mae
        <= 0.6 * (holdout.amount - holdout.fare_conditions.map(baseline)).abs().mean()
    )

    tripled = paid_legs.withColumn(
        "amount", F.col("amount") * F.when(is_after_training_period(), 3).otherwise(1)
    )
    perturbed_result = models.predict_fares(
        tripled.select(legs.columns), tickets, bookings.drop("total_amount"), flights
    )
    assert_rows(perturbed_result.drop("amount"), predicted.drop("amount").collect())


def test_models_score_exactly_the_holdout_rows(spark, awkward_data):
    fares = queries.fare_model(spark, awkward_data).where("predicted_amount > 0")
    paid_legs_sql = """
        SELECT DISTINCT ticket_flights.* FROM ticket_flights JOIN flights USING (flight_id)
        WHERE amount > 0 AND fare_conditions IS NOT NULL AND scheduled_departure >= '2023-10-01'"""
    assert_matches_sql(fares.drop("predicted_amount"), paid_legs_sql, awkward_data)
    forecast = queries.occupancy_forecast(spark, awkward_data).where(
        "predicted_occupancy >= 0"
    )
    occupancy_sql = f"""
        SELECT flight_id, nullif(occupancy_rate, 0) AS occupancy_rate
        FROM ({duckdb_sql.FLIGHT_MART}) WHERE departure_month >= '2023-10' AND num_seats > 0"""
    assert_matches_sql(
        forecast.drop("predicted_occupancy"), occupancy_sql, awkward_data
    )


def test_offer_acceptance_is_predicted_without_leakage(spark, large_data):
    fare_offers, flights = read_tables(spark, large_data, "fare_offers", "flights")
    result = offers.predict_acceptance(fare_offers, flights)
    holdout = result.toPandas()
    probability_drop = holdout.probability - holdout.dearer_probability
    assert (probability_drop >= 0).all() and 0.035 < probability_drop.mean() < 0.07
    labelled = holdout.dropna()
    ranks = labelled.probability.rank()[labelled.accepted.astype(bool)]
    assert (ranks.mean() - (len(ranks) + 1) / 2) / (len(labelled) - len(ranks)) > 0.67

    train_outcome = F.when(
        F.col("offered_at") < start_of_day_literal(models.TRAINING_END),
        F.col("outcome"),
    )
    timetable = flights.drop("status", "service_score")
    masked_result = offers.predict_acceptance(
        fare_offers.withColumn("outcome", train_outcome), timetable
    )
    assert_rows(
        masked_result.drop("accepted"),
        result.drop("accepted").collect(),
        tolerance=1e-6,
    )


def test_fares_respond_to_seats_left_and_lead_time_and_never_lose_revenue(spark):
    # Each arrived flight sold all ten seats: five at 100 (30 days out), five at 200 (3 days out).
    today = datetime(2023, 12, 1)
    sold_early = [0, 5, 6, 9, 10, 0]
    departures = [today + timedelta(days) for days in (3, 3, 3, 3, 3, 30)]
    flight_specs = [
        ("Scheduled", day, [30] * count) for day, count in zip(departures, sold_early)
    ]
    flight_specs += [("Arrived", datetime(2023, 6, 1), [30] * 5 + [3] * 5)] * 20
    cabin = {"aircraft_code": "A", "fare_conditions": "Economy"}
    flights = []
    legs = []
    for n, (status, departure, lead_days) in enumerate(flight_specs):
        flight = {
            **cabin,
            "flight_id": n,
            "status": status,
            "scheduled_departure": departure,
        }
        flights.append(flight)
        for days in lead_days:
            sale = {
                "book_date": str(departure - timedelta(days)),
                "amount": 100 + 100 * (days < 9),
            }
            legs.append(
                {**flight, **sale, "ticket_no": len(legs), "book_ref": str(len(legs))}
            )
    flights += [{**flights[0], "flight_id": 98, "aircraft_code": "?"}]
    flights += [{**flights[0], "flight_id": 99, "scheduled_departure": None}]
    recommended = recommend_fares(
        *(
            table(spark, name, legs)
            for name in ("ticket_flights", "tickets", "bookings")
        ),
        table(spark, "flights", flights),
        table(spark, "seats", [cabin] * 10),
        table(spark, "fare_offers", []),
        today=date(2023, 12, 1),
    )
    *short_lead, sold_out, long_lead = recommended.orderBy("flight_id").collect()
    fares = [row.recommended_fare for row in short_lead]
    assert [row.seats_left for row in [*short_lead, sold_out]] == [10, 5, 4, 1, 0]
    assert fares[0] < short_lead[0].going_fare < fares[2] < fares[
        3
    ] and fares == sorted(fares)
    assert all(row.last_seat_fare == fares[3] for row in short_lead)
    assert long_lead.days_left == 30 and long_lead.recommended_fare > fares[0]
    assert all(row.expected_revenue_gain >= 0 for row in [*short_lead, long_lead])
    assert (sold_out.recommended_fare, sold_out.last_seat_fare) == (None, None)


@pytest.mark.parametrize("folder", ["awkward_data", "large_data"])
def test_pricing_covers_upcoming_cabins_and_scarcity_raises_fares(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result = stage(queries.dynamic_pricing(spark, data_dir))
    assert_matches_sql(
        result.select(result.columns[:5]), duckdb_sql.COMING_CABINS, data_dir
    )
    fares = result.toPandas()
    is_priced = (fares.seats_left > 0) & fares.going_fare.notna()
    assert fares.recommended_fare.notna().equals(is_priced)
    fares = fares[is_priced]
    assert fares.recommended_fare.between(
        fares.going_fare / 2, fares.last_seat_fare
    ).all()
    assert (fares.last_seat_fare <= 2 * fares.going_fare).all()
    if folder == "large_data":
        high_availability = fares[(fares.seats_left >= 20) & (fares.days_left >= 7)]
        assert (
            high_availability.last_seat_fare > high_availability.recommended_fare
        ).mean() > 0.9
        percents = (100 * fares.recommended_fare / fares.going_fare).round()
        assert percents.isin(FARE_PERCENTS).mean() < 0.05


def test_demand_forecast_beats_mean_baseline(spark, large_data):
    errors = queries.demand_backtest(spark, large_data).collect()
    assert len(errors) == 4 and all(
        row.forecast_error < row.plain_mean_error for row in errors
    )


def test_route_profit_applies_cost_rates_and_quarantines_uncosted_flights(
    spark, tmp_path
):
    airports = [("A", 0, 0), ("B", 90, 17), ("C", math.nan, 0)]
    flight = {"status": "Arrived", "departure_airport": "A", "arrival_airport": "B"}
    flight["aircraft_code"] = "X"
    overrides = [
        {},
        {},
        {"arrival_airport": "C"},
        {"aircraft_code": "?"},
        {"status": "Cancelled"},
    ]
    data_dir = write_data_folder(
        tmp_path / "data",
        flights=[
            {**flight, "flight_id": n, **override}
            for n, override in enumerate(overrides)
        ],
        ticket_flights=[
            {"flight_id": 0, "amount": amount} for amount in (300, 300, -100, None)
        ],
        boarding_passes=[{"flight_id": 0}] * 2,
        seats=[{"aircraft_code": "X"}] * 4,
        airports_data=[
            dict(zip(("airport_code", "latitude", "longitude"), a)) for a in airports
        ],
    )
    distance_km = profit.EARTH_RADIUS_KM * math.pi / 2
    for rates, cost, loss_count in (((100, 0), 800, 1), ((0, 1), 8 * distance_km, 2)):
        report = jobs.run_profit_study(spark, data_dir, str(tmp_path), *rates)
        ratios = (500 - cost) / 8, 0.25, 0.25 * cost / 500
        assert_rows(
            report, [("A", "B", distance_km, 2, loss_count, 8, 500, cost, *ratios)]
        )
    quarantined = spark.read.parquet(f"{tmp_path}/uncosted_flights")
    assert_rows(
        quarantined["flight_id", "uncosted_because"],
        [(2, "no position"), (3, "no seats")],
    )


def test_passenger_summary_rebuilds_month_without_other_months_tickets(spark, tmp_path):
    def rebuild_month(month, *passenger_ids):
        flight = {"flight_id": 1, "scheduled_departure": datetime(2023, month, 9)}
        legs = [{**flight, "ticket_no": n, "passenger_id": n} for n in passenger_ids]
        tables = {"flights": [flight], "ticket_flights": legs * 2, "tickets": legs}
        data_dir = write_data_folder(
            tmp_path / f"data{month}{len(passenger_ids)}", **tables
        )
        summary = jobs.summarise_passengers(
            spark, data_dir, str(tmp_path), f"2023-{month:02}"
        )
        return [row[3:] for row in summary.orderBy("month_start").collect()]

    assert rebuild_month(3, -1, 2**63 - 1) == [(2, 0, 2)]
    assert rebuild_month(1, -1, 7, 8) == [(3, 0, 3), (2, 1, 4)]
    assert rebuild_month(1, 7) == [(1, 0, 1), (2, 0, 3)]
    assert rebuild_month(1) == [(2, 0, 2)]


def test_yearly_revenue_and_growth_between_consecutive_years_only(spark, tmp_path):
    def make_flight_rows(*flight_sales):
        rows = [
            dict(scheduled_departure=ts, amount=amount) for ts, amount in flight_sales
        ]
        return [
            {**row, "flight_id": n, "aircraft_code": "X"} for n, row in enumerate(rows)
        ]

    new_year = datetime(2023, 1, 1)
    current = make_flight_rows((new_year, 100), (new_year, 50), (None, 7))
    archived = make_flight_rows(
        (new_year - timedelta(seconds=1), 120), (datetime(2020, 7, 1), 60)
    )
    tables = dict.fromkeys(["flights", "ticket_flights"], current)
    data_dir = write_data_folder(
        tmp_path, **tables, **{f"{t}_archive": archived for t in tables}
    )
    this_year = "X", 2023, 2, 150, 75.0
    assert_rows(
        queries.yearly_revenue(spark, data_dir), [this_year, ("X", None, 1, 7, 7.0)]
    )
    prior_years = [("X", 2020, 1, 60, 60.0, None), ("X", 2022, 1, 120, 120.0, None)]
    assert_rows(
        queries.yearly_growth(spark, data_dir), [*prior_years, (*this_year, 25.0)]
    )
