"""DuckDB SQL equivalents of ``queries``, under the same names in uppercase."""

from tallyglass.sources.schemas import TABLE_SCHEMAS

TABLES = "bookings tickets ticket_flights boarding_passes flights seats airports_data".split()


def for_each_column(template: str) -> str:
    """Render a SELECT template for each airline column and combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(
        template.format(
            table=table,
            name=name,
            position=position,
            type=dtype,
            value=f"nullif({name}, 'NaN')" if dtype == "double" else name,
        )
        for table in TABLES
        for position, (name, dtype) in enumerate(
            map(str.split, TABLE_SCHEMAS[table].split(",")), 1
        )
    )


DATED_BOOKINGS = r"""(
    SELECT *, try_strptime(book_date[:19], '%Y-%m-%d %H:%M:%S')::DATE AS date FROM bookings
    WHERE regexp_full_match(book_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([+-]\d\d(:\d\d)?)?')
        AND year(date) > 0)"""

_FLIGHTS = """(
    SELECT *, boarded / num_seats AS occupancy_rate
    FROM (
        SELECT f.*,
            (SELECT count(*) FROM ticket_flights WHERE flight_id = f.flight_id) AS ticket_count,
            (SELECT coalesce(sum(amount), 0)::BIGINT FROM ticket_flights
                WHERE flight_id = f.flight_id) AS revenue,
            (SELECT count(*) FROM boarding_passes WHERE flight_id = f.flight_id) AS boarded,
            (SELECT nullif(count(*), 0) FROM seats WHERE aircraft_code = f.aircraft_code)
                AS num_seats
        FROM flights f))"""
_BOARDED = f"(SELECT * FROM {_FLIGHTS} WHERE occupancy_rate > 0)"

DATA_AUDIT = for_each_column(
    """SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_position,
    '{type}' AS data_type, count(*) AS row_count, count(*) - count({value}) AS null_count
    FROM {table}"""
)

INTEGRITY_CHECK = """
SELECT 'ticket_booking' AS rule_name, count(*) AS rows_checked,
    count(*) FILTER ((book_ref IN (SELECT book_ref FROM bookings)) IS NOT TRUE) AS rows_failed
FROM tickets
UNION ALL
SELECT 'leg_ticket', count(*), count(*) FILTER (ticket_no NOT IN (SELECT ticket_no FROM tickets))
FROM ticket_flights
UNION ALL
SELECT 'leg_flight', count(*), count(*) FILTER (flight_id NOT IN (SELECT flight_id FROM flights))
FROM ticket_flights
UNION ALL
SELECT 'pass_leg', count(*), count(*) FILTER (NOT EXISTS (
    FROM ticket_flights l WHERE l.ticket_no = p.ticket_no AND l.flight_id = p.flight_id))
FROM boarding_passes p
UNION ALL
SELECT 'flight_aircraft', count(*),
    count(*) FILTER ((aircraft_code IN (SELECT aircraft_code FROM seats)) IS NOT TRUE)
FROM flights
UNION ALL
SELECT 'flight_airports', count(*), count(*) FILTER ((
    departure_airport IN (SELECT airport_code FROM airports_data)
    AND arrival_airport IN (SELECT airport_code FROM airports_data)) IS NOT TRUE)
FROM flights
UNION ALL
SELECT 'leg_repeat', count(*), count(*) - count(DISTINCT (ticket_no, flight_id))
FROM ticket_flights
UNION ALL
SELECT 'pass_repeat', count(*), count(*) - count(DISTINCT (ticket_no, flight_id))
FROM boarding_passes"""

BOOKING_RECONCILIATION = """
SELECT book_ref, total_amount, count(flight_id) AS leg_count,
    coalesce(sum(amount), 0)::BIGINT AS legs_amount, total_amount - legs_amount AS difference
FROM bookings LEFT JOIN tickets USING (book_ref) LEFT JOIN ticket_flights USING (ticket_no)
GROUP BY book_ref, total_amount HAVING difference IS DISTINCT FROM 0"""

REVENUE_INCREMENTAL_LOAD = f"""
SELECT date, count(*) AS booking_count, coalesce(sum(total_amount), 0)::BIGINT AS total_amount,
    max(recorded_at) AS last_recorded_at
FROM {DATED_BOOKINGS} GROUP BY date"""

DAILY_REVENUE = f"SELECT date, total_amount FROM ({REVENUE_INCREMENTAL_LOAD})"

DAILY_TICKETS = f"""
SELECT date, count(*) AS ticket_count
FROM tickets JOIN {DATED_BOOKINGS} USING (book_ref) GROUP BY date"""

AVERAGE_FARE = """
SELECT fare_conditions, aircraft_code, avg(amount) AS avg_amount
FROM ticket_flights JOIN flights USING (flight_id) GROUP BY ALL"""

REVENUE_PER_TICKET = """
SELECT aircraft_code, count(*) AS ticket_count, sum(amount)::BIGINT AS total_revenue,
    sum(amount) / count(*) AS avg_revenue_per_ticket
FROM ticket_flights JOIN flights USING (flight_id) GROUP BY ALL"""

TOTAL_REVENUE = f"SELECT aircraft_code, total_revenue FROM ({REVENUE_PER_TICKET})"

YEARLY_REVENUE = """
SELECT aircraft_code, year(scheduled_departure)::INTEGER AS departure_year,
    count(*) AS ticket_count, sum(amount)::BIGINT AS total_revenue,
    sum(amount) / count(*) AS avg_revenue_per_ticket
FROM ticket_flights JOIN flights USING (flight_id) GROUP BY ALL"""

FARE_BY_LEAD_TIME = f"""
SELECT fare_conditions, floor((scheduled_departure::DATE - date) / 7)::BIGINT AS weeks_ahead,
    count(*) AS ticket_count, avg(amount) AS avg_amount
FROM ticket_flights JOIN flights USING (flight_id) JOIN tickets USING (ticket_no)
JOIN {DATED_BOOKINGS} USING (book_ref)
WHERE scheduled_departure IS NOT NULL GROUP BY ALL"""

LARGE_AIRCRAFT = """
SELECT aircraft_code, count(*) AS num_seats FROM seats GROUP BY ALL HAVING count(*) > 100"""

AIRCRAFT_OCCUPANCY = f"""
SELECT aircraft_code, avg(boarded) AS booked_seats, num_seats,
    avg(occupancy_rate) AS occupancy_rate
FROM {_BOARDED} GROUP BY ALL"""

OCCUPANCY_UPLIFT = f"""
SELECT *, 1.1 * occupancy_rate AS inc_occupancy_rate FROM ({AIRCRAFT_OCCUPANCY})"""

TURNOVER_UPLIFT = f"""
SELECT *, 1.1 * total_revenue::DOUBLE AS inc_total_annual_turnover
FROM ({OCCUPANCY_UPLIFT}) LEFT JOIN ({TOTAL_REVENUE}) USING (aircraft_code)"""

OPERATIONS_JOB = TURNOVER_UPLIFT

OCCUPANCY_SCENARIOS = f"""
SELECT aircraft_code, uplift_percent, count(*) AS flight_count,
    count(*) FILTER (boarded * (100 + uplift_percent) > 100 * num_seats) AS capped_flights,
    sum(revenue)::BIGINT AS revenue,
    sum(revenue * greatest(1, least(1 + uplift_percent / 100, num_seats / boarded)))
        AS scenario_revenue
FROM (SELECT *, unnest([5, 10, 20]) AS uplift_percent FROM {_BOARDED}) GROUP BY ALL"""

CABIN_YIELD = """
WITH arrived AS (SELECT * FROM flights WHERE status = 'Arrived'),
offered AS (
    SELECT aircraft_code, fare_conditions, count(*) AS seats_offered
    FROM seats JOIN arrived USING (aircraft_code) WHERE fare_conditions IS NOT NULL GROUP BY ALL)
SELECT aircraft_code, fare_conditions, seats_offered, count(ticket_no) AS seats_sold,
    coalesce(sum(amount), 0)::BIGINT AS revenue, seats_sold / seats_offered AS sold_share,
    revenue / seats_offered AS revenue_per_seat
FROM offered
LEFT JOIN (FROM ticket_flights JOIN arrived USING (flight_id))
    USING (aircraft_code, fare_conditions)
GROUP BY 1, 2, 3"""

FLIGHT_MART = f"""
SELECT flight_id, strftime(scheduled_departure, '%Y-%m') AS departure_month, aircraft_code,
    ticket_count, revenue, boarded, num_seats, occupancy_rate
FROM {_FLIGHTS}"""

BUCKETED_FLIGHT_MART = FLIGHT_MART

# Great-circle distance: the central angle between two unit vectors is 2 * asin(chord length / 2).
ROUTE_PROFIT_JOB = f"""
WITH places AS MATERIALIZED (
    SELECT airport_code, radians(latitude) AS north, radians(longitude) AS east
    FROM airports_data WHERE isfinite(latitude) AND isfinite(longitude)
), points AS (
    SELECT airport_code, [cos(north) * cos(east), cos(north) * sin(east), sin(north)] AS point
    FROM places
), costed AS (
    SELECT f.*, 2 * 6371 * asin(least(list_distance(a.point, b.point) / 2, 1)) AS distance_km,
        num_seats * (1500 + 2 * distance_km) AS cost
    FROM {_FLIGHTS} f
    JOIN points a ON a.airport_code = departure_airport
    JOIN points b ON b.airport_code = arrival_airport
    WHERE status = 'Arrived' AND num_seats IS NOT NULL
), routes AS (
    SELECT departure_airport, arrival_airport, distance_km, count(*) AS flight_count,
        count(*) FILTER (revenue < cost) AS loss_flights, sum(num_seats)::BIGINT AS seats_offered,
        sum(revenue)::BIGINT AS revenue, sum(cost) AS cost,
        sum(revenue - cost) / sum(num_seats) AS profit_per_seat,
        sum(boarded) / sum(num_seats) AS occupancy_rate
    FROM costed GROUP BY departure_airport, arrival_airport, distance_km
)
SELECT *, if(revenue > 0 AND occupancy_rate > 0, occupancy_rate * cost / revenue, NULL)
    AS break_even_occupancy
FROM routes"""

ROUTE_PASSENGER_RETENTION = """
WITH visits AS (
    SELECT DISTINCT departure_airport, arrival_airport, passenger_id,
        date_trunc('month', scheduled_departure)::DATE AS month_start
    FROM ticket_flights JOIN tickets USING (ticket_no) JOIN flights USING (flight_id)
    WHERE passenger_id IS NOT NULL AND scheduled_departure IS NOT NULL
), marked AS (
    SELECT *, month_start > min(month_start)
        OVER (PARTITION BY departure_airport, arrival_airport, passenger_id) AS is_back
    FROM visits
)
SELECT departure_airport, arrival_airport, month_start, count(*) AS passengers,
    count(*) FILTER (is_back) AS returning_passengers,
    sum(count(*) FILTER (NOT is_back))
        OVER (PARTITION BY departure_airport, arrival_airport ORDER BY month_start)::BIGINT
        AS passengers_to_date
FROM marked GROUP BY departure_airport, arrival_airport, month_start"""

ROUTE_PERFORMANCE = f"""
SELECT departure_airport, arrival_airport,
    (SELECT city FROM airports_data WHERE airport_code = departure_airport) AS departure_city,
    (SELECT city FROM airports_data WHERE airport_code = arrival_airport) AS arrival_city,
    count(*) AS flight_count, sum(ticket_count)::BIGINT AS ticket_count,
    sum(revenue)::BIGINT AS revenue,
    sum(boarded) FILTER (f.occupancy_rate > 0) / sum(num_seats) FILTER (f.occupancy_rate > 0)
        AS occupancy_rate
FROM {_FLIGHTS} f GROUP BY 1, 2"""

SERVICE_CORRELATIONS = f"""
SELECT count(*) AS flight_count,
    nullif(corr(service_score, occupancy_rate), 'NaN') AS occupancy_correlation,
    nullif(corr(service_score, revenue), 'NaN') AS revenue_correlation
FROM {_BOARDED} WHERE isfinite(service_score)"""

PRICE_ELASTICITY = f"""
WITH fares AS (
    SELECT flight_id, avg(amount) AS fare FROM ticket_flights
    WHERE amount > 0 AND fare_conditions = 'Economy' GROUP BY ALL)
SELECT departure_airport, arrival_airport, count(*) AS flight_count,
    if(count(DISTINCT fare) > 1, regr_slope(ln(occupancy_rate), ln(fare)), NULL) AS elasticity,
    if(count(DISTINCT fare) > 1, regr_intercept(ln(occupancy_rate), ln(fare)), NULL) AS intercept
FROM {_BOARDED} JOIN fares USING (flight_id)
WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 3"""

BOOKING_TIMES = f"""
SELECT book_ref, if(date IS NOT NULL, TRY_CAST(b.book_date[:19] AS TIMESTAMP), NULL) AS booked_at,
    if(date IS NOT NULL, if(b.book_date[20] = '-', -1, 1), NULL) * (
        60 * TRY_CAST(b.book_date[21:22] AS INT) + coalesce(TRY_CAST(b.book_date[24:] AS INT), 0)
    ) AS utc_offset_minutes,
    booked_at - to_minutes(utc_offset_minutes) AS booked_at_utc,
    (epoch_us(b.recorded_at) - epoch_us(booked_at_utc)) // 1000000 AS recording_delay_seconds
FROM bookings b LEFT JOIN {DATED_BOOKINGS} USING (book_ref)"""

YEARLY_GROWTH = """
WITH years AS (
    SELECT aircraft_code, year(scheduled_departure)::INTEGER AS departure_year,
        count(*) AS ticket_count, sum(amount)::BIGINT AS total_revenue,
        sum(amount) / count(*) AS avg_revenue_per_ticket
    FROM (FROM ticket_flights JOIN flights USING (flight_id)
        UNION ALL FROM ticket_flights_archive JOIN flights_archive USING (flight_id))
    WHERE scheduled_departure IS NOT NULL GROUP BY ALL)
SELECT y.*, 100 * y.total_revenue / nullif(e.total_revenue, 0) - 100 AS revenue_growth_percent
FROM years y LEFT JOIN years e ON e.aircraft_code IS NOT DISTINCT FROM y.aircraft_code
    AND e.departure_year = y.departure_year - 1"""

# The model-independent part of the fare recommendations.
COMING_CABINS = """
WITH paid AS (
    SELECT * FROM (SELECT DISTINCT * FROM ticket_flights WHERE amount > 0)
    LEFT JOIN flights USING (flight_id)
), cabins AS (
    SELECT aircraft_code, fare_conditions, count(*) AS size
    FROM seats WHERE fare_conditions IS NOT NULL GROUP BY ALL
), sold AS (
    SELECT flight_id, fare_conditions, count(DISTINCT ticket_no) AS taken
    FROM ticket_flights GROUP BY ALL
), routes AS (
    SELECT departure_airport, arrival_airport, fare_conditions, avg(amount) AS on_route
    FROM paid GROUP BY ALL
), classes AS (
    SELECT fare_conditions, avg(amount) AS anywhere FROM paid GROUP BY ALL
)
SELECT flight_id, fare_conditions,
    (scheduled_departure::DATE - DATE '2023-12-10')::INTEGER AS days_left,
    greatest(size - coalesce(taken, 0), 0) AS seats_left, coalesce(on_route, anywhere) AS going_fare
FROM flights JOIN cabins USING (aircraft_code)
LEFT JOIN sold USING (flight_id, fare_conditions)
LEFT JOIN routes USING (departure_airport, arrival_airport, fare_conditions)
LEFT JOIN classes USING (fare_conditions)
WHERE status = 'Scheduled' AND days_left >= 0"""
