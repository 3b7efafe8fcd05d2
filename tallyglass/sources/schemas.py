"""Schema definitions for the studies' input tables."""

from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "case_reports": """
        report_id bigint, continent string, location string, date date, population bigint,
        total_cases bigint, new_cases bigint, total_deaths string, new_deaths string,
        reported_at timestamp_ntz""",
    "vaccination_reports": """
        report_id bigint, location string, date date, new_vaccinations string,
        reported_at timestamp_ntz""",
    "tracks": """
        track_id bigint, track_name string, artist_name string, released_year bigint, bpm bigint,
        streams bigint, energy_percent bigint, danceability_percent bigint,
        valence_percent bigint, acousticness_percent bigint, liveness_percent bigint,
        instrumentalness_percent bigint, speechiness_percent bigint""",
    "videos": """
        video_id bigint, creator_id bigint, posted_at timestamp_ntz, content_type string,
        verified_status string, video_duration_seconds bigint, video_view_count bigint,
        video_like_count bigint, video_share_count bigint, video_comment_count bigint,
        caption string, sentiment string""",
    "sentiment_lexicon": "token string, kind string, valence double",
    "bookings": "book_ref string, book_date string, total_amount bigint, recorded_at timestamp_ntz",
    "tickets": "ticket_no bigint, book_ref string, passenger_id bigint",
    "ticket_flights": "ticket_no bigint, flight_id bigint, fare_conditions string, amount bigint",
    "boarding_passes": "ticket_no bigint, flight_id bigint, boarding_no bigint, seat_no string",
    "flights": """
        flight_id bigint, flight_no string, scheduled_departure timestamp_ntz,
        departure_airport string, arrival_airport string, status string, aircraft_code string,
        service_score double""",
    "seats": "aircraft_code string, seat_no string, fare_conditions string",
    "airports_data": """
        airport_code string, airport_name string, city string, longitude double,
        latitude double""",
    "fare_offers": """
        offer_id bigint, flight_id bigint, fare_conditions string, offered_at timestamp_ntz,
        amount bigint, outcome string""",
}
TABLE_SCHEMAS |= {
    f"{name}_archive": TABLE_SCHEMAS[name] for name in ("flights", "ticket_flights")
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaMismatch` if a declared column of ``table`` is missing or mistyped.

    Extra columns and column order are ignored.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(TABLE_SCHEMAS[table])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")
