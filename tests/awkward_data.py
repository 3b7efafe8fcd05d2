"""Small edge-case tables with frequent nulls, ties, duplicates, hot keys and malformed values.

All values are synthetic, including the deliberately corrupted text.
"""

import random
from datetime import date, datetime, timedelta

COUNTS = ["7", "10", "9", "12.7", "-3.9", " 12 ", "+4"]
COUNTS += ["1,234", "1e3", "n/a", "", "  ", "5\n", "9" * 20]
BOOK_DATES = [
    "2023-03-12 02:30:00",
    "2023-07-05 00:12:00+03",
    "2023-07-05 23:59:59-02",
    "2023-09-20 12:00:00+05:30",
    "2023-11-30 08:00:00+03",
    "2023-02-30 10:15:00+03",
    "2023-07-05 25:00:00",
    "2023-07-05T10:00:00",
    "2023-07-05",
    "0000-00-00 00:00:00",
    "\\N",
    "",
]
TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 6, 30, 23, 59, 59, 999999),
    datetime(2023, 7, 1),
    datetime(2023, 9, 30, 23, 59, 59),
    datetime(2023, 10, 1),
    datetime(2023, 11, 5, 1, 30),
]
LEXICON = [
    ("good", "word", 1.9),
    ("bad", "word", -1.9),
    ("übel", "word", -2.5),
    ("so-so", "word", 0.1),
    ("meh", "word", 0.0),
    ("very", "booster", 0.3),
    ("barely", "booster", -0.3),
    ("not", "negator", 0.0),
    ("isn't", "negator", 0.0),
]
CAPTION_PARTS = [
    *(token for token, _, _ in LEXICON),
    *("GOOD", "Bad", "ÜBEL", "but", "BUT", "the", "NULL"),
    *("!", "!!!", '"', ",", "\\", "\r\n", "🔥", "夜"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every declared table."""
    rng = random.Random(seed)

    def make_rows(
        count: int, key: str | None = None, required: dict | None = None, **choices
    ) -> list:
        """Sample rows from value lists, with a unique ``key``. Only ``choices`` can be null."""
        pools = {
            **(required or {}),
            **{name: [*pool, None] for name, pool in choices.items()},
        }
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        return [{key: index, **row} for index, row in enumerate(rows)] if key else rows

    def add_duplicates(rows: list) -> list:
        """Duplicate some rows once, and repeat one null-free row to make up a third of the result."""
        hot_row = next(row for row in rows if None not in row.values())
        all_rows = rows + rows[::7] + [hot_row] * (len(rows) // 2)
        return rng.sample(all_rows, len(all_rows))

    report_fields = {
        "location": [
            "United STATES",
            "Estatesia",
            "Ay",
            "ay",
            "Ay ",
            "North",
            "World",
            "Île",
        ],
        "date": [date(2020, 9, 29) + timedelta(days) for days in (0, 1, 2, 3, 40, 732)],
        "reported_at": TIMESTAMPS,
    }
    percentages = [0, 0, 1, 2, 3, 5, 8, 13, 14, 15, 16, 100]
    features = ["energy", "danceability", "valence", "acousticness", "liveness"]
    features += ["instrumentalness", "speechiness"]
    counts = [0, 0, 0, 1, 2, 3, 10, 11, 500, 2**33]
    leg_keys = {"ticket_no": range(42), "flight_id": [0] * 10 + list(range(0, 64, 2))}
    airports = ["AAA", "AAA", "BBB", "aaa"]
    tables = {
        "case_reports": add_duplicates(
            make_rows(
                120,
                "report_id",
                report_fields,
                continent=["North", "South", ""],
                population=[0, -5, 1000, 3000, 2**33],
                total_cases=[0, 5, 200],
                new_cases=[-2, 0, 9],
                total_deaths=COUNTS,
                new_deaths=COUNTS,
            )
        ),
        "vaccination_reports": add_duplicates(
            make_rows(70, "report_id", report_fields, new_vaccinations=COUNTS)
        ),
        "tracks": add_duplicates(
            make_rows(
                90,
                "track_id",
                track_name=[
                    "Velmorique",
                    "velmorique",
                    'Who Hid "Mossvane"?',
                    "A,\nB",
                    "",
                ],
                artist_name=["Many", "Many", "Many", "many", "Bo", "Cy ", "Di", ""],
                released_year=[1999, 2022, 2023, 2024],
                bpm=[-1, 0, 59, 60, 80, 81, 100, 120, 121, 140, 160, 161, 700],
                streams=[-1, *counts],
                **{f"{name}_percent": percentages for name in features},
            )
        ),
        "videos": add_duplicates(
            make_rows(
                150,
                "video_id",
                creator_id=[1] * 8 + [2] * 4 + [3, 4],
                posted_at=TIMESTAMPS,
                content_type=["claim", "opinion", "Claim", ""],
                verified_status=[
                    "verified",
                    "not verified",
                    "not verified",
                    "VERIFIED",
                ],
                video_duration_seconds=[-1, 0, 10, 11, 30, 31, 60, 61],
                caption=[
                    " ".join(rng.choices(CAPTION_PARTS, k=n % 12)) for n in range(100)
                ],
                sentiment=["positive", "neutral", "negative", "Positive"],
                **{
                    f"video_{name}_count": counts
                    for name in ("view", "like", "share", "comment")
                },
            )
        ),
        "sentiment_lexicon": [
            dict(zip(("token", "kind", "valence"), entry)) for entry in LEXICON
        ],
        "bookings": [
            {**row, "book_ref": f"{row['book_ref']:06d}"}
            for row in make_rows(
                30,
                "book_ref",
                {"recorded_at": TIMESTAMPS},
                book_date=BOOK_DATES,
                total_amount=counts,
            )
        ],
        "tickets": make_rows(
            40,
            "ticket_no",
            book_ref=[f"{number:06d}" for number in [1] * 10 + list(range(32))],
            passenger_id=range(9),
        ),
        "ticket_flights": add_duplicates(
            make_rows(
                200,
                None,
                leg_keys,
                fare_conditions=[
                    "Economy",
                    "Economy",
                    "Economy",
                    "Business",
                    "economy",
                ],
                amount=[-50, 0, 100, 100, 250, 999],
            )
        ),
        "boarding_passes": add_duplicates(
            make_rows(120, None, leg_keys, boarding_no=[1, 2], seat_no=["1A"])
        ),
        "flights": make_rows(
            60,
            "flight_id",
            flight_no=["007"],
            scheduled_departure=TIMESTAMPS,
            departure_airport=airports,
            arrival_airport=airports,
            status=["Arrived", "Arrived", "arrived", "Cancelled", "Scheduled"],
            aircraft_code=["012", "012", "12", "BIG", "EVEN", "NONE"],
            service_score=[1.0, 2.5, 4.0, 5.0, float("nan"), float("inf")],
        ),
        "seats": [
            {"aircraft_code": code, "seat_no": f"{number}A", **row}
            for code, capacity in {
                "012": 4,
                "12": 9,
                "EVEN": 100,
                "BIG": 101,
                "IDLE": 120,
            }.items()
            for number, row in enumerate(
                make_rows(capacity, fare_conditions=["Economy", "Business"])
            )
        ],
        "airports_data": [
            {
                "airport_code": "AAA",
                "airport_name": 'A "1", É',
                "city": "Ay",
                "latitude": -0.5,
            },
            {"airport_code": "BBB", "longitude": float("nan")},
        ],
    }
    offers = make_rows(
        150,
        "offer_id",
        {"flight_id": leg_keys["flight_id"]},
        fare_conditions=["Economy", "Business"],
        offered_at=TIMESTAMPS,
        amount=[-5, 0, 1, 100, 250, 2**62],
        outcome=["accepted", "declined", "Accepted"],
    )
    past_departures = [datetime(2020, 12, 31, 23, 59, 59), datetime(2022, 1, 1), None]
    archived_flights = [
        {**row, "scheduled_departure": rng.choice(past_departures)}
        for row in tables["flights"]
    ]
    future_fields = {
        "status": "Scheduled",
        "scheduled_departure": datetime(2023, 12, 10),
    }
    future_flights = [
        {**row, **future_fields, "flight_id": 70 + n}
        for n, row in enumerate(tables["flights"][:6])
    ]
    return tables | {
        "flights": tables["flights"] + future_flights,
        "fare_offers": add_duplicates(offers),
        "flights_archive": archived_flights,
        "ticket_flights_archive": tables["ticket_flights"][::2],
    }
