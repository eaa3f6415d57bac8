"""Small synthetic tables covering edge cases that are rare in real data."""

import random
from datetime import datetime, timedelta
from math import nan

from meterline.schema import COORDINATES, GREEN_COLUMN_MAPPING, PICKUP_TIME, TRIP_FIELDS
from tests.support import CSV_HEADER, make_csv_line, make_file_rows, numbered, make_trip

# IDs are unsorted and non-consecutive, and two zones share a centre.
ZONE_ANCHORS = [
    {"zone_id": 70, "zone_name": "North", "latitude": 40.82, "longitude": -73.94},
    {"zone_id": -3, "zone_name": " South", "latitude": 40.62, "longitude": -73.99},
    {"zone_id": 12, "zone_name": "Twin", "latitude": 40.75, "longitude": -73.98},
    {"zone_id": 11, "zone_name": "Twin", "latitude": 40.75, "longitude": -73.98},
    {"zone_id": 2**40, "zone_name": "East", "latitude": 40.70, "longitude": -73.80},
    {"zone_id": 5, "zone_name": "Unused", "latitude": 80.0, "longitude": 170.0},
]

INVALID_FIELD_OVERRIDES = [
    *({name: None} for name in TRIP_FIELDS),
    *(
        {name: nan}
        for name in (*COORDINATES, "trip_distance", "fare_amount", "total_amount")
    ),
    *({"pickup_latitude": value} for value in (0.0, 40.53, 40.5301, 40.88)),
    *({"pickup_longitude": value} for value in (-74.09, -73.72, -73.7199)),
    *({"trip_distance": value} for value in (-1.0, 0.24, 0.25, 30.9999999, 9000.0)),
    *({"total_amount": value} for value in (-8.0, 2.5, 499.99999, 500.0)),
    *({"passenger_count": value} for value in (0, 6, 7)),
    *({"fare_amount": value} for value in (-5.0, 0.0, 410.0)),
    *({"store_and_fwd_flag": value} for value in ("", " N", "y", "1", " 0.5 ")),
    {"dropoff_latitude": 0.0, "dropoff_longitude": 0.0},
    {"dropoff_latitude": -73.95, "dropoff_longitude": 40.78},
    {"ratecodeid": 99},
]

# (pickup time, duration in seconds): zero duration, negative duration, nearly 24 hours, an
# outdated timestamp, and a pickup in New York's daylight saving time (DST) gap.
TIMESTAMP_EDGE_CASES = [
    (datetime(2016, 2, 2, 9, 0), 0),
    (datetime(2016, 2, 2, 9, 0), -60),
    (datetime(2016, 2, 29, 23, 59, 59), 86_000),
    (datetime(2010, 1, 1, 0, 0), 700),
    (datetime(2016, 3, 13, 2, 30), 2400),
]


def generate_random_trip(
    rng: random.Random, pickup_time: datetime | None = None, duration_seconds: int = 0
) -> dict:
    """Generate a realistic trip. About a third of trips share the same pickup location."""
    miles = round(0.3 + rng.expovariate(0.4), 2)
    if pickup_time is None:
        pickup_time = datetime(2016, 2, 1) + timedelta(
            seconds=rng.randrange(6 * 86_400)
        )
        duration_seconds = int(miles * rng.uniform(150, 400))
    fare = round(5 + 5 * miles + rng.uniform(0, 6)) / 2
    tip = rng.choice([0.0, round(miles, 1)])
    is_hotspot = rng.random() < 1 / 3
    return make_trip(
        vendorid=rng.choice([1, 2]),
        tpep_pickup_datetime=pickup_time,
        tpep_dropoff_datetime=pickup_time + timedelta(seconds=duration_seconds),
        passenger_count=rng.choice([1] * 14 + [2, 3, 5]),
        trip_distance=miles,
        pickup_latitude=40.7509 if is_hotspot else round(rng.uniform(40.58, 40.86), 6),
        pickup_longitude=(
            -73.9918 if is_hotspot else round(rng.uniform(-74.03, -73.76), 6)
        ),
        dropoff_latitude=round(rng.uniform(40.58, 40.86), 6),
        dropoff_longitude=round(rng.uniform(-74.03, -73.76), 6),
        payment_type=rng.choice([1, 2]),
        fare_amount=fare,
        extra=rng.choice([0.0, 0.5, 1.0]),
        tip_amount=tip,
        total_amount=round(fare + tip + 0.8, 2),
    )


def generate_edge_case_trips(rng: random.Random, num_valid: int) -> list[dict]:
    """Generate a shuffled mix of valid trips, one trip per edge case, and duplicates."""
    trips = [generate_random_trip(rng) for _ in range(num_valid)]
    trips += [
        generate_random_trip(rng) | overrides for overrides in INVALID_FIELD_OVERRIDES
    ]
    trips += [
        generate_random_trip(rng, pickup_time, duration_seconds)
        for pickup_time, duration_seconds in TIMESTAMP_EDGE_CASES
    ]
    trips += trips[:5]
    return rng.sample(trips, len(trips))


def _generate_file_rows(rng: random.Random) -> list[dict]:
    def generate_csv_lines(num_valid: int) -> list[str]:
        return [
            make_csv_line(**fields)
            for fields in generate_edge_case_trips(rng, num_valid)
        ]

    # Synthetic CSV lines, deliberately malformed.
    malformed_lines = [
        *(
            "",
            "   ",
            "junk – ünreadable",
            make_csv_line()[:50],
            make_csv_line() + ",,",
            make_csv_line() * 40,
        ),
        make_csv_line(tip_amount='"2,50 usd"'),
        make_csv_line(
            trip_distance=".94", store_and_fwd_flag='"N"', fare_amount="1.25e1"
        ),
        make_csv_line(vendorid="3000000000"),
        make_csv_line(tpep_pickup_datetime="2016-02-30 08:00:00"),
    ]
    files = {
        "a/yellow_tripdata_2016_02.csv": [
            CSV_HEADER.title(),
            *generate_csv_lines(120),
            *malformed_lines,
        ],
        "b/yellow_tripdata_2016_02.csv": generate_csv_lines(3),
        "b/yellow_tripdata_2016_02_b.csv": [CSV_HEADER, *generate_csv_lines(20)],
        "b/yellow_tripdata_2016_02_c.csv": [CSV_HEADER],
        "b/yellow_tripdata_2016_02.csv.tmp": [CSV_HEADER, make_csv_line()],
        "b/Yellow_tripdata_2016_02.csv": [
            CSV_HEADER,
            make_csv_line(vendorid="3000000000"),
        ],
        "c/yellow_tripdata_2016_02.csv": [
            ",".join(reversed(TRIP_FIELDS)),
            make_csv_line(),
        ],
        "c/yellow_tripdata_2016_03.csv": [CSV_HEADER, make_csv_line(extra=None)],
        "d/yellow_tripdata_2016_02.csv": ["", make_csv_line()],
        "yellow_tripdata_2016_02.csv/notes.txt": [
            '"a,b",, c',
            "1,2.5,2016-02-01 00:00:00,4",
        ],
    }
    file_missing_first_line = {
        "file_path": "e/yellow_tripdata_2016_02.csv",
        "line_no": 2,
        "line_text": CSV_HEADER,
    }
    return [*make_file_rows(files), file_missing_first_line]


def _generate_feed_messages(rng: random.Random) -> list[dict]:
    start = datetime(2016, 3, 13)
    messages = [
        fields
        | {
            "message_id": message_id,
            "trip_id": rng.choice(
                [7, 7, None, rng.randrange(40), rng.randrange(9000, 9040)]
            ),
            "sent_at": rng.choice(
                [None, start, start + timedelta(minutes=rng.randrange(9))]
            ),
            "received_at": start + timedelta(minutes=rng.randrange(300)),
        }
        for message_id, fields in enumerate(generate_edge_case_trips(rng, 150))
    ]
    return messages + rng.sample(messages, 30)


def _generate_requests(rng: random.Random) -> list[dict]:
    requests = [
        fields | {"request_id": request_id, "pickup_datetime": fields[PICKUP_TIME]}
        for request_id, fields in enumerate(generate_edge_case_trips(rng, 20))
    ]
    return requests + requests[:1] * 40


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all six tables, keyed by table name."""
    rng = random.Random(7)
    green_trips = [
        {GREEN_COLUMN_MAPPING.get(name, name): value for name, value in fields.items()}
        | {"trip_type": rng.choice([1, 2, None]), "ehail_fee": rng.choice([None, nan])}
        for fields in generate_edge_case_trips(rng, 40)
    ]
    return {
        "yellow_trips": numbered(generate_edge_case_trips(rng, 400)),
        "green_trips": green_trips,
        "meter_feed": _generate_feed_messages(rng),
        "ride_requests": _generate_requests(rng),
        "trip_file_lines": _generate_file_rows(rng),
        "zone_anchors": ZONE_ANCHORS,
    }
