"""Small input tables that cover edge cases. All data is synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from pathlib import Path

from farehouse.streaming.feed import TRIP_FILE_SCHEMA, UPDATE_FILE_SCHEMA
from tests.rows import (
    MARCH,
    MODEL_INPUTS_SCHEMA,
    MODEL_NODES_SCHEMA,
    ZONE_FILE_SCHEMA,
    make_decision_stump,
    trip,
    update,
    write_parquet_file,
)

_OLD_FILE_SCHEMA = re.sub(
    r"(passenger_count|ratecodeid) bigint", r"\1 double", TRIP_FILE_SCHEMA
).replace("airport_fee double, ", "")
_NEW_FILE_SCHEMA = re.sub(
    r"(passenger_count|ratecodeid) bigint", r"\1 int", TRIP_FILE_SCHEMA
).replace("congestion_surcharge double", "dispatch_note string")
_STRING_FILE_SCHEMA = re.sub(r"bigint|double|timestamp_ntz", "string", TRIP_FILE_SCHEMA)

_EDGE_CASE_NUMERIC_STRINGS = (
    "",
    " 2 ",
    "N/A",
    "NaN",
    "$4.00",
    "4,00",
    "1.7",
    "-0.5",
    "1e3",
    "２",
    "9" * 12,
    "3\n",
)
_INVALID_TIMESTAMPS = (
    "2024-02-30 10:00:00",
    "2024-03-05",
    "2024-03-05T10:00:00",
    "2024-03-05 24:00:00",
)


def _make_typical_trips(count: int) -> list[dict]:
    rng = random.Random(7)
    return [
        trip(
            str(
                datetime(2023, rng.choice((1, 2, 3, 6, 11, 12)), 1)
                + timedelta(hours=hours)
            ),
            rng.randint(20, 3000),
            vendorid=rng.choice((1, 1, 2)),
            passenger_count=rng.randint(1, 4),
            trip_distance=rng.randint(1, 900) / 100,
            ratecodeid=rng.choice((1, 1, 2, 3, None)),
            pulocationid=rng.choice((1, 1, 2, 3, 999, None)),
            dolocationid=rng.choice((1, 2, 3, None)),
            payment_type=rng.choice((1, 1, 2, None)),
            fare_amount=rng.randint(300, 6000) / 100,
            tip_amount=rng.randint(0, 900) / 100,
        )
        for hours in (rng.randrange(0, 24 * 28, 12) for _ in range(count))
    ]


def _make_edge_case_trips() -> list[dict]:
    single_null_trips = [
        trip(**{name: None}) for name in trip() if name != "file_month"
    ]
    return [
        *single_null_trips,
        dict.fromkeys(trip()) | {"file_month": MARCH},
        *(trip(passenger_count=count) for count in (-1, 0, 8, 9)),
        *(trip(seconds=seconds) for seconds in (-60, 0, 1, 30, 31, 86_000)),
        *(
            trip(fare_amount=fare)
            for fare in (-10.0, -10.0, -77.0, 0.0, 0.01, 9_999_999.99)
        ),
        *(trip(store_and_fwd_flag=flag) for flag in ("", "n", " N", "Ｎ", "x" * 2000)),
        *(
            trip(f"{year}-03-12 01:30", 7200, file_month=MARCH)
            for year in (2001, 2022, 2023, 2036)
        ),
        trip("2023-11-05 01:30", 3600, tip_amount=-3.0, total_amount=-1.0),
        trip("2023-12-31 23:59:59"),
        trip("2019-12-31 23:59:59", file_month=MARCH),
        trip("2020-01-01 00:00:00", file_month=MARCH),
    ]


def _make_string_typed_trips() -> list[dict]:
    base_trip = trip("2024-03-05 17:04:09")
    string_trip = {
        name: value if name == "file_month" else str(value)
        for name, value in base_trip.items()
    }
    return [
        string_trip,
        *(
            string_trip | {"passenger_count": value, "tip_amount": value}
            for value in (*_EDGE_CASE_NUMERIC_STRINGS, None)
        ),
        *(
            string_trip | {"tpep_pickup_datetime": value}
            for value in _INVALID_TIMESTAMPS
        ),
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all input tables to `output_dir`. One duplicated trip makes up a third of `trips_raw`."""
    typical_trips = _make_typical_trips(300)
    edge_case_trips = _make_edge_case_trips()
    corrections = [
        update(i, f"2024-0{1 + i % 3}-01", record | {"tip_amount": i / 4})
        for i, record in enumerate(
            edge_case_trips + typical_trips[:30] + _make_typical_trips(320)[290:]
        )
    ]
    passenger_counts = (1.0, 1.7, 0.4, 8.9, float("nan"), 1e30, None)
    old_schema_trips = [
        trip(f"2022-{m}-02 10:00", passenger_count=n)
        for m in (10, 12)
        for n in passenger_counts
    ]
    late_trip = trip("2023-12-30 10:00", file_month=date(2024, 1, 1))
    model_inputs = (
        (1, 0, "fare_amount"),
        (2, 0, "payment_type"),
        (2, 1, "g_avg_fare_loc"),
    )
    zones = [
        (1, "Old Town", "Quay"),
        (2, None, "Quay"),
        (3, "", None),
        (4, "Old Town", " "),
    ]
    tables = {
        "trips_raw": (
            TRIP_FILE_SCHEMA,
            typical_trips + edge_case_trips + [trip()] * 175,
        ),
        "trips_raw_old": (_OLD_FILE_SCHEMA, old_schema_trips),
        "trips_raw_new": (
            _NEW_FILE_SCHEMA,
            [trip("2024-01-02 10:00", dispatch_note='é"\n'), late_trip],
        ),
        "trips_raw_text": (_STRING_FILE_SCHEMA, _make_string_typed_trips()),
        "trip_updates": (UPDATE_FILE_SCHEMA, corrections + corrections[:20]),
        "trip_zones": (ZONE_FILE_SCHEMA, zones),
        "tip_model_inputs": (
            MODEL_INPUTS_SCHEMA,
            [*model_inputs, (2, 2, "speed_mph"), (3, 0, "Fare_Amount")],
        ),
        "tip_model_nodes": (
            MODEL_NODES_SCHEMA,
            make_decision_stump(1, 0, 0, 10.0, 25.0, 12.0)
            + make_decision_stump(2, 0, 0, 1.0, 21.5, -1.5)
            + make_decision_stump(2, 1, 1, 31.0, 3.0, -2.0, weight=0.1)
            + make_decision_stump(3, 0, 0, 1.0, 1.0, 2.0),
        ),
    }
    for name, (schema, rows) in tables.items():
        write_parquet_file(output_dir / f"{name}.parquet", schema, rows)
    return str(output_dir)
