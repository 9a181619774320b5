"""Small test datasets. All names, notes and malformed strings are synthetic."""

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from staypipe import schemas

NAN, INF = float("nan"), float("inf")
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

WATERMARK = datetime(2024, 1, 20, 2, 0, 0, 500_000)
TOPIC_POSITION = datetime(2024, 3, 8, 12)
CONTROL = [
    ("bookings", WATERMARK),
    ("Bookings ", datetime(2020, 1, 1)),
    ("weather", TOPIC_POSITION),
]

_SCHEMAS = {
    "bookings": schemas.BOOKINGS,
    "booking_warehouse": schemas.BOOKINGS,
    "booking_changes": schemas.BOOKING_CHANGES,
    "load_control": schemas.LOAD_CONTROL,
    "hotels": schemas.HOTELS,
    "hotel_lines": schemas.HOTEL_LINES,
    "gazetteer": schemas.GAZETTEER,
    "weather": schemas.WEATHER,
    "weather_messages": schemas.MESSAGES,
}

_BAD_DATES = [
    None,
    "",
    "2024",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05T00",
    "2023-02-29",
    "0000-01-01",
]
_FAR_DATES = ["2024-03-10", "2024-03-11", "2024-04-10", "2024-05-11", "1500-03-01"]
_NOTES = [
    None,
    None,
    None,
    "",
    "z",
    "é",
    "￮",
    "😀",
    'two\nlines, "quoted"',
    "long " * 4000,
]

# Covers a town, nearby points sharing four- and three-character geohash prefixes, both sides of a cell boundary
# and of the antimeridian, a pole, and the default location for rows without coordinates.
_PLACES = [
    (48.8566, 2.3522),
    (48.8601, 2.3522),
    (48.8670, 2.3522),
    (48.8000, 2.2000),
    (48.1000, 1.9000),
    (45.0, 90.0),
    (44.9999, 89.9999),
    (10.0, 179.999),
    (10.0, -179.999),
    (90.0, 10.0),
    (90.0, -170.0),
    (0.0, 0.0),
    (-0.0, 0.001),
]


def booking(
    booking_id: int | None = 1, hotel_id: int | None = 1, **overrides: object
) -> tuple:
    """Build a booking row, using defaults for unspecified columns."""
    defaults = (
        booking_id,
        hotel_id,
        datetime(2024, 1, 1),
        "2024-01-10",
        "2024-01-12",
        0,
        2,
        0,
        7,
        None,
    )
    return tuple((dict(zip(schemas.BOOKING_COLUMNS, defaults)) | overrides).values())


def reading(
    lat: float | None, lng: float | None, day: str | None, celsius: float | None
) -> tuple:
    """Build a weather archive row."""
    return (lng, lat, None, celsius, day, 2024, 1, 1)


def body(row: tuple) -> bytes:
    """Serialize a weather archive row as a JSON message body."""
    return json.dumps(dict(zip(schemas.WEATHER.names, row))).encode()


def write_dataset(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write a dataset as Parquet files. Omitted tables are empty, except for the control table."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in _SCHEMAS.items():
        rows = tables.get(name, CONTROL if name == "load_control" else [])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(all_rows)
    return all_rows


def _bookings(
    rng: random.Random, count: int, timestamps: Sequence[datetime | None]
) -> list[tuple]:
    def generate_booking() -> tuple:
        check_in = date(2023, 12, 20) + timedelta(days=rng.randrange(60))
        check_out = check_in + timedelta(
            days=rng.choice([-1, 0, 1, 1, 2, 7, 8, 14, 15, 29, 30])
        )
        return booking(
            rng.choice([None, LOWEST_ID, HIGHEST_ID, *[5] * 20, *range(60)]),
            rng.choice([None, 999, *[1] * 10, *range(24)]),
            date_time=rng.choice(timestamps),
            srch_ci=(
                rng.choice(_BAD_DATES + _FAR_DATES)
                if rng.random() < 0.15
                else check_in.isoformat()
            ),
            srch_co=(
                rng.choice(_BAD_DATES) if rng.random() < 0.1 else check_out.isoformat()
            ),
            srch_children_cnt=rng.choice([None, -1, 0, 0, 1, 3]),
            srch_adults_cnt=rng.choice([None, 1, 2]),
            is_package=rng.choice([None, 0, 1]),
            user_id=rng.choice([None, *range(40)]),
            guest_note=rng.choice(_NOTES),
        )

    rows = [generate_booking() for _ in range(count)]
    note_variants = [
        (*row[:-1], rng.choice(_NOTES)) for row in rng.sample(rows, count // 5)
    ]
    timestamp_variants = [
        (*row[:2], rng.choice(timestamps), *row[3:])
        for row in rng.sample(rows, count // 5)
    ]
    return _with_duplicates(rng, rows + note_variants + timestamp_variants)


def _address(rng: random.Random) -> tuple:
    """Generate (name, country, city, address) with random case and whitespace variations."""
    number = rng.randrange(30)
    fields = (
        f"Hôtel Ñ {number // 2}",
        "NA" if number % 3 else "QQ",
        "Twin Town",
        f"{(number + 3) // 4} Quay",
    )
    reformat = rng.choice(
        [str, str, str.upper, lambda text: f" {text.replace(' ', '  ')} "]
    )
    return tuple(
        rng.choice([None, "", f"{text}\t"]) if rng.random() < 0.06 else reformat(text)
        for text in fields
    )


def _hotels(rng: random.Random, count: int) -> list[tuple]:
    edge_cases = [
        None,
        None,
        "NA",
        "NA",
        "xNAy",
        "NaN",
        "na",
        "",
        "5,1",
        "1d",
        "1e999",
        "1e300",
        " 4.8e1 ",
        "95",
        "-.5",
    ]

    def generate_hotel() -> tuple:
        location = rng.choice(_PLACES)
        pair = reversed(location) if rng.random() < 0.1 else location
        coordinates = (
            rng.choice(edge_cases) if rng.random() < 0.3 else str(degrees)
            for degrees in pair
        )
        return (rng.choice([None, 1, 1, *range(40)]), *_address(rng), *coordinates)

    return _with_duplicates(rng, [generate_hotel() for _ in range(count)])


def _hotel_lines(rng: random.Random) -> list[tuple]:
    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.3
            else text
        )

    edge_cases = [
        "",
        " ",
        ",,,,,,",
        '"","""",",",,"a""b",NA,""',
        "1,too,few",
        "1,one,field,too,many,1,2,3",
        '1,"left open,c,d,e,1,2',
        '1,stray"quote,c,d,e,1,2',
        '1,"text"after,c,d,e,1,2',
        "+007,signed,c,d,e,1,2",
        " 7,padded,c,d,e,1,2",
        "9223372036854775808,too large,c,d,e,1,2",
    ]
    records = [",".join(map(format_csv_field, row)) for row in _hotels(rng, 20)]
    header = "Id,Name,Country,City,Address,Latitude,Longitude"
    files = {
        "a.csv": records + edge_cases,
        "b.csv": records[:8],
        "broken.csv": edge_cases[4:7],
        "empty.csv": [],
    }
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate([header, *lines], 1)
    ]


def _weather(
    rng: random.Random, count: int, edge_cases: Sequence[float | None]
) -> list[tuple]:
    def generate_reading() -> tuple:
        lat, lng = (
            rng.choice([*edge_cases, 200.0]) if rng.random() < 0.03 else n
            for n in rng.choice(_PLACES)
        )
        day = (date(2023, 12, 28) + timedelta(days=rng.randrange(30))).isoformat()
        return reading(
            lat,
            lng,
            rng.choice(_BAD_DATES + _FAR_DATES[:2]) if rng.random() < 0.1 else day,
            rng.choice(
                [*edge_cases, -5.0, -0.1, -0.0, 0.0, 0.1, 4.9, 5.0, 5.1, 12.5, 20.0]
            ),
        )

    return _with_duplicates(rng, [generate_reading() for _ in range(count)])


def _messages(rng: random.Random, archive: Sequence[tuple]) -> list[tuple]:
    edge_cases = [
        None,
        b"",
        b"[]",
        b"null",
        b"{}",
        b'{"lat":1',
        b'{"lat":1} x',
        b'{"a":"\xff"}',
        b'{"lat":"1","lng":2}',
    ]
    overlap = [
        row
        for row in archive[:60]
        if b"NaN" not in body(row) and b"Infinity" not in body(row)
    ]
    payloads = [
        *map(body, overlap + _weather(rng, 120, [None])),
        *edge_cases,
        b'{"wthr_date":5,"year":2.5,"day":true}',
    ]
    # Timestamps include the hour skipped by New York's DST transition and gaps of exactly 48 hours.
    start = datetime(2024, 3, 10, 2, 30)
    jitter = [timedelta(0), timedelta(0), timedelta(microseconds=1)]
    return [
        (
            i,
            rng.choice([0, 0, 1]),
            start + timedelta(days=rng.randrange(-12, 12)) + rng.choice(jitter),
            payload,
        )
        for i, payload in enumerate(payloads)
    ]


def edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all nine tables with many nulls, duplicates, ties, hot keys, boundary values and malformed strings."""
    rng = random.Random(seed)
    boundary_times = [
        WATERMARK + timedelta(microseconds=n) for n in (-500_001, -500_000, -1, 0)
    ]
    daily_times = [WATERMARK + timedelta(days=n) for n in range(-12, 6)]
    timestamps = [
        None,
        datetime(1899, 12, 31),
        datetime(2024, 3, 10, 2, 30, 0, 7),
        *boundary_times,
        *daily_times,
    ]
    bookings = _bookings(rng, 350, timestamps)
    arrival_times = [
        datetime(2024, 3, 8) + timedelta(hours=n) for n in (0, 1, 48, 50, 71, 120)
    ]
    change_times = [
        None,
        WATERMARK,
        *(arrival_times[2] + timedelta(hours=12 * n) for n in range(-8, 8)),
    ]
    change_times += [
        arrival_times[2] - timedelta(days=3, microseconds=1),
        arrival_times[-1] + timedelta(microseconds=1),
    ]
    weather = [*_weather(rng, 260, [None, NAN, INF]), (None,) * 8]
    addresses = (_address(rng) for _ in range(40))
    return {
        "bookings": bookings,
        "booking_warehouse": rng.sample(bookings, 350) + _bookings(rng, 60, timestamps),
        "booking_changes": [
            (*row, rng.choice(arrival_times))
            for row in _bookings(rng, 200, change_times)
        ],
        "hotels": _hotels(rng, 70),
        "hotel_lines": _hotel_lines(rng),
        "gazetteer": [
            (place_id, name, address, city, country, *rng.choice(_PLACES))
            for place_id, (name, country, city, address) in zip(
                rng.sample(range(999), 40), addresses
            )
        ],
        "weather": weather,
        "weather_messages": _messages(rng, weather),
    }


def null_filled_tables() -> dict[str, list[tuple]]:
    """Return tables with nulls in every nullable column."""
    return {
        "bookings": [(None,) * 10] * 2,
        "booking_warehouse": [(None,) * 10] * 2,
        "booking_changes": [(*[None] * 10, WATERMARK)] * 2,
        "hotels": [(None,) * 7] * 2,
        "hotel_lines": [("", 1, ""), ("", 2, ",,,,,,")],
        "gazetteer": [(0, None, None, None, None, 0.0, 0.0)],
        "weather": [(None,) * 8] * 2,
        "weather_messages": [
            (0, 0, TOPIC_POSITION, None),
            (1, 0, TOPIC_POSITION, b"{}"),
        ],
    }
