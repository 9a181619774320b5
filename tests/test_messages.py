"""Tests comparing the JSON codec with Python's parser. Malformed message bodies are synthetic."""

import json
import math
import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from staypipe.operators.messages import decode_bodies
from staypipe.plans.weather import weather_sample_publish, weather_topic_roundtrip
from staypipe.schemas import WEATHER
from tests import plain
from tests.comparison import assert_same_rows, run_sql

EDGE_CASE_BODIES = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b'"text"',
    b"{}",
    b' {\n"lat" : 1 }\r\n',
    b'[{"lat":1}]',
    b'{"lat":1}{"lat":2}',
    b'{"lat":1},{"lat":2}',
    b'{"lat":1}]',
    b'{"lat":1}}',
    b'{"lat":1,}',
    b"{'lat':1}",
    b"{lat:1}",
    b'{"lat":NaN}',
    b'{"lat":"NaN","lng":"Infinity","day":"3","year":""}',
    b'{"lat":01}',
    b'{"lat":1.}',
    b'{"LAT":1,"lng":2}',
    b'{"l\\u0061t":1}',
    b'{"lat":1,"lat":2}',
    b'{"lat":1,"lat":"x","lng":3}',
    b'{"lat":1,"lat":null}',
    b'{"lat":[1],"lng":{"lat":5},"day":4}',
    b'{"other":{"lat":5,"lat":6},"lng":1e2}',
    b'{"year":2147483647,"month":2147483648,"day":1.0}',
    b'{"year":1e2,"month":-0,"day":true}',
    b'{"lat":123456789012345678901234567890123456789012,"lng":0.1234567890123456789012345678901234567890123,"day":""}',
    b'{"wthr_date":20240105,"lat":1}',
    b'{"wthr_date":"a}b\\n\\u00e9","lat":1}',
    b'{"wthr_date":"tab\there"}',
    b'{"_rejected":"x","_seal":"y","lat":1}',
    b'{"note":"\xff"}',
    b'\xef\xbb\xbf{"lat":1}',
    '{"lat":1}'.encode("utf-16"),
    '{"lat":1}'.encode("utf-16-be"),
]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def reference_decode(body: bytes | None) -> tuple:
    try:
        document = (
            json.loads(body.decode(), parse_constant=_reject_json_constant)
            if body
            else None
        )
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return (*[None] * 8, True)
    values = [document.get(name) for name in WEATHER.names]
    float_values = [
        float(value) if type(value) in (int, float) else None for value in values[:4]
    ]
    date_parts = [
        value if type(value) is int and -(2**31) <= value < 2**31 else None
        for value in values[5:]
    ]
    return (
        *float_values,
        values[4] if isinstance(values[4], str) else None,
        *date_parts,
        False,
    )


def assert_decode_matches_reference(frame, bodies):
    rows = decode_bodies(
        frame(list(enumerate(bodies)), "n int, body binary"), WEATHER
    ).collect()
    assert len(rows) == len(bodies)
    assert {bodies[row.n]: row[2:] for row in rows} == {
        body: reference_decode(body) for body in bodies
    }


def test_decode_matches_reference_on_edge_cases(frame):
    assert_decode_matches_reference(frame, EDGE_CASE_BODIES)


def test_decode_matches_reference_on_fuzzed_bodies(frame):
    rng = random.Random(3)
    flat_json = '{"lng":2.5,"lat":-48,"avg_tmpr_c":1.5e1,"wthr_date":"2024-01-05","year":2024,"day":null}'
    nested_json = '{"x":{"lat":[1,{"y":"}"}]},"lat":3.25,"month":1,"wthr_date":"z"}'

    def make_fuzzed_body() -> bytes:
        text = rng.choice([flat_json, nested_json])
        for _ in range(rng.randrange(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:.-+e0 \\\n\0'])
                + text[pos + rng.randrange(2) :]
            )
        return text.encode()

    assert_decode_matches_reference(frame, [make_fuzzed_body() for _ in range(5000)])


def test_decode_rejects_unsupported_field_types(frame):
    with pytest.raises(ValueError, match="seen"):
        decode_bodies(frame([], "body binary"), StructType().add("seen", "date"))


def finite_readings(data_dir: str) -> list[tuple]:
    _, rows = run_sql("FROM weather", data_dir)
    return [
        tuple(None if isinstance(v, float) and not math.isfinite(v) else v for v in row)
        for row in rows
    ]


def test_topic_roundtrip_preserves_all_readings(spark, awkward_dir):
    rows = weather_topic_roundtrip(spark, awkward_dir).collect()
    assert_same_rows([row[1:9] for row in rows], finite_readings(awkward_dir))
    for row in rows:
        non_null_fields = [
            (name, row[name]) for name in WEATHER.names if row[name] is not None
        ]
        assert list(json.loads(row.body).items()) == non_null_fields
        assert row.geohash_weather == plain.geohash(row.lat, row.lng)


def test_published_sample_is_deterministic_subset_of_archive(spark, awkward_dir):
    first, second = (
        sorted(weather_sample_publish(spark, awkward_dir, fraction=0.5).collect())
        for _ in range(2)
    )
    archive_counts = Counter(finite_readings(awkward_dir))
    assert first == second
    assert (
        Counter(reference_decode(row.body.encode())[:8] for row in first)
        <= archive_counts
    )
    assert len(first) == pytest.approx(
        archive_counts.total() / 2, abs=2.5 * math.sqrt(archive_counts.total())
    )
