import math
import random
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from staypipe.functions import dates, geo, numbers, stays, text
from tests import plain
from tests.datasets import INF, NAN


@pytest.fixture
def evaluate(frame):
    """Return a function that evaluates an expression for each input value, exposed as column ``x``."""

    def evaluate_expression(expression, inputs, data_type="string"):
        return [
            row[0]
            for row in frame([(value,) for value in inputs], f"x {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def geohashes(frame, points):
    return [
        cell
        for (cell,) in frame(points, "lat double, lng double")
        .select(geo.geohash("lat", "lng"))
        .collect()
    ]


def test_geohash_matches_known_values(frame):
    expected = {
        (57.64911, 10.40744): "u4pru",
        (0.0, 0.0): "s0000",
        (45.0, 90.0): "y0000",
        (90.0, 180.0): "zzzzz",
    }
    expected |= {
        (-90.0, -180.0): "00000",
        (1e300, 500.0): "zzzzz",
        (None, 5.0): "s0000",
        (5.0, INF): "s0000",
    }
    assert geohashes(frame, list(expected)) == list(expected.values())


def test_geohash_matches_reference_for_random_points_and_cell_boundaries(frame):
    rng = random.Random(1)
    points = [(rng.uniform(-95, 95), rng.uniform(-185, 185)) for _ in range(3000)] + [
        (NAN, 1.0),
        (-1e-30, -0.0),
    ]
    for _ in range(500):
        corner = (
            rng.randrange(-2048, 2049) * 90 / 2048,
            rng.randrange(-4096, 4097) * 180 / 4096,
        )
        points += [
            (corner[0] + offset, corner[1] + offset)
            for offset in (0, -1e-12, -1e-5, 1e-5)
        ]
    assert geohashes(frame, points) == [plain.geohash(*point) for point in points]


def test_match_precision_is_common_prefix_length(frame):
    pairs = frame(
        [("u4pru", other) for other in ("u4pru", "u4prv", "u4psu")],
        "a string, b string",
    )
    cell_indices = pairs.withColumns(
        {name: geo.cell_index_in_area(name) for name in pairs.columns}
    )
    assert [
        row[0] for row in cell_indices.select(geo.match_precision("a", "b")).collect()
    ] == [5, 4, 3]


def test_distance_handles_antimeridian_and_antipodal_points(frame):
    pairs = frame(
        [(0.0, 179.5, 0.0, -179.5), (10.0, 20.0, -10.0, -160.0)],
        "a double, b double, c double, d double",
    )
    distances = [
        km for (km,) in pairs.select(geo.distance_km("a", "b", "c", "d")).collect()
    ]
    assert distances == pytest.approx([6371 * math.pi / 180, 6371 * math.pi])


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(evaluate):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-1-05",
        "2024",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05T10",
        "",
    ]
    inputs += [
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "+2024-01-05",
        "２０２４-01-05",
        "2024-13-01",
        None,
    ]
    assert evaluate(dates.parse_iso_date("x"), inputs) == [
        plain.parse_strict_date(value) for value in inputs
    ]


def test_hour_start_ignores_session_time_zone(evaluate, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 59, 59, 999_999)
    assert evaluate(dates.hour_start("x"), [dst_gap_timestamp], "timestamp_ntz") == [
        datetime(2024, 3, 10, 2)
    ]


def test_aware_datetimes_are_converted_to_naive_utc():
    assert dates.to_naive_utc(
        datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2024, 1, 1)
    assert dates.to_naive_utc(datetime(2024, 1, 1, tzinfo=UTC)) == dates.to_naive_utc(
        datetime(2024, 1, 1)
    )


def test_parse_decimal_accepts_only_finite_decimals(evaluate):
    valid = {" 4.8e1 ": 48.0, "-.5": -0.5, "+7.": 7.0}
    invalid = ["NaN", "Infinity", "5,1", "1d", "0x1p3", "1e999", "\t1", "", ".", None]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert evaluate(numbers.parse_decimal("x"), [*valid, *invalid]) == expected


def test_normalizes_case_and_spaces_but_preserves_accents_and_tabs(evaluate):
    assert evaluate(text.normalize_text("x"), ["  HÔTEL   Ñ ", "a\t b", " ", None]) == [
        "hôtel ñ",
        "a\t b",
        "",
        "",
    ]


@pytest.mark.parametrize(
    ("nights", "intended", "as_written"),
    [
        ([None, -1, 0, 30], "Erroneous data", "Erroneous data"),
        ([1], "Short Stay", "Short Stay"),
        ([2, 7], "Standard Stay", "Standard Stay"),
        ([8, 14], "Standard Extended Stay", "Standard Stay"),
        ([15, 29], "Long Stay", "Standard Stay"),
    ],
)
def test_stay_band_boundaries(frame, nights, intended, as_written):
    durations = frame([(duration,) for duration in nights], "stay_duration int")
    labels = durations.select(
        stays.stay_band(), stays.stay_band(stays.TWO_TIER_STAY_BANDS)
    ).collect()
    assert set(labels) == {(intended, as_written)}


def test_long_csv_field_is_not_truncated(frame):
    field = 'a "quoted", word ' * 20_000
    line_df = frame([('1,"' + field.replace('"', '""') + '"',)], "line string")
    fields_df = line_df.select(text.split_csv_line("line", 2).alias("fields"))
    assert fields_df.select(
        text.unquote_csv_field("fields[1]"), F.size("fields")
    ).first() == (field, 2)
