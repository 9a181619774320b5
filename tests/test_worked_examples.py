"""Test reports on a small synthetic dataset against manually calculated results."""

from datetime import date, datetime

import pytest

from staypipe.plans.catalog import named_queries
from tests.comparison import assert_same_rows
from tests.datasets import booking, write_dataset

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

# Booking 1 covers three nights across a month boundary and is moved to hotel 2 two days after it is created.
ORIGINAL_BOOKING = booking(1, 1, srch_ci="2024-01-30", srch_co="2024-02-02")
UPDATED_BOOKING = booking(
    1, 2, date_time=datetime(2024, 1, 3), srch_ci="2024-01-30", srch_co="2024-01-31"
)
FAMILY_BOOKING = booking(
    2, 1, srch_ci="2024-01-10", srch_co="2024-01-13", srch_children_cnt=2
)
INVALID_BOOKING = booking(None, 9, srch_ci="2024-02-30", srch_children_cnt=-1)
DELETED_BOOKING = booking(5, 1)


def weather_row(
    lat: float,
    day: int,
    celsius: float,
    fahrenheit: float | None = None,
    filed: int | None = None,
) -> tuple:
    return (90.0, lat, fahrenheit, celsius, f"2024-01-{day}", 2024, 1, filed or day)


TABLES = {
    "bookings": [
        ORIGINAL_BOOKING,
        UPDATED_BOOKING,
        FAMILY_BOOKING,
        FAMILY_BOOKING,
        INVALID_BOOKING,
    ],
    "booking_warehouse": [
        ORIGINAL_BOOKING,
        FAMILY_BOOKING,
        DELETED_BOOKING,
        INVALID_BOOKING,
    ],
    "hotels": [
        (1, "A", "QQ", "Bay", "x", "45", "90"),
        (2, "B", "QQ", "Cove", "y", "10", "10"),
    ],
    # Hotel 1 has one weather point at its exact coordinates and two more in the same geohash area.
    "weather": [
        weather_row(45.0, 10, 2.0, fahrenheit=35.6),
        weather_row(45.5, 10, 3.0, fahrenheit=50.0),
        weather_row(46.0, 10, 9.0),
        weather_row(45.5, 12, -6.0),
        weather_row(46.0, 12, -4.0),
        weather_row(45.0, 23, 7.0, filed=24),
    ],
}

EXPECTED = {
    "hotel_daily_weather": [
        (1, date(2024, 1, 10), 5, 1, 2.0),
        (1, date(2024, 1, 12), 3, 2, -5.0),
        (1, date(2024, 1, 23), 5, 1, 7.0),
    ],
    "stay_weather": [
        (1, 1, date(2024, 1, 30), 3, 0, None, None),
        (1, 2, date(2024, 1, 30), 1, 0, None, None),
        *[(2, 1, date(2024, 1, 10), 3, 2, -1.5, -7.0)] * 2,
    ],
    "checkin_latest_weather": [
        (1, 1, date(2024, 1, 30), date(2024, 1, 23), 5, 7.0),
        (1, 2, date(2024, 1, 30), None, None, None),
        *[(2, 1, date(2024, 1, 10), date(2024, 1, 10), 5, 2.0)] * 2,
        (None, 9, None, None, None, None),
    ],
    "hotel_vacancy_spells": [(1, date(2024, 1, 13), date(2024, 1, 29), 17)],
    "booking_quality_report": [
        *(
            (rule, 1, 5)
            for rule in (
                "null_key",
                "bad_check_in",
                "bad_children",
                "repeated_row",
                "unknown_hotel",
            )
        ),
        *(
            (rule, 0, 5)
            for rule in (
                "null_date_time",
                "bad_check_out",
                "bad_stay",
                "conflicting_key",
            )
        ),
    ],
    "booking_pace": [
        (1, JANUARY, date(2024, 1, 1), 5, 5),
        (1, JANUARY, date(2024, 1, 3), -2, 3),
        (1, FEBRUARY, date(2024, 1, 1), 1, 1),
        (1, FEBRUARY, date(2024, 1, 3), -1, 0),
        (2, JANUARY, date(2024, 1, 3), 1, 1),
    ],
    "warehouse_resync": [
        (*ORIGINAL_BOOKING, "kept"),
        (*INVALID_BOOKING, "kept"),
        (*UPDATED_BOOKING, "inserted"),
        *[(*FAMILY_BOOKING, "corrected")] * 2,
        (*DELETED_BOOKING, "deleted"),
    ],
    "weather_reading_check": [
        (45.5, 90.0, date(2024, 1, 10), 3.0, 3, 3.0, True, False, False),
        (46.0, 90.0, date(2024, 1, 10), 9.0, 3, 3.0, False, False, True),
        (45.0, 90.0, date(2024, 1, 23), 7.0, 1, 7.0, False, True, False),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tmp_path, name):
    assert_same_rows(
        named_queries()[name](spark, write_dataset(tmp_path, **TABLES)), EXPECTED[name]
    )
