"""Tests for the geocoding client and job, using a mock service with a fake URL and synthetic responses."""

import io
import json
import time
from urllib.error import HTTPError

import pytest
from staypipe.operators.hotels import repair_coordinates
from staypipe.plans.hotels import hotel_remote_geocode
from staypipe.schemas import GAZETTEER, HOTELS
from staypipe.sources import geocoder
from staypipe.sources.table import Table
from tests.comparison import assert_same_rows
from tests.datasets import write_dataset

SERVICE = geocoder.HttpGeocoder(
    "https://geocoder.invalid/search?q={query}", pauses_seconds=(0.0, 0.0)
)


def hits(*coordinates: tuple[float, float]) -> io.BytesIO:
    features = [
        {"geometry": {"type": "Point", "coordinates": [lng, lat]}}
        for lat, lng in coordinates
    ]
    return io.BytesIO(json.dumps({"features": features}).encode())


def http_error(status: int) -> HTTPError:
    return HTTPError("", status, "", None, None)


@pytest.fixture
def answer_with(monkeypatch):
    """Provide a function that mocks ``urlopen`` with a response sequence and returns a list recording requested URLs."""

    def mock_responses(*responses):
        requested_urls = []

        def fake_urlopen(request, timeout):
            requested_urls.append(request.full_url)
            if isinstance(response := responses[len(requested_urls) - 1], Exception):
                raise response
            return response

        monkeypatch.setattr(geocoder, "urlopen", fake_urlopen)
        return requested_urls

    return mock_responses


def test_retries_transient_errors_and_returns_first_result(answer_with):
    requested_urls = answer_with(
        http_error(429), TimeoutError(), hits((1.0, 2.0), (3.0, 4.0))
    )
    assert SERVICE("b&b é") == (1.0, 2.0)
    assert requested_urls == ["https://geocoder.invalid/search?q=b%26b%20%C3%A9"] * 3


def test_returns_none_for_empty_results(answer_with):
    answer_with(hits())
    assert SERVICE("nowhere") is None


@pytest.mark.parametrize(("status", "attempts"), [(403, 1), (503, 3)])
def test_persistent_http_errors_are_raised(answer_with, status, attempts):
    requested_urls = answer_with(*[http_error(status)] * 3)
    with pytest.raises(HTTPError):
        SERVICE("anywhere")
    assert len(requested_urls) == attempts


def test_query_uses_injected_geocoder(spark, tmp_path):
    records = [(1, "Inn", "NA"), (2, "Lost", None), (3, "Placed", "1")]
    data_dir = write_dataset(
        tmp_path,
        hotels=[(n, name, "QQ", "Bay", "x", lat, "1") for n, name, lat in records],
    )
    geocoded = hotel_remote_geocode(
        spark, data_dir, {"inn, x, bay, qq": (5.0, 6.0)}.get
    )
    expected = [(1, 5.0, 6.0, True), (2, None, None, False)]
    assert_same_rows(geocoded.select("id", "latitude", "longitude", "found"), expected)


def test_requests_respect_rate_limit(frame):
    addresses = frame(
        [
            (hotel_id, f"inn {hotel_id}", "", "", "", None, None)
            for hotel_id in range(6)
        ],
        HOTELS,
    )
    results = geocoder.geocode_addresses(
        addresses, lambda query: (time.monotonic(), 0.0), connections=1, per_second=20
    )
    request_times = [row.lat for row in results.collect()]
    assert max(request_times) - min(request_times) > 0.24
