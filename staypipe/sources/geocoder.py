"""Client for an external geocoding service, called from the executors with a configurable rate limit."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from staypipe.schemas import ADDRESS_COLUMNS

# Takes a single-line address and returns the (lat, lng) of the first match, or None if there is no match.
Geocoder = Callable[[str], tuple[float, float] | None]

ANSWERS = (
    "name string, address string, city string, country string, lat double, lng double"
)


@dataclass(frozen=True)
class HttpGeocoder:
    """HTTP client for a GeoJSON geocoding service. ``url`` has a ``{query}`` placeholder for the address.

    Timeouts, throttling and server errors are retried with backoff. Once retries are exhausted, the error is
    raised rather than treated as "no match", because negative results are cached.
    """

    url: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 10.0
    pauses_seconds: tuple[float, ...] = (1.0, 4.0, 16.0)

    def __call__(self, query: str) -> tuple[float, float] | None:
        for backoff_seconds in self.pauses_seconds:
            try:
                return self._first_hit(query)
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code != HTTPStatus.TOO_MANY_REQUESTS
                ):
                    raise
                time.sleep(backoff_seconds)
        return self._first_hit(query)

    def _first_hit(self, query: str) -> tuple[float, float] | None:
        request = Request(
            self.url.replace("{query}", quote(query, safe="")),
            headers=dict(self.headers),
        )
        with urlopen(request, timeout=self.timeout_seconds) as response:
            features = json.load(response)["features"]
        if not features:
            return None
        lng, lat, *_ = features[0]["geometry"]["coordinates"]
        return float(lat), float(lng)


def geocode_addresses(
    df: DataFrame, geocoder: Geocoder, connections: int, per_second: float
) -> DataFrame:
    """Geocode each address in ``df``, returning the ``ANSWERS`` schema with null coordinates if unmatched.

    At most ``connections`` tasks run concurrently, with a combined limit of ``per_second`` requests per second.
    Every evaluation of the result calls the service again, so materialize it before use.
    """
    request_interval = connections / per_second

    def geocode_with_rate_limit(
        address: dict[str, str],
    ) -> tuple[float | None, float | None]:
        next_request_time = time.monotonic() + request_interval
        coordinates = geocoder(", ".join(filter(None, address.values())))
        time.sleep(max(0.0, next_request_time - time.monotonic()))
        return coordinates or (None, None)

    def geocode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                geocode_with_rate_limit(address) for address in batch.to_pylist()
            ]
            lat, lng = (
                pa.array([coordinates[axis] for coordinates in results], pa.float64())
                for axis in (0, 1)
            )
            yield batch.append_column("lat", lat).append_column("lng", lng)

    return (
        df.select(*ADDRESS_COLUMNS)
        .repartition(connections, *ADDRESS_COLUMNS)
        .mapInArrow(geocode_batches, ANSWERS)
    )
