"""HTTP clients for the forecast and place-search APIs. Requests are sent from the executors."""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException
from urllib.parse import quote, quote_plus, urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.times import timestamp_ntz_lit
from waymark.sources import payloads

TIMEOUT_SECONDS = 60
SEARCH_RADIUS_M = 40_000

Transport = Callable[[str, float], tuple[int, str]]
"""Takes a URL and a timeout in seconds, sends a GET request, and returns the status code and body."""


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request (the default transport). HTTP error responses are returned rather than raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        with error:
            return error.code, error.read().decode(errors="replace")


def require_access_key(access_key: str | None) -> str:
    """Return the access key stripped of whitespace. Raises ValueError if it is missing or blank."""
    if not (access_key or "").strip():
        raise ValueError("The place-search service needs an access key")
    return access_key.strip()


@dataclass(frozen=True)
class ApiService:
    """A client for an API that takes one coordinate pair per request.

    Concurrency is capped at `tasks * connections` requests to stay within the API's rate limit.
    """

    feed: str
    endpoint: str
    position_parameters: tuple[str, str]
    parameters: Mapping[str, str | int]
    access_key: str | None = field(default=None, repr=False)
    transport: Transport = http_get
    timeout: float = TIMEOUT_SECONDS
    tasks: int = 8
    connections: int = 4

    def url(self, lat: float, lon: float) -> str:
        """Build the request URL for the given coordinates."""
        query = {**dict(zip(self.position_parameters, (lat, lon))), **self.parameters}
        if self.access_key:
            query["key"] = self.access_key
        return f"{quote(self.endpoint, safe=':/%')}?{urlencode(query)}"

    def ask(self, lat: float, lon: float) -> tuple[int | None, str]:
        """Query the coordinates and return (status, body), or (None, exception class name) on a transport error."""
        try:
            status, body = self.transport(self.url(lat, lon), self.timeout)
        except (OSError, HTTPException) as error:
            # Omit the error message: it may contain the URL and leak the access key.
            return None, type(error).__name__
        if self.access_key and status != 200:
            body = body.replace(self.access_key, "***").replace(
                quote_plus(self.access_key), "***"
            )
        return status, body


def forecast_service(
    endpoint: str, time_zone: str = "Africa/Cairo", **options
) -> ApiService:
    """Create a forecast API client that requests every variable used by the weather payload blocks."""
    variables = {
        "daily": ",".join(
            [*payloads.DAILY_EXTENDED.measures, *payloads.DAILY_EXTENDED.optional]
        ),
        "hourly": ",".join(payloads.HOURLY.measures),
        "current": ",".join(payloads.CURRENT.measures),
    }
    return ApiService(
        "weather",
        endpoint,
        ("latitude", "longitude"),
        {**variables, "timezone": time_zone},
        **options,
    )


def place_service(
    endpoint: str, access_key: str | None, language: str = "ar", **options
) -> ApiService:
    """Create a place-search API client for attractions within 40 km. `endpoint` includes the search term."""
    # Parameter names are defined by the API; 'Unified' selects its international view of borders.
    search_params = {"radius": SEARCH_RADIUS_M, "language": language, "view": "Unified"}
    return ApiService(
        "landmarks",
        endpoint,
        ("lat", "lon"),
        search_params,
        require_access_key(access_key),
        **options,
    )


def fetch_responses(
    locations_df: DataFrame, service: ApiService, run_time: datetime
) -> DataFrame:
    """Fetch one response per location, with the columns of `schemas.RESPONSES` except `response_id`.

    Every action on the result resends the requests, so write it out once and use the materialized rows.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(service.connections) as pool:
            for batch in batches:
                responses = list(
                    pool.map(
                        service.ask, batch["lat"].to_pylist(), batch["lon"].to_pylist()
                    )
                )
                statuses = pa.array([status for status, _ in responses], pa.int32())
                bodies = pa.array([body for _, body in responses], batch["city"].type)
                yield pa.record_batch(
                    [batch["city"], statuses, bodies], ["city", "status", "body"]
                )

    requests_df = locations_df.select("city", "lat", "lon").repartition(
        service.tasks, "city"
    )
    return requests_df.mapInArrow(
        fetch_partition, "city string, status int, body string"
    ).select(
        F.lit(service.feed).alias("feed"),
        "city",
        timestamp_ntz_lit(run_time).alias("answered_at"),
        "status",
        "body",
    )
