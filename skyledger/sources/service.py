"""Weather API client that sends requests from the executors."""

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from math import ceil
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.payloads import MIN_HTTP_ERROR_STATUS, VARIABLE_TO_COLUMN

# Pickle this module by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOCATION_COLUMNS = ["city", "latitude", "longitude"]

FETCH_RESULTS = """
    city STRING, latitude DOUBLE, longitude DOUBLE,
    attempts INT, fetched BOOLEAN, response_id BIGINT, http_status INT, body STRING"""


@dataclass(frozen=True)
class Request:
    """A single attempt to fetch the weather for one ``row`` of the requests DataFrame. ``attempt`` is 1-based."""

    url: str
    parameters: dict
    timeout_s: float
    attempt: int
    row: dict


@dataclass(frozen=True)
class Response:
    """The result of a request.

    If no response was received, the status is None and the body holds the error. A transport may assign its own ID.
    """

    http_status: int | None
    body: str | None = None
    response_id: int | None = None

    @property
    def succeeded(self) -> bool:
        return self.http_status is not None and self.http_status < MIN_HTTP_ERROR_STATUS


def http_get(request: Request) -> Response:
    """Send the request as a plain HTTP GET. This is the default transport."""
    url = (
        request.url
        + ("&" if "?" in request.url else "?")
        + urlencode(request.parameters)
    )
    try:
        response = urlopen(url, timeout=request.timeout_s)
    except HTTPError as error:
        response = error
    with response:
        return Response(response.status, response.read().decode(errors="replace"))


@dataclass(frozen=True)
class Horizon:
    """The number of days to request. The long lookback backfills missed loads and picks up revisions."""

    past_days: int = 92
    forecast_days: int = 16

    def parameters(self) -> dict:
        """Return the request parameters shared by all locations."""
        return {
            "daily": ",".join(VARIABLE_TO_COLUMN),
            "past_days": self.past_days,
            "forecast_days": self.forecast_days,
            "timezone": "auto",
            "temperature_unit": "celsius",
            "precipitation_unit": "mm",
        }


@dataclass(frozen=True)
class Service:
    """Endpoint, transport, retry and rate limit settings for the weather API.

    ``requests_per_second`` is a cluster-wide rate limit; None disables it. ``requests_per_task`` controls how many
    requests are repeated when a task fails. The default retry delay is meant to outlast a short outage.
    """

    url: str
    transport: Callable[[Request], Response] = http_get
    timeout_s: float = 30
    retries: int = 2
    retry_delay_s: float = 120
    requests_per_second: float | None = 10
    requests_per_task: int = 250


def build_requests(locations: DataFrame, horizon: Horizon = Horizon()) -> DataFrame:
    """Return one row of request parameters per distinct location, dropping locations with missing fields."""
    valid_locations = locations.select(*LOCATION_COLUMNS).dropna().distinct()
    return valid_locations.withColumns(
        {name: lit(value) for name, value in horizon.parameters().items()}
    )


def send_requests(requests: DataFrame, config: Service) -> DataFrame:
    """Send one request per row, retrying failures, and return the final response for each row.

    A task retries its failures together after a single delay. The rate limit is divided among the tasks that can run
    concurrently on the cluster's current cores. Every action on the result resends the requests, so write it to storage
    before using it.
    """
    schema = StructType.fromDDL(FETCH_RESULTS)
    arrow_schema = to_arrow_schema(schema)
    num_tasks = max(1, ceil(requests.count() / config.requests_per_task))
    concurrency = min(num_tasks, requests.sparkSession.sparkContext.defaultParallelism)
    interval_s = (
        concurrency / config.requests_per_second if config.requests_per_second else 0
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                _fetch_with_retries(config, batch.to_pylist(), interval_s), arrow_schema
            )

    return requests.repartition(num_tasks, *LOCATION_COLUMNS).mapInArrow(
        fetch_partition, schema
    )


def _fetch_with_retries(
    config: Service, rows: list[dict], interval_s: float
) -> list[dict]:
    results, pending = {}, list(enumerate(rows))
    for attempt in range(1, config.retries + 2):
        if pending and attempt > 1:
            time.sleep(config.retry_delay_s)
        for index, row in pending:
            next_request_at = time.monotonic() + interval_s
            response = _send_request(config, row, attempt)
            location = {name: row[name] for name in LOCATION_COLUMNS}
            results[index] = (
                location
                | {"attempts": attempt, "fetched": response.succeeded}
                | vars(response)
            )
            time.sleep(max(0.0, next_request_at - time.monotonic()))
        pending = [
            (index, row) for index, row in pending if not results[index]["fetched"]
        ]
    return list(results.values())


def _send_request(config: Service, row: dict, attempt: int) -> Response:
    parameters = {
        name: row[name] for name in ("latitude", "longitude", *Horizon().parameters())
    }
    try:
        return config.transport(
            Request(config.url, parameters, config.timeout_s, attempt, row)
        )
    except (OSError, HTTPException) as error:
        return Response(None, repr(error))
