"""Call a live candle endpoint from Spark tasks under a cluster-wide rate limit."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http import client
from typing import NamedTuple
from urllib.parse import urlencode, urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

PAGE_ROWS = 1000

# Passing a batch to Spark costs more than a short page does, so slices are batched. 64 full pages are about 12 MB.
SLICES_PER_BATCH = 64

# Timeouts and all server errors are retried in addition to these status codes.
RETRYABLE_STATUS_CODES = (408, 429)


class EndpointResponse(NamedTuple):
    """The result of an endpoint request. ``status`` is None if no response was received."""

    status: int | None
    body: str | None = None
    retry_after: float = 0.0


Transport = Callable[[dict[str, str | int]], EndpointResponse]


@dataclass
class HttpTransport:
    """HTTP GET transport for page queries. Each task's copy reuses one persistent connection."""

    url: str
    timeout_seconds: float = 30.0
    _connection: client.HTTPConnection | None = field(
        default=None, init=False, repr=False
    )

    def __call__(self, query: dict[str, str | int]) -> EndpointResponse:
        parsed_url = urlsplit(self.url)
        if self._connection is None:
            connection_class = (
                client.HTTPSConnection
                if parsed_url.scheme == "https"
                else client.HTTPConnection
            )
            self._connection = connection_class(
                parsed_url.netloc, timeout=self.timeout_seconds
            )
        try:
            self._connection.request(
                "GET", f"{parsed_url.path or '/'}?{urlencode(query)}"
            )
            response = self._connection.getresponse()
            body = response.read().decode(errors="replace")
            retry_after = response.getheader("Retry-After", "")
            return EndpointResponse(
                response.status,
                body,
                float(retry_after) if retry_after.isdecimal() else 0.0,
            )
        except (OSError, client.HTTPException):
            # A closed connection reconnects automatically on the next request.
            self._connection.close()
            return EndpointResponse(None)


@dataclass(frozen=True)
class Endpoint:
    """A transport with its rate limit and retry settings. ``calls_per_second`` is shared by all connections."""

    transport: Transport
    calls_per_second: float = 4.0
    connections: int = 4
    attempts: int = 5
    first_backoff_seconds: float = 1.0


class _Connection:
    """A per-task endpoint client, throttled to its share of the rate limit."""

    def __init__(self, endpoint: Endpoint):
        self._endpoint = endpoint
        self._pause = endpoint.connections / endpoint.calls_per_second
        self._ready_at = time.monotonic() + self._pause

    def _call(self, query: dict[str, str | int]) -> EndpointResponse:
        for attempt in range(self._endpoint.attempts):
            time.sleep(max(self._ready_at - time.monotonic(), 0.0))
            self._ready_at = time.monotonic() + self._pause
            response = self._endpoint.transport(query)
            if (
                response.status is not None
                and response.status < 500
                and response.status not in RETRYABLE_STATUS_CODES
            ):
                break
            backoff = max(
                self._endpoint.first_backoff_seconds * 2**attempt, response.retry_after
            )
            self._ready_at = max(self._ready_at, time.monotonic() + backoff)
        return response

    def fetch(
        self, symbol: str, interval: str, from_ms: int, until_ms: int, step_ms: int
    ) -> tuple:
        """Fetch and merge a slice's pages into (status, payload, stuck). An invalid response is returned unchanged."""
        rows, cursor = [], from_ms
        query = {
            "symbol": symbol,
            "interval": interval,
            "endTime": until_ms - 1,
            "limit": PAGE_ROWS,
        }
        while True:
            status, body, _ = self._call({**query, "startTime": cursor})
            try:
                page = json.loads(body) if status == 200 else None
                last_open_ms = None if page == [] else int(float(page[-1][0]))
            except (ArithmeticError, LookupError, TypeError, ValueError):
                return status, body, False
            if last_open_ms is not None and last_open_ms < cursor:
                return status, body, True
            rows += page
            if last_open_ms is None or last_open_ms + step_ms >= until_ms:
                return status, json.dumps(rows, separators=(",", ":")), False
            cursor = last_open_ms + 1


def fetch_slices(slices_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Fetch time slices of series, adding ``http_status``, ``payload`` and a ``stuck`` flag for stalled pagination.

    There is one task per connection, each throttled to its share of the rate limit. Requests are read-only, so
    a failed task is safe to retry.
    """
    response_fields = [
        StructField("http_status", IntegerType()),
        StructField("payload", StringType()),
    ]
    schema = StructType([*slices_df.schema, *response_fields]).add("stuck", "boolean")

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        connection = _Connection(endpoint)

        def fetch_slice(record: dict) -> tuple:
            series_key = (record["symbol"].upper(), record["bar_interval"])
            return *record.values(), *connection.fetch(
                *series_key, record["from_ms"], record["until_ms"], record["step_ms"]
            )

        for batch in batches:
            records = batch.to_dict("records")
            for offset in range(0, len(records), SLICES_PER_BATCH):
                yield pd.DataFrame(
                    map(fetch_slice, records[offset : offset + SLICES_PER_BATCH]),
                    columns=schema.names,
                )

    return slices_df.repartition(endpoint.connections).mapInPandas(
        fetch_partition, schema
    )
