"""Clients for calling the search API and fetching place pages from Spark tasks."""

import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeflow.functions.workers import pickle_by_value

# Yield responses to Spark in small batches to limit how many pages a task holds in memory.
RESPONSES_PER_BATCH = 100


class Service(Protocol):
    """The crawler's service interface. Requests raise OSError if they fail or exceed `timeout` seconds."""

    def search(self, query: str, page: int, page_size: int, timeout: float) -> str:
        """Return the JSON body of one page of search results."""

    def place(self, place_id: int, timeout: float) -> tuple[str, bytes | None]:
        """Return the HTML of a place's page and its visitor chart PNG, if any."""


@dataclass(frozen=True)
class HttpService:
    """A service backed by HTTP GET requests. `{id}` in a URL is a placeholder for the place ID.

    JavaScript-rendered pages require a rendering proxy at these URLs or a different `Service` implementation.
    """

    search_url: str
    page_url: str
    chart_url: str
    search_headers: dict[str, str] = field(default_factory=dict, repr=False)

    def search(self, query: str, page: int, page_size: int, timeout: float) -> str:
        url = f"{self.search_url}?{urllib.parse.urlencode({'query': query, 'page': page, 'size': page_size})}"
        return _http_get(url, self.search_headers, timeout).decode(errors="replace")

    def place(self, place_id: int, timeout: float) -> tuple[str, bytes | None]:
        html = _http_get(self.page_url.format(id=place_id), {}, timeout).decode(
            errors="replace"
        )
        try:
            return html, _http_get(self.chart_url.format(id=place_id), {}, timeout)
        except urllib.request.HTTPError as error:
            if error.code != 404:
                raise
            return html, None


def _http_get(url: str, headers: dict[str, str], timeout: float) -> bytes:
    with urllib.request.urlopen(
        urllib.request.Request(url, headers=headers), timeout=timeout
    ) as response:
        return response.read()


@dataclass(frozen=True)
class Pace:
    """Rate limit and retry settings. Durations are in seconds; `pause` doubles after each failed attempt."""

    connections: int = 4
    pause: float = 0.1
    time_limit: float = 10.0
    attempts: int = 3

    def attempt(self, request_fn: Callable[[dict], dict], row: dict) -> dict:
        """Call `request_fn` with exponential backoff. Return the row with the response or the last `fetch_error`."""
        for attempt in range(1, self.attempts + 1):
            time.sleep(self.pause * 2 ** (attempt - 1))
            try:
                response = request_fn(row)
                break
            except (OSError, HTTPException) as error:
                response = {"fetch_error": str(error) or type(error).__name__}
        return row | response | {"attempts": attempt, "fetched_at": datetime.now(UTC)}


class ApiClient(Protocol):
    """Makes one request per row and adds the response columns, `fetch_error`, `attempts` and `fetched_at`."""

    def searches(self, requests_df: DataFrame, page: int) -> DataFrame:
        """Fetch the given results page for each row's `query` and `page_size`, adding the response `body`."""

    def places(self, requests_df: DataFrame) -> DataFrame:
        """Fetch the place page for each row's `id`, adding `html` and `chart_png`."""


@dataclass(frozen=True)
class LiveApiClient:
    """An `ApiClient` that calls a service from Spark tasks."""

    service: Service
    pace: Pace

    def searches(self, requests_df: DataFrame, page: int) -> DataFrame:
        service, rate_limit = self.service, self.pace

        def fetch_search_page(row: dict) -> dict:
            return {
                "body": service.search(
                    row["query"], page, row["page_size"], rate_limit.time_limit
                )
            }

        return _answered(
            requests_df, "query", fetch_search_page, "body string", rate_limit
        )

    def places(self, requests_df: DataFrame) -> DataFrame:
        service, rate_limit = self.service, self.pace

        def fetch_place_page(row: dict) -> dict:
            html, chart_png = service.place(row["id"], rate_limit.time_limit)
            return {"html": html, "chart_png": chart_png}

        return _answered(
            requests_df,
            "id",
            fetch_place_page,
            "html string, chart_png binary",
            rate_limit,
        )


def _answered(
    df: DataFrame,
    partition_key: str,
    request_fn: Callable[[dict], dict],
    response_ddl: str,
    rate_limit: Pace,
) -> DataFrame:
    """Fetch responses sequentially in one task per connection. Each action resends the requests, so save the result first."""
    response_schema = StructType.fromDDL(
        f"{response_ddl}, fetch_error string, attempts int, fetched_at timestamp"
    )
    output_schema = StructType(df.schema.fields + response_schema.fields)
    arrow_schema = to_arrow_schema(output_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), RESPONSES_PER_BATCH):
                responses = [
                    rate_limit.attempt(request_fn, row)
                    for row in batch.slice(offset, RESPONSES_PER_BATCH).to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(responses, arrow_schema)

    return df.repartition(rate_limit.connections, partition_key).mapInArrow(
        pickle_by_value(fetch_partition), output_schema
    )
