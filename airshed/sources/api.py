"""Fetch current weather and air quality for a DataFrame of locations."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import timedelta
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    lit,
    nullif,
    pandas_udf,
    struct,
    trim,
    when,
)

from airshed.functions.json_text import is_json_object
from airshed.functions.values import all_not_null
from airshed.operators.keys import join_on
from airshed.schemas import AIR_QUALITY_FIELDS, POSITION, WEATHER_FIELDS
from airshed.sources.runs import Run, is_in_runs, explode_runs

REQUEST_TIMEOUT = timedelta(seconds=15)
POLL_KEY = ("run_id", *POSITION)

# Maximum number of response body characters to include in an error detail.
_EXCERPT_LENGTH = 200


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint that returns the current values of `fields` for given coordinates."""

    name: str
    url: str
    fields: tuple[str, ...]

    def request_url(self) -> Column:
        """Build the request URL from a row's `latitude` and `longitude`; null if either is missing."""
        return concat(
            lit(f"{self.url}?latitude="),
            col("latitude").cast("string"),
            lit("&longitude="),
            col("longitude").cast("string"),
            lit(f"&current={','.join(self.fields)}&timezone=UTC"),
        )


# Public endpoints polled by default.
WEATHER = Endpoint("weather", "https://api.open-meteo.com/v1/forecast", WEATHER_FIELDS)
AIR_QUALITY = Endpoint(
    "air_quality",
    "https://air-quality-api.open-meteo.com/v1/air-quality",
    AIR_QUALITY_FIELDS,
)
ENDPOINTS = (WEATHER, AIR_QUALITY)


class Source(Protocol):
    """A provider of API responses, backed by live HTTP requests or a response log."""

    def during(self, runs: Sequence[Run]) -> "Source":
        """Return this source scoped to the given runs."""

    def answer(self, locations: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
        """Add a struct column named after each endpoint, with `elapsed_ms`, `http_status` and `body`."""


@dataclass(frozen=True)
class LoggedSource:
    """A source backed by a response log. Each request gets its first response in the run, with no retries."""

    responses: DataFrame

    def during(self, runs: Sequence[Run]) -> "LoggedSource":
        return LoggedSource(self.responses.where(is_in_runs(runs)))

    def answer(self, locations: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
        # Partial aggregation reduces repeated requests for the same coordinates to one row before the shuffle.
        response = struct("response_id", "elapsed_ms", "http_status", "body")
        first_responses = (
            F.min(when(col("endpoint") == ep.name, response)).alias(ep.name)
            for ep in endpoints
        )
        poll_responses = (
            self.responses.where(all_not_null(*POLL_KEY))
            .groupBy(*POLL_KEY)
            .agg(*first_responses)
        )
        return join_on(locations, poll_responses, POLL_KEY, "left")


def _requests_session() -> Any:
    import requests

    return requests.Session()


def _get(session: Any, url: str | None) -> tuple[int | None, int | None, str | None]:
    if url is None:
        return None, None, None
    start_time = time.monotonic()
    try:
        response = session.get(url, timeout=REQUEST_TIMEOUT.total_seconds())
        status, body = response.status_code, response.text
    except Exception as error:
        # Catch every transport error so that only this request fails.
        status, body = None, repr(error)
    return int((time.monotonic() - start_time) * 1000) + 1, status, body


@dataclass(frozen=True)
class HttpSource:
    """A source that sends HTTP requests from `connections` tasks, each with one session per endpoint.

    `open_session` runs on the executors and returns an object with `get(url, timeout=...)` and
    `close()`, such as a `requests.Session`.
    """

    connections: int = 8
    open_session: Callable[[], Any] = _requests_session

    def during(self, runs: Sequence[Run]) -> "HttpSource":
        return self

    def answer(self, locations: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
        open_session = self.open_session

        @pandas_udf("elapsed_ms int, http_status int, body string")
        def fetch_urls(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            with closing(open_session()) as session:
                for urls in batches:
                    responses = [_get(session, url) for url in urls]
                    yield pd.DataFrame(
                        responses, columns=["elapsed_ms", "http_status", "body"]
                    )

        # Mark the UDF nondeterministic so the optimizer never duplicates a request.
        fetch_udf = fetch_urls.asNondeterministic()
        response_columns = {
            endpoint.name: fetch_udf(endpoint.request_url()) for endpoint in endpoints
        }
        return locations.repartition(self.connections).withColumns(response_columns)


def response_error(response: Column) -> Column:
    """Return the error type of a response (`elapsed_ms`, `http_status`, `body`), or null on success."""
    return (
        when(response.elapsed_ms.isNull(), "no_response")
        .when(
            response.elapsed_ms > REQUEST_TIMEOUT // timedelta(milliseconds=1),
            "timeout",
        )
        .when(response.http_status.isNull(), "connection")
        .when(response.http_status >= 400, "http_error")
        .when(~is_json_object(response.body), "bad_body")
    )


def logged_error() -> Column:
    """Apply `response_error` to a response log row."""
    return response_error(struct("elapsed_ms", "http_status", "body"))


def _error_detail(response: Column, error: Column) -> Column:
    """Build a readable error message. Without an HTTP status, the body holds the transport error, if any."""
    excerpt = nullif(left(trim(response.body), lit(_EXCERPT_LENGTH)), lit(""))
    message = when(response.http_status.isNull(), response.body).otherwise(excerpt)
    status = coalesce(concat(lit("HTTP "), response.http_status), lit("no answer"))
    status_with_latency = concat_ws(
        " ", status, concat(lit("after "), response.elapsed_ms, lit(" ms"))
    )
    return when(error.isNotNull(), concat_ws(": ", status_with_latency, message))


def fetch_responses(
    locations: DataFrame, source: Source, endpoints: Sequence[Endpoint] = ENDPOINTS
) -> DataFrame:
    """Add a struct column per endpoint containing either the raw `payload` or an `error`.

    The struct also contains the response's `http_status` and, on failure, the error `detail`.

    With a live source, every action on the result resends the requests, so materialize it before reuse.
    """
    names = [endpoint.name for endpoint in endpoints]
    classified = source.answer(locations, endpoints).withColumns(
        {f"{name}_error": response_error(col(name)) for name in names}
    )

    def build_result(name: str) -> Column:
        error = col(f"{name}_error")
        return struct(
            when(error.isNull(), col(name).body).alias("payload"),
            error.alias("error"),
            col(name).http_status.alias("http_status"),
            _error_detail(col(name), error).alias("detail"),
        )

    return classified.select(
        *locations.columns, *(build_result(name).alias(name) for name in names)
    )


def fetch_responses_for_runs(
    locations: DataFrame,
    source: Source,
    runs: Sequence[Run],
    endpoints: Sequence[Endpoint] = ENDPOINTS,
    first_run_number: int = 0,
) -> DataFrame:
    """Apply `fetch_responses` to every location in each run, numbering the runs from `first_run_number`."""
    return fetch_responses(
        locations.select("*", explode_runs(runs, first_run_number)),
        source.during(runs),
        endpoints,
    )
