"""Fetch the realtime feeds on the executors."""

import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched, chain
from typing import NamedTuple
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trackside.operators.feeds import FIRST_ERROR_STATUS, MAX_ATTEMPTS
from trackside.schemas import FEED_FETCHES, TEXT, struct
from trackside.session import get_parallelism

RETRY_SECONDS = 5
TIMEOUT_SECONDS = 10

# The live poller's log also records why a request failed.
FETCH_LOG = struct(FEED_FETCHES, cause=TEXT)

_MAX_CONCURRENT_REQUESTS = 64


class FetchResponse(NamedTuple):
    """The result of a request. ``http_status`` is None if no response was received."""

    http_status: int | None
    body: bytes | None
    cause: str | None = None


# Sends one request, given the request row and the attempt number.
Transport = Callable[[dict, int], FetchResponse]


def get_url(request: dict, attempt: int) -> FetchResponse:
    """Fetch the request's ``url``.

    A ``file:`` URL reads a saved snapshot. To replay an archive of snapshots, the URL may contain the placeholders
    ``{poll_id}`` and ``{attempt}``.
    """
    url = (
        request["url"]
        .replace("{poll_id}", str(request.get("poll_id")))
        .replace("{attempt}", str(attempt))
    )
    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return FetchResponse(response.status or HTTPStatus.OK, response.read())
    except HTTPError as error:
        return FetchResponse(error.code, None, f"HTTP status {error.code}")
    except (OSError, HTTPException, ValueError) as error:
        reason = getattr(error, "reason", error)
        return FetchResponse(
            None,
            None,
            f"{type(reason).__name__}: {getattr(reason, 'strerror', None) or reason}",
        )


def fetch_feeds(
    requests: DataFrame,
    transport: Transport = get_url,
    retry_seconds: float = RETRY_SECONDS,
) -> DataFrame:
    """Send each request ``(session_id, poll_id, feed_id, url)``, retry once on failure, and return a row per attempt.

    Requests are distributed across tasks and run concurrently within each task, so feeds do not block each other.
    Every action on the result resends the requests, so write it once and read it back.
    """
    schema = to_arrow_schema(FETCH_LOG)

    def fetch_with_retries(request: dict) -> list[dict]:
        attempts = []
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if attempts:
                time.sleep(retry_seconds)
            response = transport(request, attempt)
            attempts.append(
                {
                    **request,
                    "attempt": attempt,
                    "fetched_at": datetime.now(UTC),
                    **response._asdict(),
                }
            )
            if (
                response.http_status is not None
                and response.http_status < FIRST_ERROR_STATUS
            ):
                break
        return attempts

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            for chunk in batched(
                (request for batch in batches for request in batch.to_pylist()),
                _MAX_CONCURRENT_REQUESTS,
            ):
                yield from pa.Table.from_pylist(
                    list(chain(*pool.map(fetch_with_retries, chunk))), schema
                ).to_batches()

    fetches = requests.repartition(get_parallelism(requests.sparkSession)).mapInArrow(
        fetch_partition, FETCH_LOG
    )
    return fetches.withColumn(
        "fetch_id", F.xxhash64("session_id", "poll_id", "feed_id", "attempt")
    )
