"""Tests for the live feed poller, using synthetic local files and stubbed responses."""

import inspect
import time
import urllib.request
from urllib.error import HTTPError

import pytest

from tests.by_hand import grouped
from tests.comparing import records
from tests.made_up import feed
from trackside.sources.feeds import FetchResponse, fetch_feeds, get_url
from trackside.streaming.polling import build_poll_requests, start_polling


def test_failed_request_is_retried_once_after_delay(spark):
    statuses_by_url = {"fine": [200], "flaky": [503, 200], "silent": [None, None]}

    def fake_transport(request, attempt):
        return FetchResponse(statuses_by_url[request["url"]][attempt - 1], b"body")

    rows = [(1, 1, feed_id, url) for feed_id, url in enumerate(statuses_by_url)]
    requests_df = spark.createDataFrame(
        rows, "session_id long, poll_id long, feed_id long, url string"
    )
    fetch_log = sorted(
        records(fetch_feeds(requests_df, fake_transport, 0.3)),
        key=lambda row: (row["feed_id"], row["attempt"]),
    )
    attempts = grouped(fetch_log, "feed_id")
    assert [[row["http_status"] for row in rows] for rows in attempts.values()] == list(
        statuses_by_url.values()
    )
    assert (
        attempts[1][1]["fetched_at"] - attempts[1][0]["fetched_at"]
    ).total_seconds() >= 0.3
    assert len({row["fetch_id"] for row in fetch_log}) == len(fetch_log)


def test_slow_feeds_are_fetched_concurrently(spark):
    def slow_transport(request, attempt):
        time.sleep(2)
        return FetchResponse(200, b"")

    requests_df = spark.range(40).selectExpr(
        "1L AS session_id", "1L AS poll_id", "id AS feed_id", "'' AS url"
    )
    fetch_times = [
        row["fetched_at"] for row in records(fetch_feeds(requests_df, slow_transport))
    ]
    assert (max(fetch_times) - min(fetch_times)).total_seconds() < 20


def test_polling_defaults_to_30s_interval_and_5s_retry_delay():
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(start_polling).parameters.items()
    }
    assert [
        defaults[name] for name in ("every_seconds", "retry_seconds", "transport")
    ] == [30, 5, get_url]


@pytest.mark.parametrize(
    ("error", "status", "cause"),
    [
        (HTTPError("", 429, "", None, None), 429, "HTTP status 429"),
        (TimeoutError("slow"), None, "TimeoutError: slow"),
    ],
)
def test_get_url_maps_errors_to_status_and_cause(monkeypatch, error, status, cause):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert get_url(feed(1), 1) == (status, None, cause)
