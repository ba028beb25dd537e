"""The endpoint data source against a made-up endpoint served by a local function."""

import os
from datetime import datetime

import pytest
from tripflow.sources import paged_endpoint
from tripflow.sources.paged_endpoint import TripFeedSource, data_line_count, page_url


def read_feed(spark, **options):
    spark.dataSource.register(TripFeedSource)
    base = {"url": "https://example.invalid/trips.csv", "page_limit": "4", "backoff_seconds": "0"}
    return spark.read.format("trip_feed").options(**base, **options).load()


def test_network_errors_are_retried(monkeypatch):
    def times_out(*_args, **_kwargs):
        raise TimeoutError("no answer")

    monkeypatch.setattr(paged_endpoint.urllib.request, "urlopen", times_out)
    status, _ = paged_endpoint.http_fetch("https://example.invalid/trips.csv")
    assert status in paged_endpoint.RETRYABLE


def test_permanent_failure_fails_the_job(spark):
    fetches = read_feed(
        spark, start="2024-01-01T00:00:00", end="2024-01-01T02:00:00", max_attempts="2",
        fetcher="tests.fake_endpoint:always_failing",
    )
    with pytest.raises(Exception, match="failed"):
        fetches.collect()


def test_helpers():
    assert data_line_count("h\n") == 0 and data_line_count("h\na\nb\n") == 2 and data_line_count("h\na") == 1
    url = page_url("https://x/t.csv", "trip_start_timestamp", "trip_id", datetime(2024, 1, 1), datetime(2024, 1, 8), 2000, 1000)
    assert "%24offset=2000" in url and "%24limit=1000" in url and "%24order=trip_id" in url
