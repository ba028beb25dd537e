"""Reading the paged trip endpoint directly, as a Spark Python data source.

The endpoint answers a time window of trips as CSV, ``page_limit`` rows per
request at a given offset, ordered by a stable key. The download is split into
half-open time slices ``[start, end)``; each slice is one input partition, and
the executor that reads it requests pages at offsets 0, limit, 2*limit, ...
until a page holds fewer than ``limit`` data lines. Failed requests are retried
with exponential backoff; a page that still fails fails the task, so Spark
retries the slice from its first page and, past its attempt limit, fails the
job - a download never reports success with a page missing.

Every request is emitted as one fetch record (``request_id, slice_id,
slice_start, slice_end, page_offset, page_limit, fetched_at, status, body``;
``fetched_at`` in UTC),
the layout of recorded fetches, so :mod:`tripflow.sources.feed` turns the
result into served lines and :mod:`tripflow.plans.feed` into clean trips.

Usage::

    spark.dataSource.register(TripFeedSource)
    fetches = (spark.read.format("trip_feed")
               .option("url", "https://host/resource/trips.csv")
               .option("start", "2024-01-01T00:00:00").option("end", "2024-07-01T00:00:00")
               .option("slice_days", "7").load())

Executors must be able to import ``tripflow`` (ship it with ``--py-files``).
``fetcher`` may name another ``module:function`` taking a URL and returning
``(status, text)``, for example to add authentication.
"""

from __future__ import annotations

import http.client
import importlib
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from tripflow.sources.feed import FETCH_SCHEMA

NO_REPLY = 0
RETRYABLE = {NO_REPLY, 429, 500, 502, 503, 504}


def http_fetch(url: str, timeout: float = 60.0) -> tuple[int, str]:
    """GET ``url``; returns the status and the response text, error responses included.

    A timeout or a dropped connection counts as :data:`NO_REPLY`, which is retried.
    """
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException) as err:
        return NO_REPLY, str(err)


def data_line_count(body: str) -> int:
    """Data lines of a CSV page: its lines after the header, ignoring the final newline."""
    text = body[:-1] if body.endswith("\n") else body
    return len(text.split("\n")) - 1


def page_url(base: str, column: str, order_by: str, start: datetime, end: datetime, offset: int, limit: int) -> str:
    where = f"{column} >= '{start.isoformat()}' and {column} < '{end.isoformat()}'"
    query = {"$where": where, "$order": order_by, "$limit": str(limit), "$offset": str(offset)}
    sep = "&" if "?" in base else "?"
    return base + sep + urllib.parse.urlencode(query)


def _resolve(spec: str | None) -> Callable[[str], tuple[int, str]]:
    if not spec:
        return http_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class TimeSlice(InputPartition):
    def __init__(self, slice_id: int, start: datetime, end: datetime):
        super().__init__(slice_id)
        self.slice_id, self.start, self.end = slice_id, start, end


class TripFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.start = datetime.fromisoformat(options["start"])
        self.end = datetime.fromisoformat(options["end"])
        self.slice = timedelta(days=float(options.get("slice_days", "7")))
        self.limit = int(options.get("page_limit", "1000"))
        self.column = options.get("time_column", "trip_start_timestamp")
        self.order_by = options.get("order_by", "trip_id")
        self.attempts = int(options.get("max_attempts", "5"))
        self.backoff = float(options.get("backoff_seconds", "1.0"))
        self.fetcher = options.get("fetcher")
        if self.end <= self.start or self.limit <= 0 or self.slice <= timedelta(0):
            raise ValueError("trip_feed needs start < end, a positive page_limit and a positive slice_days")

    def partitions(self) -> list[TimeSlice]:
        slices, lo, k = [], self.start, 0
        while lo < self.end:
            hi = min(lo + self.slice, self.end)
            slices.append(TimeSlice(k, lo, hi))
            lo, k = hi, k + 1
        return slices

    def read(self, partition: TimeSlice) -> Iterator[tuple]:
        fetch = _resolve(self.fetcher)
        offset, request = 0, 0
        while True:
            url = page_url(self.url, self.column, self.order_by, partition.start, partition.end, offset, self.limit)
            for attempt in range(self.attempts):
                status, body = fetch(url)
                request += 1
                yield (
                    (partition.slice_id << 32) | request,
                    partition.slice_id,
                    partition.start,
                    partition.end,
                    offset,
                    self.limit,
                    datetime.now(timezone.utc).replace(tzinfo=None),
                    status,
                    body,
                )
                if status == 200:
                    break
                if status not in RETRYABLE:
                    raise RuntimeError(f"page {offset} of slice {partition.slice_id} failed with HTTP {status}")
                time.sleep(self.backoff * (2**attempt))
            else:
                raise RuntimeError(f"page {offset} of slice {partition.slice_id} failed {self.attempts} times")
            if data_line_count(body) < self.limit:
                return
            offset += self.limit


class TripFeedSource(DataSource):
    """``spark.read.format("trip_feed")``: fetch records of the paged trip endpoint."""

    @classmethod
    def name(cls) -> str:
        return "trip_feed"

    def schema(self) -> StructType | str:
        return FETCH_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return TripFeedReader(self.options)
