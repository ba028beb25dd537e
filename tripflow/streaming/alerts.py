"""Alerts for downloads that stall: a slice whose next page does not arrive in time.

Time is the time of the fetches, not the clock. Each slice is followed by
Spark's keyed streaming state with a timer for the page it waits for, so a slice
that has gone silent is noticed as soon as other slices have moved on.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripflow.sources import feed
from tripflow.streaming.jobs import start_stream

ALERT_SCHEMA = "slice_id bigint, page_offset bigint, awaited_since timestamp_ntz, due timestamp_ntz"
# The awaited page, since when (microseconds), whether its alert is out, and pages that came before their turn.
STATE_SCHEMA = "page bigint, since bigint, alerted boolean, early array<struct<page:bigint,arrived:bigint,last:boolean>>"
DONE = -1
LIMIT = timedelta(seconds=30)


def _follow(limit: int):
    """The state's update for one slice, with ``limit`` in microseconds."""

    def alert(slice_id: int, page: int, since: int) -> dict:
        return {"slice_id": slice_id, "page_offset": page, "awaited_since": since, "due": since + limit}

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        page, since, alerted, early = state.get if state.exists else (0, None, False, [])
        early = {p: (arrived, last) for p, arrived, last in early}
        alerts = []
        if state.hasTimedOut:
            alerts.append(alert(key[0], page, since))
            alerted = True
        else:
            fetches = pd.concat(list(batches)).sort_values(["fetched_us", "request_id"])
            step = int(fetches["page_limit"].iloc[0])
            for arrived, ok, offset, last in fetches[["fetched_us", "ok", "page_offset", "last"]].itertuples(index=False):
                since = int(arrived) if since is None else since
                if ok and page != DONE and offset >= page:
                    early.setdefault(int(offset), (int(arrived), bool(last)))
                while page in early:  # the awaited page is here, and maybe those after it
                    came, ended = early.pop(page)
                    if came > since + limit and not alerted:
                        alerts.append(alert(key[0], page, since))
                    page, since, alerted = DONE if ended else page + step, came, False
        state.update((page, since, alerted, [(p, *rest) for p, rest in early.items()]))
        if page != DONE and not alerted:
            # Goes off once a fetch after the due time was read; the watermark stays a millisecond behind the fetches.
            state.setTimeoutTimestamp(max((since + limit) // 1000 - 1, state.getCurrentWatermarkMs() + 1))
        found = pd.DataFrame(alerts, columns=["slice_id", "page_offset", "awaited_since", "due"])
        yield found.astype({"awaited_since": "datetime64[us]", "due": "datetime64[us]"})

    return update


def stalled_slices(fetches: DataFrame, limit: timedelta = LIMIT) -> DataFrame:
    """One row per needed page that has not arrived ``limit`` after the slice began to wait for it.

    ``fetches`` is a stream of recorded fetches in the order of ``fetched_at``. The
    first page is awaited from the slice's first fetch of any status, every other
    from the first successful fetch of the page before it. Failed and repeated
    fetches change nothing, and a page that comes late keeps its alert.
    """
    # Wall-clock time as microseconds, whatever the session's zone; the watermark uses the same count.
    micros = (F.unix_date(F.to_date("fetched_at")).cast("bigint") * 86_400_000_000
              + F.hour("fetched_at").cast("bigint") * 3_600_000_000 + F.minute("fetched_at").cast("bigint") * 60_000_000
              + (F.extract(F.lit("SECOND"), F.col("fetched_at")) * 1_000_000).cast("bigint"))
    narrow = fetches.select(
        "slice_id", "request_id", "page_offset", "page_limit", micros.alias("fetched_us"),
        (F.col("status") == feed.OK).alias("ok"), (feed.data_lines("body") < F.col("page_limit")).alias("last"),
    ).withColumn("event_time", F.timestamp_micros("fetched_us"))
    # With no delay at all, a batch would lose fetches of the very instant at which the last one ended.
    return narrow.withWatermark("event_time", "1 millisecond").groupBy("slice_id").applyInPandasWithState(
        _follow(limit // timedelta(microseconds=1)), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def write_alerts(
    fetches: DataFrame, target: str, checkpoint: str, limit: timedelta = LIMIT, available_now: bool = True
) -> StreamingQuery:
    """Append the alerts to ``target``, each once, also if the job is stopped and resumed."""
    writer = stalled_slices(fetches, limit).writeStream.format("parquet").option("path", target)
    return start_stream(writer, checkpoint, available_now)
