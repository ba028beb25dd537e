"""Trips as time intervals: start/end events, net starts and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow import functions as tf

START, END = "trip_start_timestamp", "trip_end_timestamp"


def interval_events(trips: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """One ``(event_time, +1)`` per start and one ``(event_time, -1)`` per end.

    Both events come out of a single scan (``inline`` of a two-element array)
    rather than a union of two scans; NULL times are dropped per side.
    """
    events = F.array(
        F.struct(F.col(start).alias("event_time"), F.lit(1).alias("event_count")),
        F.struct(F.col(end).alias("event_time"), F.lit(-1).alias("event_count")),
    )
    return trips.select(F.inline(events)).where(F.col("event_time").isNotNull())


def net_starts_per_instant(events: DataFrame) -> DataFrame:
    """Starts minus ends at each exact instant (a group total, not a running sum).

    A plain aggregate: the partial sum runs map-side, so an instant shared by a
    huge number of trips (such as the sentinel start) shuffles one row per task.
    """
    return events.groupBy("event_time").agg(F.sum("event_count").cast("bigint").alias("net_count"))


def monthly_peak_net_starts(net: DataFrame, ordered: bool = True) -> DataFrame:
    """Per month of the instant, the largest net starts-minus-ends at one instant.

    ``ordered`` sorts by the figure, largest first, for display; jobs that
    feed the result into further work pass ``False`` and skip the sort.
    """
    peaks = net.groupBy(tf.month_key("event_time").alias("month")).agg(
        F.max("net_count").alias("simultaneous_trips")
    )
    return peaks.orderBy(F.desc("simultaneous_trips"), "month") if ordered else peaks


BUCKETS = {"day": "INTERVAL 1 DAY", "hour": "INTERVAL 1 HOUR"}


def monthly_peak_concurrency(trips: DataFrame, start: str = START, end: str = END, bucket: str = "day") -> DataFrame:
    """Per calendar month, the most trips in progress at one instant.

    A trip is the half-open interval ``[start, end)``; rows without both ends or
    with ``end <= start`` do not count. The sweep runs per time bucket (a day,
    or an hour for very dense data), so no task ever sees more than one bucket:

    1. each trip is split over the buckets it overlaps and clipped to each, so
       a trip still running at a bucket boundary opens the next bucket with a
       +1 at its first instant;
    2. +1/-1 events are netted per (bucket, instant) - partial aggregation
       makes a heavily shared instant cheap;
    3. a running sum over each bucket's distinct instants gives the
       concurrency after every instant; its maximum per bucket, then per
       month, is the peak.

    Work per task is bounded by the distinct instants of one bucket, whatever
    the total row count, and the result does not depend on partitioning.
    """
    if bucket not in BUCKETS:
        raise ValueError(f"bucket must be one of {sorted(BUCKETS)}")
    s, e = F.col(start), F.col(end)
    step = F.expr(BUCKETS[bucket])
    # A trip covers the buckets from its start's to the one holding the instant just before its end.
    first = F.date_trunc(bucket, F.col("s")).cast(trips.schema[start].dataType)
    last = F.date_trunc(bucket, F.col("e") - F.expr("INTERVAL 1 MICROSECOND")).cast(trips.schema[start].dataType)
    pieces = (
        trips.where(s.isNotNull() & e.isNotNull() & (e > s))
        .select(s.alias("s"), e.alias("e"))
        .select("s", "e", F.explode(F.sequence(first, last, step)).alias("b"))
    )
    clipped = F.array(
        F.struct(F.greatest(F.col("s"), F.col("b")).alias("t"), F.lit(1).alias("delta")),
        F.struct(F.when(F.col("e") < F.col("b") + step, F.col("e")).alias("t"), F.lit(-1).alias("delta")),
    )
    per_instant = (
        pieces.select("b", F.inline(clipped))
        .where(F.col("t").isNotNull())
        .groupBy("b", "t")
        .agg(F.sum("delta").alias("net"))
    )
    running = F.sum("net").over(
        Window.partitionBy("b").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    per_bucket = per_instant.withColumn("in_progress", running).groupBy("b").agg(F.max("in_progress").alias("peak"))
    return (
        per_bucket.groupBy(tf.month_key("b").alias("month"))
        .agg(F.max("peak").cast("bigint").alias("simultaneous_trips"))
        .where(F.col("simultaneous_trips") >= 1)
        .orderBy("month")
    )
