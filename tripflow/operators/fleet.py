"""Work of single cabs: activity, shifts, impossible trips and the size of the active fleet.

Many cabs share one placeholder id. Nothing can be said about such a cab, and
its trips would all meet in one task, so placeholders are found first and kept
out of everything that follows a cab in time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow import functions as tf
from tripflow.operators.intervals import END, START

CAB, TRIP = "taxi_id", "trip_id"
PLACEHOLDER_SHARE = 0.05
IDLE_HOURS = 4.0
# Registers of a day's sketch, as a power of two: a standard error of 0.8%.
SKETCH_PRECISION = 14


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Each trip once; rows with equal trip ids are copies."""
    return trips.dropDuplicates([TRIP])


def placeholder_cabs(trips: DataFrame, share: float = PLACEHOLDER_SHARE) -> DataFrame:
    """Ids that stand for more than ``share`` of all distinct trips: ``taxi_id``, at most ``1 / share`` rows."""
    per_cab = distinct_trips(trips.select(TRIP, CAB)).groupBy(CAB).agg(F.count("*").alias("n")).checkpoint()
    total = per_cab.agg(F.sum("n")).first()[0] or 0
    return per_cab.where((F.col("n") > share * total) & F.col(CAB).isNotNull()).select(CAB)


def cab_activity(base: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Trips, hours driven and fare revenue per cab and month of the report base, placeholders marked ``shared``."""
    work = distinct_trips(base.select(TRIP, CAB, "month", "trip_seconds", "fare")).groupBy(CAB, "month").agg(
        F.count("*").alias("trips"),
        (F.sum("trip_seconds") / 3600).alias("hours"),
        F.sum(F.col("fare").cast("double")).alias("total_revenue"),
    )
    marked = work.join(F.broadcast(placeholders.withColumn("shared", F.lit(True))), CAB, "left")
    return marked.select(CAB, "month", F.coalesce("shared", F.lit(False)).alias("shared"), "trips", "hours", "total_revenue")


def timed_trips(trips: DataFrame) -> DataFrame:
    """``trip_id``, ``taxi_id``, start and end of each trip that ends no earlier than it starts."""
    return distinct_trips(trips.where(F.col(END) >= F.col(START)).select(TRIP, CAB, START, END))


def _busy_until(trips: DataFrame) -> DataFrame:
    """Trips with ``busy_until``: the latest end of the same cab's trips ahead of it, by start, end and id."""
    ahead = Window.partitionBy(CAB).orderBy(START, END, TRIP).rowsBetween(Window.unboundedPreceding, -1)
    return trips.withColumn("busy_until", F.max(END).over(ahead))


def cab_shifts(trips: DataFrame, placeholders: DataFrame, idle_hours: float = IDLE_HOURS) -> DataFrame:
    """One row per shift of each cab, with the hours driven and idle.

    A shift ends where the cab has no trip for more than ``idle_hours``. Time
    covered by several trips counts once. All trips of a placeholder form one row,
    marked ``shared`` and without hours; they are summed up where they lie.
    """
    timed = timed_trips(trips)
    followed = _busy_until(timed.join(F.broadcast(placeholders), CAB, "left_anti"))
    idle = tf.seconds_between("busy_until", START)
    begins = F.coalesce(idle > idle_hours * 3600, F.lit(True))
    driven = F.greatest(tf.seconds_between(F.greatest(START, F.coalesce("busy_until", START)), END), F.lit(0.0))
    so_far = Window.partitionBy(CAB).orderBy(START, END, TRIP).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = followed.withColumns({"driven": driven, "shift": F.sum(begins.cast("int")).over(so_far)})
    extent = [F.min(START).alias("shift_start"), F.max(END).alias("shift_end"), F.count("*").alias("trips")]
    shifts = numbered.groupBy(CAB, "shift").agg(*extent, (F.sum("driven") / 3600).alias("driven_hours"))
    length = tf.seconds_between("shift_start", "shift_end") / 3600
    columns = [CAB, "shift_start", "shift_end", "trips"]
    single = shifts.select(*columns, "driven_hours", (length - F.col("driven_hours")).alias("idle_hours"), F.lit(False).alias("shared"))
    unknown = F.lit(None).cast("double")
    shared = timed.join(F.broadcast(placeholders), CAB, "left_semi").groupBy(CAB).agg(*extent).select(
        *columns, unknown.alias("driven_hours"), unknown.alias("idle_hours"), F.lit(True).alias("shared")
    )
    return single.unionByName(shared)


def overlapping_trips(trips: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Trips that started before an earlier trip of the same cab had ended, and until when that one lasted.

    A running maximum finds them in one pass over a cab's trips, without comparing
    trips in pairs. A trip that starts at the very end of the others is possible.
    """
    followed = _busy_until(timed_trips(trips).join(F.broadcast(placeholders), CAB, "left_anti"))
    return followed.where(F.col(START) < F.col("busy_until")).select(TRIP, CAB, START, END, "busy_until")


def daily_cab_sketches(trips: DataFrame, placeholders: DataFrame) -> DataFrame:
    """``day`` and a mergeable sketch of the different cabs that started a trip on it."""
    started = trips.where(F.col(START).isNotNull()).select(F.to_date(START).alias("day"), CAB)
    cabs = started.join(F.broadcast(placeholders), CAB, "left_anti").where(F.col(CAB).isNotNull())
    return cabs.groupBy("day").agg(F.hll_sketch_agg(CAB, SKETCH_PRECISION).alias("cabs"))


def rolling_active_cabs(
    sketches: DataFrame, first: date, last: date, windows: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Different cabs of the last days, for every day from ``first`` to ``last``: ``day`` and ``active_<n>d`` per window.

    Only the days' sketches are read, each merged into the windows that hold its day.
    """
    reach = F.explode(F.sequence("day", F.date_add("day", max(windows) - 1)))
    spread = sketches.select(reach.alias("_until"), F.col("day").alias("_day"), "cabs")
    counts = {
        f"active_{n}d": F.hll_union_agg(F.when(F.date_diff("_until", "_day") < n, F.col("cabs"))) for n in windows
    }
    merged = spread.groupBy(F.col("_until").alias("day")).agg(*[F.hll_sketch_estimate(c).alias(name) for name, c in counts.items()])
    days = sketches.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return days.join(merged, "day", "left").fillna(0)
