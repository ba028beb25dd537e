"""Dashboard figures over clean trips, for every month at once.

The project's dashboard asks for one month at a time; here each figure is
grouped by ``month`` as well, so one job answers every month and a caller can
still slice a single month (a partition filter on the stored table).
All aggregates are algebraic (count/sum/avg), so Spark combines them map-side
and a hot key costs one partial row per task, not a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import functions as tf
from tripflow.operators.cleaning import exclude_months
from tripflow.schema import DEFAULT_EXCLUDED_MONTHS


def report_base(clean: DataFrame, excluded_months: Iterable[str] = DEFAULT_EXCLUDED_MONTHS) -> DataFrame:
    """Hide excluded months and add ``weekday``, ``hour`` and ``day_period``."""
    df = exclude_months(clean, excluded_months)
    df = df.withColumns(
        {
            "weekday": tf.weekday_name("trip_start_timestamp"),
            "hour": tf.hour_of_day("trip_start_timestamp"),
        }
    )
    return df.withColumn("day_period", tf.day_period("hour"))


def _one_month(df: DataFrame, month: str | None) -> DataFrame:
    return df if month is None else df.where(F.col("month") == month)


def valid_months(base: DataFrame, ordered: bool = True) -> DataFrame:
    """Distinct months of the report base, ascending unless ``ordered`` is off."""
    months = base.select("month").distinct()
    return months.orderBy("month") if ordered else months


def trips_by_weekday(base: DataFrame, month: str | None = None) -> DataFrame:
    """Trips per month and weekday; busiest weekday first within a month."""
    return (
        _one_month(base, month)
        .groupBy("month", "weekday")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("month", F.desc("trip_count"), "weekday")
    )


def trips_by_hour(base: DataFrame, month: str | None = None) -> DataFrame:
    """Trips per month and start hour; hours without trips are absent."""
    return (
        _one_month(base, month)
        .groupBy("month", "hour")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("month", "hour")
    )


def pickup_hotspots(base: DataFrame, month: str | None = None) -> DataFrame:
    """Trips per month and exact pickup centroid (NULL is a group), busiest first."""
    lat, lon = "pickup_centroid_latitude", "pickup_centroid_longitude"
    return (
        _one_month(base, month)
        .groupBy("month", lat, lon)
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("month", F.desc("trip_count"), F.asc_nulls_first(lat), F.asc_nulls_first(lon))
    )


def avg_fare_by_period(base: DataFrame, month: str | None = None) -> DataFrame:
    """Mean (filled) fare per month and day period."""
    return (
        _one_month(base, month)
        .groupBy("month", "day_period")
        .agg(F.avg("fare").alias("avg_fare"))
        .orderBy("month", "day_period")
    )


def revenue_by_payment(base: DataFrame, month: str | None = None, unknown: str = "Unknown") -> DataFrame:
    """Fare revenue per month and known payment type, largest first."""
    return (
        _one_month(base, month)
        .where(F.col("payment_type") != unknown)
        .groupBy("month", "payment_type")
        .agg(F.sum(F.col("fare").cast("double")).alias("total_revenue"))
        .orderBy("month", F.desc("total_revenue"), "payment_type")
    )


def peak_lookup(months: DataFrame, peaks: DataFrame, default: int = 0) -> DataFrame:
    """Each month's saved peak, or ``default`` when none is saved.

    ``peaks`` must hold at most one row per month. Both sides are per-month
    summaries, so the join is between two tables bounded by the calendar and
    Spark (with AQE) broadcasts whichever is small.
    """
    p = peaks.select("month", F.col("simultaneous_trips").cast("bigint").alias("peak"))
    return (
        months.select("month")
        .join(p, "month", "left")
        .select("month", F.coalesce("peak", F.lit(default).cast("bigint")).alias("simultaneous_trips"))
    )


def month_labels(months: DataFrame) -> DataFrame:
    """Add the display label (``Jan 2024``) of each month key."""
    return months.select("month", tf.month_label("month").alias("month_label"))


POINT = ["pickup_centroid_latitude", "pickup_centroid_longitude"]
CELL_KEYS = ["weekday", "hour", "payment_type"]
FIGURE_KEYS = ["report", "label", "latitude", "longitude"]


def report_cells(base: DataFrame) -> DataFrame:
    """Counts and fare sums from which every dashboard figure follows, without the trips.

    Trips are counted per month by weekday, hour and payment type, and once more by
    exact pickup centroid (``is_hotspot``). Both come from one scan and one
    shuffle of partial sums. Their number is bounded by the calendar and the map.
    """
    sets = [["month", *CELL_KEYS], ["month", *POINT]]
    return base.groupingSets(sets, "month", *CELL_KEYS, *POINT).agg(
        (F.grouping("hour") == 1).alias("is_hotspot"),
        F.count(F.lit(1)).alias("n"), F.count("fare").alias("n_fares"), F.sum(F.col("fare").cast("double")).alias("revenue"),
    )


def report_from_cells(cells: DataFrame, peaks: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Every dashboard figure of every month as ``month, report, label, latitude, longitude, value``.

    ``cells`` come from :func:`report_cells`; a centroid may be missing and is then a
    group of its own. The peak figure is each month's saved peak, or 0. Trips of an
    unknown payment type only lack a payment figure.
    """
    none, no_point = F.lit(None).cast("string"), F.lit(None).cast("float")

    def figure(report: str, label: Column, latitude: Column = no_point, longitude: Column = no_point) -> Column:
        point = [latitude.alias("latitude"), longitude.alias("longitude")]
        return F.struct(F.lit(report).alias("report"), label.cast("string").alias("label"), *point)

    served = F.array(
        figure("weekday", F.col("weekday")), figure("hour", F.col("hour")), figure("fare", tf.day_period("hour")),
        figure("payment", F.col("payment_type")), figure("peak", none),
    )
    hotspot = F.array(figure("hotspot", none, *map(F.col, POINT)))
    figures = cells.select("month", F.inline(F.when(F.col("is_hotspot"), hotspot).otherwise(served)), "n", "n_fares", "revenue")
    # Peaks enter as rows without trips, which give no figure of their own.
    saved = peaks.select("month", F.lit("peak").alias("report"), F.col("simultaneous_trips").cast("double").alias("peak"))
    sums = (
        figures.unionByName(saved, allowMissingColumns=True).groupBy("month", *FIGURE_KEYS)
        .agg(*[F.sum(c).alias(c) for c in ("n", "n_fares", "revenue")], F.max("peak").alias("peak"))
        .where(F.col("n") > 0)
    )
    known = sums.where((F.col("report") != "payment") | (F.col("label") != unknown))
    value = (
        F.when(F.col("report") == "fare", F.try_divide("revenue", "n_fares"))
        .when(F.col("report") == "payment", F.col("revenue"))
        .when(F.col("report") == "peak", F.coalesce("peak", F.lit(0.0)))
        .otherwise(F.col("n").cast("double"))
    )
    return known.select("month", *FIGURE_KEYS, value.alias("value"))


def monthly_report(
    base: DataFrame, peaks: DataFrame, month: str | None = None, unknown: str = "Unknown"
) -> DataFrame:
    """The figures of :func:`report_from_cells` for a report base, of all months or of one."""
    return report_from_cells(report_cells(_one_month(base, month)), peaks, unknown)
