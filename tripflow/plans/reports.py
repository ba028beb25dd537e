"""Dashboard report jobs: every figure for every month, from raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import intervals, reports
from tripflow.plans.cleaning import clean_trips
from tripflow.plans.sql_fragments import MONTHLY_PEAK_NET_STARTS_SQL, REPORT_BASE_SQL


def report_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_base(clean_trips(spark, data_dir))


def valid_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.valid_months(report_base(spark, data_dir))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_weekday(report_base(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_hour(report_base(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pickup_hotspots(report_base(spark, data_dir))


def avg_fare_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_fare_by_period(report_base(spark, data_dir))


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_payment(report_base(spark, data_dir))


def monthly_peak_net_starts(spark: SparkSession, data_dir: str, ordered: bool = True) -> DataFrame:
    """Per month, the largest net starts-minus-ends at one instant over clean trips."""
    events = intervals.interval_events(clean_trips(spark, data_dir))
    return intervals.monthly_peak_net_starts(intervals.net_starts_per_instant(events), ordered)


def peak_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dashboard month with its peak net-start figure, 0 when it has none."""
    months = reports.valid_months(report_base(spark, data_dir), ordered=False)
    return reports.peak_lookup(months, monthly_peak_net_starts(spark, data_dir, ordered=False))


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.month_labels(valid_months(spark, data_dir))


def monthly_report(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """All dashboard figures of every month (or of ``month``) in one table."""
    peaks = monthly_peak_net_starts(spark, data_dir, ordered=False)
    return reports.monthly_report(report_base(spark, data_dir), peaks, month)


# DuckDB statements of the results above, over the tables registered as views.
VALID_MONTHS_SQL = f"WITH b AS ({REPORT_BASE_SQL}) SELECT DISTINCT month FROM b"

TRIPS_BY_WEEKDAY_SQL = f"WITH b AS ({REPORT_BASE_SQL}) SELECT month, weekday, count(*) AS trip_count FROM b GROUP BY 1, 2"

TRIPS_BY_HOUR_SQL = f"WITH b AS ({REPORT_BASE_SQL}) SELECT month, hour, count(*) AS trip_count FROM b GROUP BY 1, 2"

PICKUP_HOTSPOTS_SQL = f"""
WITH b AS ({REPORT_BASE_SQL})
SELECT month, pickup_centroid_latitude, pickup_centroid_longitude, count(*) AS trip_count FROM b GROUP BY 1, 2, 3
"""

AVG_FARE_BY_PERIOD_SQL = f"WITH b AS ({REPORT_BASE_SQL}) SELECT month, day_period, avg(fare) AS avg_fare FROM b GROUP BY 1, 2"

REVENUE_BY_PAYMENT_SQL = f"""
WITH b AS ({REPORT_BASE_SQL})
SELECT month, payment_type, sum(CAST(fare AS DOUBLE)) AS total_revenue
FROM b WHERE payment_type <> 'Unknown' GROUP BY 1, 2
"""

PEAK_LOOKUP_SQL = f"""
WITH months AS ({VALID_MONTHS_SQL}), peaks AS ({MONTHLY_PEAK_NET_STARTS_SQL})
SELECT m.month, CAST(coalesce(p.simultaneous_trips, 0) AS BIGINT) AS simultaneous_trips
FROM months m LEFT JOIN peaks p ON m.month = p.month
"""

MONTH_LABEL_SQL = f"""
WITH months AS ({VALID_MONTHS_SQL})
SELECT month, strftime(strptime(month || '-01', '%Y-%m-%d'), '%b %Y') AS month_label FROM months
"""

MONTHLY_REPORT_SQL = f"""
WITH b AS ({REPORT_BASE_SQL}), peaks AS ({PEAK_LOOKUP_SQL})
SELECT month, 'weekday' AS report, weekday AS label, CAST(NULL AS FLOAT) AS latitude,
       CAST(NULL AS FLOAT) AS longitude, CAST(count(*) AS DOUBLE) AS value
FROM b GROUP BY month, weekday
UNION ALL SELECT month, 'hour', CAST(hour AS VARCHAR), NULL, NULL, CAST(count(*) AS DOUBLE) FROM b GROUP BY month, hour
UNION ALL SELECT month, 'fare', day_period, NULL, NULL, avg(fare) FROM b GROUP BY month, day_period
UNION ALL SELECT month, 'payment', payment_type, NULL, NULL, sum(CAST(fare AS DOUBLE))
          FROM b WHERE payment_type <> 'Unknown' GROUP BY month, payment_type
UNION ALL SELECT month, 'hotspot', NULL, pickup_centroid_latitude, pickup_centroid_longitude, CAST(count(*) AS DOUBLE)
          FROM b GROUP BY month, pickup_centroid_latitude, pickup_centroid_longitude
UNION ALL SELECT month, 'peak', NULL, NULL, NULL, CAST(simultaneous_trips AS DOUBLE) FROM peaks
"""
