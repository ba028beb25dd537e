"""Saved CSV reports: the monthly peak figures written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import intervals, reports
from tripflow.operators.cleaning import exclude_months
from tripflow.plans.etl import clean_table
from tripflow.plans.reports import MONTHLY_REPORT_SQL, VALID_MONTHS_SQL, monthly_peak_net_starts
from tripflow.plans.sql_fragments import MONTHLY_PEAK_NET_STARTS_SQL
from tripflow.sources import storage


def save_peaks(clean: DataFrame, path: str) -> None:
    """Save the monthly peak figures of clean trips as a headered CSV report."""
    events = intervals.net_starts_per_instant(intervals.interval_events(clean))
    storage.write_csv_report(intervals.monthly_peak_net_starts(events), path)


def one_month_report(spark: SparkSession, trips_path: str, peaks_path: str, month: str | None = None) -> DataFrame:
    """All dashboard figures of one month; only that month's trips are read, its peak comes from the saved report.

    Without ``month`` it is the earliest that the dashboard shows.
    """
    clean = storage.read_month_partitioned(spark, trips_path)
    if month is None:
        month = exclude_months(clean).agg(F.min("month")).first()[0]
    base = reports.report_base(clean.where(F.col("month") == month))
    return reports.monthly_report(base, storage.read_csv_report(spark, peaks_path), month)


def monthly_report_one_month(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    trips, peaks = clean_table(spark, data_dir), storage.workspace(spark, "peak-report")
    save_peaks(storage.read_month_partitioned(spark, trips), peaks)
    return one_month_report(spark, trips, peaks, month)


def save_peak_report(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the monthly peak figures as one headered CSV report at ``path``, replacing it."""
    storage.write_csv_report(monthly_peak_net_starts(spark, data_dir), path)


def summary_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak report written (twice, so the second write replaces the first) and read back."""
    path = storage.workspace(spark, "peak-report")
    for _ in range(2):
        save_peak_report(spark, data_dir, path)
    return storage.read_csv_report(spark, path)


def summary_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A saved peak report read back with month keys as text."""
    path = storage.workspace(spark, "peak-report")
    save_peak_report(spark, data_dir, path)
    return storage.read_csv_report(spark, path)


# DuckDB statements of the results above: the saved report equals the peak figures.
SUMMARY_CSV_WRITE_SQL = MONTHLY_PEAK_NET_STARTS_SQL
SUMMARY_CSV_SCAN_SQL = MONTHLY_PEAK_NET_STARTS_SQL

MONTHLY_REPORT_ONE_MONTH_SQL = f"""
SELECT * FROM ({MONTHLY_REPORT_SQL}) WHERE month = (SELECT min(month) FROM ({VALID_MONTHS_SQL}))
"""
