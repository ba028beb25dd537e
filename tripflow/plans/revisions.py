"""Merging re-downloaded trip versions into the clean month-partitioned table.

``upsert_revisions`` rewrites only the months a batch of revisions touches:
the months of the revised trips' new starts and the months that held their
previous versions. Rows of other trips pass through an anti join; the new
months are staged and then replace the old ones (see
:func:`tripflow.sources.storage.replace_months`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import intervals, reports, revisions
from tripflow.operators.cleaning import clean_trips
from tripflow.plans.etl import run_etl
from tripflow.plans.reports import MONTHLY_REPORT_SQL
from tripflow.plans.sql_fragments import CLEAN_TRIPS_SQL, clean_select
from tripflow.schema import RAW_COLUMNS
from tripflow.sources import storage
from tripflow.sources.tables import table_path, taxi_trips, trip_corrections, trip_revisions


# What is stored of each month for the dashboard, by folder.
PART_SCHEMAS = {
    "cells": (
        "weekday string, hour int, payment_type string, pickup_centroid_latitude float, pickup_centroid_longitude float, "
        "is_hotspot boolean, n bigint, n_fares bigint, revenue double, month string"
    ),
    "instants": "event_time timestamp_ntz, net_count bigint, month string",
}


def upsert_revisions(spark: SparkSession, trips_path: str, revised: DataFrame) -> list[str]:
    """Merge raw re-downloaded trip versions into the clean table at ``trips_path``.

    The newest version of each trip replaces the table's row for it as a whole
    (so a trip can move to another month) or is inserted; a version that is not
    newer than the one stored changes nothing, so applying the same revisions
    twice, or out of order, gives the same table. A merge that an earlier run left
    unfinished is finished first. Returns the months rewritten, a list that the
    calendar bounds.
    """
    storage.finish_replacement(spark, trips_path)
    table = storage.read_month_partitioned(spark, trips_path, versioned=True)
    newest = revisions.clean_revisions(revised).checkpoint()
    newer, old_months = revisions.newer_revisions(table, newest)
    newer = newer.checkpoint()
    months = sorted(row.month for row in old_months.union(newer.select("month")).distinct().collect())
    if months:
        current = table.where(F.col("month").isin(months))
        storage.replace_months(spark, trips_path, revisions.merge_revisions(current, newer), months)
    return months


def compact_table(spark: SparkSession, trips_path: str) -> list[str]:
    """Leave few files per month and one row per trip: its newest version, in the month of that version.

    Append runs add copies, and after a merge they bring back versions that the
    merge had replaced, maybe in another month. Ids and months alone tell which
    months hold such rows; only these and months in many small files are
    rewritten. Returns them. A run that stops midway loses nothing: the
    new months are complete before any old one goes.

    Unless a version names another cab, rows are grouped by cab and trip. They
    then travel in the order of their cabs, whose long ids repeat and compress well.
    """
    storage.finish_replacement(spark, trips_path)
    table = storage.read_month_partitioned(spark, trips_path, versioned=True)
    cab = F.xxhash64("taxi_id")
    repeated = table.groupBy("trip_id").agg(
        F.count("*").alias("rows"), F.collect_set("month").alias("months"), (F.min(cab) != F.max(cab)).alias("recast")
    ).where("rows > 1")
    fragmented = storage.fragmented_months(spark, trips_path).withColumn("recast", F.lit(False))
    wanted = repeated.select(F.explode("months").alias("month"), "recast").union(fragmented).distinct().collect()
    months = sorted({row.month for row in wanted})
    if months:
        held = table.where(F.col("month").isin(months))
        key = ["trip_id"] if any(row.recast for row in wanted) else ["taxi_id", "trip_id"]
        storage.replace_months(spark, trips_path, revisions.latest_by_key(held, *key), months)
    return months


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table that two append runs filled, compacted and read back."""
    target = storage.workspace(spark, "compaction")
    for _ in range(2):
        run_etl(spark, table_path(data_dir, "taxi_trips"), target, fmt="parquet")
    compact_table(spark, target)
    return storage.read_month_partitioned(spark, target)


def refresh_report(spark: SparkSession, trips_path: str, report_path: str) -> None:
    """Write every dashboard figure of the stored trips, replacing the saved report."""
    clean = storage.read_month_partitioned(spark, trips_path)
    events = intervals.net_starts_per_instant(intervals.interval_events(clean))
    peaks = intervals.monthly_peak_net_starts(events, ordered=False)
    reports.monthly_report(reports.report_base(clean), peaks).write.mode("overwrite").parquet(report_path)


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections merged into the stored trips and the saved dashboard report renewed, read back."""
    trips, report = keyed_clean_table(spark, data_dir), storage.workspace(spark, "report")
    refresh_report(spark, trips, report)
    upsert_revisions(spark, trips, trip_corrections(spark, data_dir))
    refresh_report(spark, trips, report)
    return spark.read.parquet(report)


def save_report_parts(clean: DataFrame, path: str, months: list[str]) -> None:
    """Store the sums behind the dashboard's figures for the given months, replacing those months' earlier ones.

    A month left without trips gets an empty mark in place of its sums.
    """
    spark = clean.sparkSession
    held = clean.where(F.col("month").isin(months))
    cells = reports.report_cells(reports.report_base(held))
    events = held.select("month", F.posexplode(F.array(intervals.START, intervals.END)).alias("ends", "event_time"))
    net = events.where("event_time is not null").groupBy("month", "event_time").agg(F.sum(1 - 2 * F.col("ends")).alias("net_count"))
    marks = spark.createDataFrame([(m,) for m in months], "month string")
    for name, part in (("cells", cells), ("instants", net)):
        marked = part.unionByName(marks, allowMissingColumns=True)
        storage.write_month_partitioned(marked, os.path.join(path, name), storage.OVERWRITE_PARTITIONS, rebalance=True)


def report_from_parts(spark: SparkSession, path: str) -> DataFrame:
    """All dashboard figures from the stored sums; no trip is read."""
    cells, instants = (spark.read.schema(schema).parquet(os.path.join(path, name)) for name, schema in PART_SCHEMAS.items())
    net = instants.where("event_time is not null").groupBy("event_time").agg(F.sum("net_count").alias("net_count"))
    return reports.report_from_cells(cells, intervals.monthly_peak_net_starts(net, ordered=False))


def report_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections merged into the stored trips, and the dashboard's figures renewed from the months they touched."""
    trips, parts = keyed_clean_table(spark, data_dir), storage.workspace(spark, "report-parts")
    clean = storage.read_month_partitioned(spark, trips)
    save_report_parts(clean, parts, sorted(row.month for row in clean.select("month").distinct().collect()))
    touched = upsert_revisions(spark, trips, trip_corrections(spark, data_dir))
    save_report_parts(storage.read_month_partitioned(spark, trips), parts, touched)
    return report_from_parts(spark, parts)


def keyed_clean_table(spark: SparkSession, data_dir: str) -> str:
    """Write clean trips with one row per trip id (exact copies collapse) and return the folder."""
    target = storage.workspace(spark, "trips-by-id")
    clean = revisions.with_version(clean_trips(taxi_trips(spark, data_dir)))
    storage.write_month_partitioned(clean.dropDuplicates(["trip_id"]), target)
    return target


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the re-download would change in each stored trip."""
    return revisions.revision_changes(taxi_trips(spark, data_dir), trip_revisions(spark, data_dir))


def latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.latest_revisions(trip_revisions(spark, data_dir))


def revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table keyed by trip id, merged with the newest revisions, read back."""
    target = keyed_clean_table(spark, data_dir)
    upsert_revisions(spark, target, trip_revisions(spark, data_dir))
    return storage.read_month_partitioned(spark, target, versioned=True)


# DuckDB statements of the results above, over the tables registered as views.
LATEST_REVISIONS_SQL = """
SELECT * FROM trip_revisions
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY retrieved_at DESC) = 1
"""

_KEYED_TARGET_SQL = clean_select("taxi_trips", extra=", CAST(NULL AS TIMESTAMP) AS retrieved_at")

REVISION_UPSERT_SQL = f"""
WITH target AS (SELECT * FROM ({_KEYED_TARGET_SQL}) QUALIFY row_number() OVER (PARTITION BY trip_id) = 1),
latest AS ({LATEST_REVISIONS_SQL}),
source AS ({clean_select("latest", extra=", retrieved_at")})
SELECT * FROM source
UNION ALL
SELECT * FROM target WHERE trip_id NOT IN (SELECT trip_id FROM source)
"""

TABLE_COMPACTION_SQL = f"SELECT * FROM ({CLEAN_TRIPS_SQL}) QUALIFY row_number() OVER (PARTITION BY trip_id) = 1"

# The dashboard's statement, over the merged trips instead of the raw download.
REPORT_REFRESH_SQL = MONTHLY_REPORT_SQL.replace(
    CLEAN_TRIPS_SQL, REVISION_UPSERT_SQL.replace("trip_revisions", "trip_corrections")
)
REPORT_DELTA_SQL = REPORT_REFRESH_SQL

_CHANGED = ", ".join(
    f"CASE WHEN CAST(n.{c} AS VARCHAR) IS DISTINCT FROM CAST(o.{c} AS VARCHAR) THEN '{c}' END" for c in RAW_COLUMNS if c != "trip_id"
)
REVISION_AUDIT_SQL = f"""
WITH n AS (SELECT DISTINCT * FROM ({LATEST_REVISIONS_SQL})), o AS (SELECT DISTINCT ON (trip_id) * FROM taxi_trips)
SELECT n.trip_id, n.retrieved_at, o.trip_id IS NULL AS is_new,
       CASE WHEN o.trip_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([{_CHANGED}], lambda c: c IS NOT NULL) END AS changed_columns,
       CASE WHEN NOT isnan(n.trip_total) AND NOT isnan(o.trip_total)
            THEN CAST(n.trip_total AS DOUBLE) - CAST(o.trip_total AS DOUBLE) END AS total_change
FROM n LEFT JOIN o ON o.trip_id = n.trip_id
"""
