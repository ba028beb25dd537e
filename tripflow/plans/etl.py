"""The ETL job and the storage jobs built on it.

``run_etl`` is the production entry: read the raw export under the fixed
schema, expose it as a SQL view, clean it and write it month-partitioned. It
is one narrow stage (scan -> project -> write), so it scales with the number
of input splits and never shuffles unless ``rebalance`` is asked for.
Any failure propagates: a job that raises commits nothing.

The ``(spark, data_dir)`` functions below run these steps on the tables of
``data_dir`` and write under a fresh folder of the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.cleaning import clean_trips
from tripflow.plans.sql_fragments import CLEAN_TRIPS_SQL
from tripflow.sources import storage
from tripflow.sources.storage import APPEND, OVERWRITE_PARTITIONS, read_month_partitioned, workspace
from tripflow.sources.tables import read_raw_trips, table_path

RAW_VIEW = "raw_trips"


def run_etl(
    spark: SparkSession,
    source: str,
    target: str,
    fmt: str = "csv",
    mode: str = APPEND,
    rebalance: bool = False,
    view_name: str = RAW_VIEW,
    csv_options: dict[str, str] | None = None,
) -> None:
    """Clean the raw export at ``source`` into the month-partitioned table at ``target``.

    ``mode`` is ``append`` (the project's behaviour: a re-run adds copies) or
    ``overwrite_partitions`` (a re-run replaces the months it writes, so it is
    idempotent and a restart after a failure converges to one complete run).
    """
    read_raw_trips(spark, source, fmt, csv_options).createOrReplaceTempView(view_name)
    clean = clean_trips(spark.table(view_name))
    storage.write_month_partitioned(clean, target, mode=mode, rebalance=rebalance)


def _etl_into(spark: SparkSession, data_dir: str, target: str, mode: str) -> None:
    run_etl(spark, table_path(data_dir, "taxi_trips"), target, fmt="parquet", mode=mode)


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One append run of the ETL into an empty table, read back."""
    target = workspace(spark, "etl")
    _etl_into(spark, data_dir, target, APPEND)
    return read_month_partitioned(spark, target)


def clean_table(spark: SparkSession, data_dir: str) -> str:
    """Write the clean table of ``data_dir`` once and return its folder."""
    target = workspace(spark, "clean")
    _etl_into(spark, data_dir, target, APPEND)
    return target


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips appended into an empty folder, one sub-folder per month, read back."""
    target = workspace(spark, "partitioned")
    clean = clean_trips(read_raw_trips(spark, table_path(data_dir, "taxi_trips"), "parquet"))
    storage.write_month_partitioned(clean, target, APPEND)
    return read_month_partitioned(spark, target)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A month-partitioned clean folder read back with ``month`` discovered from folder names."""
    return read_month_partitioned(spark, clean_table(spark, data_dir))


def etl_rerun_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ETL run twice in append mode: every clean row appears twice."""
    target = workspace(spark, "rerun-append")
    for _ in range(2):
        _etl_into(spark, data_dir, target, APPEND)
    return read_month_partitioned(spark, target)


def etl_rerun_dynamic_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ETL run twice replacing only the months it writes: the re-run changes nothing."""
    target = workspace(spark, "rerun-overwrite")
    for _ in range(2):
        _etl_into(spark, data_dir, target, OVERWRITE_PARTITIONS)
    return read_month_partitioned(spark, target)


# DuckDB statements of the results above, over the tables registered as views.
ETL_JOB_SQL = CLEAN_TRIPS_SQL
PARTITIONED_WRITE_SQL = CLEAN_TRIPS_SQL
PARQUET_SCAN_SQL = CLEAN_TRIPS_SQL
ETL_RERUN_DYNAMIC_OVERWRITE_SQL = CLEAN_TRIPS_SQL
ETL_RERUN_APPEND_SQL = f"{CLEAN_TRIPS_SQL} UNION ALL {CLEAN_TRIPS_SQL}"
