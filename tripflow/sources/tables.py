"""Readers for the trip tables, always under their fixed schemas.

Passing the schema skips inference and footer merging, and lets Catalyst push
filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripflow.schema import RAW_SCHEMA, REVISION_SCHEMA
from tripflow.sources import csv_lines

# CSV options of the raw export: RFC 4180 quoting (a quote inside a quoted field is doubled), empty field = NULL.
CSV_OPTIONS = {"header": "true", "mode": "PERMISSIVE", "escape": '"', "enforceSchema": "true"}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw_trips(
    spark: SparkSession, path: str, fmt: str = "parquet", csv_options: dict[str, str] | None = None
) -> DataFrame:
    """Raw trips from Parquet or from headered CSV, bound to the 23-column schema.

    CSV fields are bound by position whatever the header says; a field that
    does not parse as its column's type becomes NULL and the row is kept. What
    parses is what also parses in a line of the paged feed. ``csv_options``
    override :data:`CSV_OPTIONS` (``mode``, ``sep``, ...).
    """
    if fmt == "csv":
        texts = spark.read.schema(csv_lines.RAW_TEXT_DDL).options(**{**CSV_OPTIONS, **(csv_options or {})}).csv(path)
        return texts.select(csv_lines.typed_columns())
    return spark.read.schema(RAW_SCHEMA).format(fmt).load(path)


def taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_trips(spark, table_path(data_dir, "taxi_trips"))


def trip_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(REVISION_SCHEMA).parquet(table_path(data_dir, "trip_revisions"))


def trip_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "trip_feed_pages"))


def fleet_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_trips(spark, table_path(data_dir, "fleet_trips"))


def trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(REVISION_SCHEMA).parquet(table_path(data_dir, "trip_corrections"))
