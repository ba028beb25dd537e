"""Month-partitioned trip tables and small CSV reports.

Writes go through Spark's file commit protocol: task output is staged and only
a committed job becomes visible, so a job that dies midway leaves nothing that
readers pick up. With ``overwrite_partitions`` only the month folders present
in the written data are replaced (dynamic partition overwrite), which makes a
re-run or a restart of the same batch idempotent.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.schema import CLEAN_SCHEMA, VERSIONED_CLEAN_SCHEMA
from tripflow.session import ensure_checkpoint_dir

APPEND = "append"
OVERWRITE_PARTITIONS = "overwrite_partitions"
PARTITION_COLUMN = "month"
SMALL_FILE_BYTES = 16 << 20


def write_month_partitioned(
    df: DataFrame,
    path: str,
    mode: str = APPEND,
    partition_column: str = PARTITION_COLUMN,
    rebalance: bool = False,
) -> None:
    """Write ``df`` as Parquet with one folder per month value (``month=yyyy-MM``).

    ``mode`` is ``append`` (rows already there stay) or ``overwrite_partitions``
    (the months being written are replaced, every other month is untouched).
    The write is narrow by default: each task writes one file per month it
    holds. ``rebalance`` adds one shuffle that evens out file sizes per month
    (AQE splits a hot month), for inputs whose months are interleaved.
    """
    if rebalance:
        df = df.hint("rebalance", partition_column)
    writer = df.write.partitionBy(partition_column)
    if mode == APPEND:
        writer = writer.mode("append")
    elif mode == OVERWRITE_PARTITIONS:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        raise ValueError(f"unknown write mode {mode!r}; use {APPEND!r} or {OVERWRITE_PARTITIONS!r}")
    writer.parquet(path)


def clear_month(spark: SparkSession, path: str, month: str) -> None:
    """Replace one month of the table at ``path`` by nothing.

    Spark's static partition overwrite does it, through a table definition that
    exists only for this statement. It leaves an empty folder, which readers do
    not take for a month.
    """
    name = f"tripflow_{uuid.uuid4().hex}"
    columns = VERSIONED_CLEAN_SCHEMA.fieldNames()
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in VERSIONED_CLEAN_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (month) LOCATION '{path}'")
    try:
        empty = ", ".join(f"NULL AS `{c}`" for c in columns if c != PARTITION_COLUMN)
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (month = '{month}') SELECT {empty} WHERE false"
        )
    finally:
        spark.sql(f"DROP TABLE {name}")


MONTHS_SCHEMA = "month string"


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, in whatever store it lies."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, files = _hadoop_path(spark, path)
    return files.exists(found)


def staging_folder(spark: SparkSession, table_path: str) -> str:
    """The one place where new contents of a table's months wait, in the shared checkpoint folder."""
    name = hashlib.md5(table_path.rstrip("/").encode()).hexdigest()
    return os.path.join(ensure_checkpoint_dir(spark), "tripflow", f"staged-{name}")


def replace_months(spark: SparkSession, table_path: str, rows: DataFrame, months: list[str]) -> None:
    """Replace the given months of a table by ``rows``, which may be read from these very months.

    The rows are staged first; the list of months, written last, says that they
    are complete. A run that dies later is finished by :func:`finish_replacement`
    at the next start. Each table has one staging place, so copies do not pile up.
    Months without rows lose their files.
    """
    staged = staging_folder(spark, table_path)
    rows.hint("rebalance", PARTITION_COLUMN).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(
        os.path.join(staged, "rows")
    )
    _write_months(spark, staged, months)
    finish_replacement(spark, table_path)


def _write_months(spark: SparkSession, staged: str, months: list[str]) -> None:
    listed = spark.createDataFrame([(m,) for m in months], MONTHS_SCHEMA).coalesce(1)
    listed.write.mode("overwrite").parquet(os.path.join(staged, "months"))


def finish_replacement(spark: SparkSession, table_path: str) -> list[str]:
    """Apply staged months that an interrupted run left; safe to repeat. Returns the months replaced."""
    staged = staging_folder(spark, table_path)
    if not path_exists(spark, os.path.join(staged, "months", "_SUCCESS")):
        return []
    listed = spark.read.schema(MONTHS_SCHEMA).parquet(os.path.join(staged, "months")).collect()
    months = sorted(row.month for row in listed)
    if not months:
        return []
    rows = read_month_partitioned(spark, os.path.join(staged, "rows"), versioned=True)
    write_month_partitioned(rows, table_path, mode=OVERWRITE_PARTITIONS)
    kept = {row.month for row in rows.select(PARTITION_COLUMN).distinct().collect()}
    for month in sorted(set(months) - kept):
        clear_month(spark, table_path, month)
    _write_months(spark, staged, [])
    return months


def fragmented_months(spark: SparkSession, table_path: str) -> DataFrame:
    """Months stored in several files of less than ``SMALL_FILE_BYTES`` on average."""
    rows = spark.read.schema(CLEAN_SCHEMA).parquet(table_path)
    files = rows.select(PARTITION_COLUMN, "_metadata.file_path", "_metadata.file_size").distinct()
    sizes = files.groupBy(PARTITION_COLUMN).agg(F.count("*").alias("n"), F.avg("file_size").alias("size"))
    return sizes.where((F.col("n") > 1) & (F.col("size") < SMALL_FILE_BYTES)).select(PARTITION_COLUMN)


def publish_files(spark: SparkSession, staged: str, table_path: str) -> None:
    """Move the Parquet files of a staged month-partitioned write into a table.

    A file that was moved before is gone from the staged folder, so repeating an
    interrupted call adds every file exactly once. Both paths must be in one store.
    """
    source, files = _hadoop_path(spark, staged)
    prefix = source.toUri().getPath().rstrip("/") + "/"
    found = files.listFiles(source, True)
    while found.hasNext():
        path = found.next().getPath()
        inner = path.toUri().getPath().removeprefix(prefix)
        if inner.endswith(".parquet"):
            target, _ = _hadoop_path(spark, os.path.join(table_path, inner))
            files.mkdirs(target.getParent())
            if not files.rename(path, target):
                raise OSError(f"cannot move {path} to {target}")


def read_month_partitioned(spark: SparkSession, path: str, versioned: bool = False) -> DataFrame:
    """Read a month-partitioned clean table under its fixed schema.

    ``month`` comes from the folder names and stays text; filters on it prune
    folders. With ``versioned`` the table is read with ``retrieved_at``, which
    is NULL in files written before any revision was merged. A fixed schema
    also skips footer inference, so every reader sees the same columns.
    """
    schema = VERSIONED_CLEAN_SCHEMA if versioned else CLEAN_SCHEMA
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


REPORT_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("simultaneous_trips", T.LongType())]
)


REVENUE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("trip_total", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Save a per-month report as one headered CSV file, replacing what ``path`` held.

    Reports are summaries bounded by the calendar (one row per month), so a
    single output file is cheap.
    """
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """Read a saved report under an explicit schema, so month keys stay text."""
    return spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").csv(path)


PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("trip_total", T.FloatType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("model", T.StringType()),
    ]
)


def write_predictions(scored: DataFrame, path: str) -> None:
    """Export ``month, trip_total, prediction`` as headered CSV, one folder per model."""
    (
        scored.select("model", "month", "trip_total", "prediction")
        .write.mode("overwrite")
        .partitionBy("model")
        .option("header", "true")
        .csv(path)
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back; ``model`` comes from the folder names."""
    df = spark.read.schema(PREDICTION_SCHEMA).option("header", "true").csv(path)
    return df.select("model", "month", "trip_total", "prediction")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for a job's output under the cluster's checkpoint folder.

    The shared folder is the one named by ``spark.checkpoint.dir``; only a
    local-mode session without one gets a temporary folder.
    """
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "tripflow", f"{name}-{uuid.uuid4().hex}")
