"""Continuous versions of the feed ingest, the revision merge and the revenue report.

Each job reads a landing folder of Parquet files as a stream (files are picked
up in arrival order) and keeps its progress in a checkpoint folder, so a job
that is stopped - or loses executors - resumes where the last committed batch
ended without losing or repeating rows:

* ``feed_ingest`` keeps arriving pages until their slice is complete and moves
  the slice's clean rows into the table, each file exactly once;
* ``revision_upsert`` merges every batch with the idempotent month-level upsert,
  so replaying a batch after a failure leaves the table as it was;
* ``monthly_revenue`` keeps its running sums in the checkpointed state store
  and overwrites the small per-month result with each batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.cleaning import clean_trips
from tripflow.operators.reports import report_base
from tripflow.plans.revisions import upsert_revisions
from tripflow.schema import CLEAN_COLUMNS, RAW_COLUMNS
from tripflow.sources import csv_lines, feed, storage
from tripflow.sources.feed import PAGE_KEYS

LINE_KEYS = [*PAGE_KEYS, "line_no"]


def read_landing(
    spark: SparkSession, folder: str, schema, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (optionally only those matching ``file_pattern``)."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_stream(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def feed_ingest(fetches: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean downloaded pages slice by slice and append their trips to the month-partitioned ``target``.

    Pages wait until every page up to the first short one of their slice has
    arrived, however late or out of order; so the rows written are those that the
    batch job writes for the same pages. Later pages of that slice are ignored,
    and failed or repeated fetches add nothing.

    The table stays an ordinary folder that batch runs may append to and merges
    may rewrite. A table written by Spark's file stream sink lists its own files
    and hides all others, so such a target is refused before anything is written.
    Waiting pages and the ids of finished slices are kept beside the checkpoint.
    """
    spark = fetches.sparkSession
    if storage.path_exists(spark, os.path.join(target, "_spark_metadata")):
        raise ValueError(f"{target} was written by a file stream sink, which would hide rows appended here")
    waiting_room = f"{checkpoint.rstrip('/')}-pages"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_pages(batch, batch_id, target, waiting_room)

    return start_stream(fetches.writeStream.foreachBatch(ingest), checkpoint, available_now)


def ingest_pages(batch: DataFrame, batch_id: int, target: str, waiting_room: str) -> None:
    """One batch of :func:`feed_ingest`; repeating it after a failure gives the same table.

    What waits after a batch is written beside what waited before it, and a batch
    that is repeated starts from the latter again. The trips of complete slices
    are written aside first and then moved into the table file by file, each once.
    """
    spark = batch.sparkSession
    before = os.path.join(waiting_room, f"state-{(batch_id + 1) % 2}")
    after = os.path.join(waiting_room, f"state-{batch_id % 2}")
    staged = os.path.join(waiting_room, f"trips-{batch_id}")

    pages = batch.where(F.col("status") == feed.OK)
    done = spark.createDataFrame([], "slice_id bigint")
    if batch_id:
        done = spark.read.schema("slice_id bigint").parquet(os.path.join(before, "done"))
        pages = pages.unionByName(spark.read.schema(feed.FETCH_SCHEMA).parquet(os.path.join(before, "pages")))
    pages = pages.join(done, "slice_id", "left_anti").checkpoint()
    complete = feed.slice_status(pages).where("complete").select("slice_id").checkpoint()

    if not storage.path_exists(spark, os.path.join(staged, "_SUCCESS")):
        lines = feed.feed_lines(pages.join(complete, "slice_id", "left_semi"), check=False)
        clean = clean_trips(csv_lines.csv_scan(lines, LINE_KEYS).select(RAW_COLUMNS)).select(CLEAN_COLUMNS)
        storage.write_month_partitioned(clean, staged, rebalance=True)
    storage.publish_files(spark, staged, target)

    columns = [name.split()[0] for name in feed.FETCH_SCHEMA.split(", ")]
    pages.join(complete, "slice_id", "left_anti").select(columns).write.mode("overwrite").parquet(os.path.join(after, "pages"))
    done.unionByName(complete).write.mode("overwrite").parquet(os.path.join(after, "done"))


def revision_upsert(
    revisions: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each batch of raw revisions into the clean table, newest version winning."""

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        upsert_revisions(batch.sparkSession, table_path, batch)

    return start_stream(revisions.writeStream.foreachBatch(merge_batch), checkpoint, available_now)


def monthly_revenue(trips: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Fare revenue per month and known payment type, updated as raw trips arrive.

    No watermark: a late row of any month still updates that month. The state
    holds one running sum per month and payment type.
    """
    base = report_base(clean_trips(trips))
    revenue = (
        base.where(F.col("payment_type") != "Unknown")
        .groupBy("month", "payment_type")
        .agg(F.sum(F.col("fare").cast("double")).alias("total_revenue"))
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = revenue.writeStream.outputMode("complete").foreachBatch(publish)
    return start_stream(writer, checkpoint, available_now)

