"""The command line runs the ETL, the report and the merge on made-up trips."""

import os

from tests.fixtures import golden_trips
from tripflow.__main__ import main
from tripflow.schema import REVISION_SCHEMA
from tripflow.sources import storage


def test_etl_report_and_upsert(spark, scratch):
    raw, table, report, revisions = (os.path.join(scratch, d) for d in ("raw", "table", "report", "revisions"))
    golden_trips(spark).write.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSS").csv(raw)
    assert main(["etl", raw, table, "--format", "csv", "--mode", "overwrite_partitions"]) == 0
    assert storage.read_month_partitioned(spark, table).count() == 12
    assert main(["report", table, report, "--month", "2024-01"]) == 0
    figures = spark.read.parquet(report)
    assert {r.month for r in figures.select("month").distinct().collect()} == {"2024-01"}
    assert figures.where("report = 'peak'").first().value == 2.0
    spark.createDataFrame([], REVISION_SCHEMA).write.parquet(revisions)
    assert main(["upsert", table, revisions]) == 0
    assert storage.read_month_partitioned(spark, table).count() == 12
