"""Command line: ``python -m tripflow <job> ...`` (usually through ``spark-submit``).

Jobs:

* ``etl SOURCE TARGET [--format csv|parquet] [--mode append|overwrite_partitions]``
  clean a raw export into the month-partitioned table;
* ``feed-etl FETCHES TARGET`` clean recorded fetches of the paged endpoint
  (a Parquet folder of fetch records) into the table;
* ``upsert TABLE REVISIONS`` merge re-downloaded trip versions into the table;
* ``report TABLE OUTPUT [--month yyyy-MM]`` write every dashboard figure as Parquet;
* ``train TABLE EXPORT`` fit both regressors and export test predictions as CSV.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and ``spark.checkpoint.dir`` are whatever ``spark-submit`` sets.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tripflow", description=__doc__.split("\n\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    etl = jobs.add_parser("etl", help="clean a raw export into the month-partitioned table")
    etl.add_argument("source")
    etl.add_argument("target")
    etl.add_argument("--format", default="csv", choices=["csv", "parquet"])
    etl.add_argument("--mode", default="append", choices=["append", "overwrite_partitions"])
    etl.add_argument("--rebalance", action="store_true", help="even out file sizes with one shuffle")
    feed = jobs.add_parser("feed-etl", help="clean recorded endpoint fetches into the table")
    feed.add_argument("fetches")
    feed.add_argument("target")
    upsert = jobs.add_parser("upsert", help="merge re-downloaded trip versions into the table")
    upsert.add_argument("table")
    upsert.add_argument("revisions")
    report = jobs.add_parser("report", help="write every dashboard figure")
    report.add_argument("table")
    report.add_argument("output")
    report.add_argument("--month")
    report.add_argument("--peaks", help="saved peak report; with --month only that month's trips are then read")
    train = jobs.add_parser("train", help="fit both regressors and export test predictions")
    train.add_argument("table")
    train.add_argument("export")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from tripflow.session import configure

    spark = configure(SparkSession.builder.appName(f"tripflow-{args.job}").getOrCreate())
    if args.job == "etl":
        from tripflow.plans.etl import run_etl

        run_etl(spark, args.source, args.target, fmt=args.format, mode=args.mode, rebalance=args.rebalance)
    elif args.job == "feed-etl":
        from tripflow.plans.feed import run_feed_etl
        from tripflow.sources.feed import FETCH_SCHEMA

        run_feed_etl(spark, spark.read.schema(FETCH_SCHEMA).parquet(args.fetches), args.target)
    elif args.job == "upsert":
        from tripflow.plans.revisions import upsert_revisions
        from tripflow.schema import REVISION_SCHEMA

        months = upsert_revisions(spark, args.table, spark.read.schema(REVISION_SCHEMA).parquet(args.revisions))
        print("rewrote months:", ", ".join(months) or "none")
    elif args.job == "report" and args.month and args.peaks:
        from tripflow.plans.reports_csv import one_month_report

        one_month_report(spark, args.table, args.peaks, args.month).write.mode("overwrite").parquet(args.output)
    elif args.job == "report":
        from tripflow.operators import intervals, reports
        from tripflow.sources.storage import read_month_partitioned

        clean = read_month_partitioned(spark, args.table)
        net = intervals.net_starts_per_instant(intervals.interval_events(clean))
        peaks = intervals.monthly_peak_net_starts(net, ordered=False)
        reports.monthly_report(reports.report_base(clean), peaks, args.month).write.mode("overwrite").parquet(args.output)
    elif args.job == "train":
        from tripflow.plans.models import train_and_score_table

        train_and_score_table(spark, args.table, args.export)
    return 0


if __name__ == "__main__":
    sys.exit(main())
