"""Month-partitioned writes, re-runs, failed runs and CSV input."""

import os

import pytest
from pyspark.sql import functions as F
from tests.fixtures import golden_trips
from tripflow.plans.etl import run_etl
from tripflow.sources import storage
from tripflow.sources.tables import read_raw_trips


@pytest.fixture(scope="module")
def golden_parquet(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("raw") / "trips.parquet")
    golden_trips(spark).write.parquet(path)
    return path


def test_month_filter_prunes_folders(spark, golden_parquet, scratch):
    target = os.path.join(scratch, "t")
    run_etl(spark, golden_parquet, target, fmt="parquet")
    df = storage.read_month_partitioned(spark, target).where(F.col("month") == "2024-02")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2024-02" in plan
    assert df.count() == 2


def test_csv_input_binds_by_position(spark, scratch):
    # Two made-up export lines; the second is deliberately corrupted.
    path = os.path.join(scratch, "raw.csv")
    header = "a,b,c,d,e,f,g,h,i,j,k,l,m,n,o,p,q,r,s,t,u,v,w\n"  # names are ignored
    full = 't1,x,2024-01-05T06:45:00.000,2024-01-05T07:00:00.000,900,2.5,,,8,32,10,1,0,0,11,Cash,"Cab ""One"", Inc",41.9,-87.6,POINT (-87.6 41.9),41.8,-87.7,POINT (-87.7 41.8)\n'
    bad = "t2,x,01/05/2024 06:45:00 AM,,\"1,200\",NaN\n"
    with open(path, "w") as fh:
        fh.write(header + full + bad)
    rows = {r.trip_id: r for r in read_raw_trips(spark, path, "csv").collect()}
    assert rows["t1"].company == 'Cab "One", Inc' and rows["t1"].trip_seconds == 900
    assert rows["t1"].pickup_census_tract is None and rows["t1"].dropoff_centroid_location == "POINT (-87.7 41.8)"
    t2 = rows["t2"]
    assert t2.trip_start_timestamp is None and t2.trip_seconds is None and t2.trip_miles != t2.trip_miles
    assert t2.company is None


def test_csv_report_round_trip(spark, scratch):
    report = spark.createDataFrame([("2024-01", 4), ("1990-01", 104)], "month string, simultaneous_trips bigint")
    path = os.path.join(scratch, "report")
    storage.write_csv_report(report, path)
    storage.write_csv_report(report, path)
    back = storage.read_csv_report(spark, path)
    assert back.dtypes == [("month", "string"), ("simultaneous_trips", "bigint")]
    assert sorted(back.collect()) == sorted(report.collect())
