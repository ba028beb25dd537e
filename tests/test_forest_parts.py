"""A forest's training rows are dealt to tasks evenly, however few scan splits hold them."""

import pytest
from pyspark.sql import functions as F

from tripflow.operators import models
from tripflow.plans import models as plans
from tripflow.schema import RAW_SCHEMA
from tripflow.sources.tables import table_path


class LargestPart:
    """Stands in for an estimator and notes the largest partition that it is given."""

    def __init__(self):
        self.rows = []

    def fit(self, train):
        self.rows.append(train.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return self

    def transform(self, rows):
        return rows.withColumn("prediction", F.lit(1.0))


def one_split(spark):
    return spark.range(0, 200_000, 1, 1).selectExpr(
        "CAST(id AS string) AS trip_id", "'2024-01' AS month", "1.0 AS trip_total", "1.0 AS prediction"
    )


def test_training_job(spark, monkeypatch):
    seen = LargestPart()
    monkeypatch.setattr(models, "linear_regression", lambda: seen)
    monkeypatch.setattr(models, "random_forest", lambda seed: seen)
    models.fit_and_score(one_split(spark), one_split(spark))
    assert len(seen.rows) == 2 and max(seen.rows) < 60_000


def test_single_forest(spark, monkeypatch):
    seen = LargestPart()
    monkeypatch.setattr(models, "random_forest", lambda: seen)
    monkeypatch.setattr(plans, "_split_feature_rows", lambda *_: (one_split(spark), one_split(spark)))
    assert plans.random_forest(spark, "").count() == 200_000
    assert max(seen.rows) < 60_000


@pytest.fixture(scope="module")
def one_file(spark, tmp_path_factory):
    """100,000 trips of one month in one small file; they are made up for the test."""
    folder = str(tmp_path_factory.mktemp("one-file"))
    values = {
        "trip_id": "CAST(id AS string)", "taxi_id": "'cab'", "trip_start_timestamp": "TIMESTAMP_NTZ'2024-01-05 07:00:00'",
        "trip_end_timestamp": "TIMESTAMP_NTZ'2024-01-05 07:15:00'", "trip_seconds": "900 + id % 7", "trip_miles": "2 + id % 5",
        "fare": "10 + id % 3", "trip_total": "12 + id % 3", "payment_type": "IF(id % 2 = 0, 'Cash', 'Mobile')",
        "company": "IF(id % 3 = 0, 'A', 'B')",
    }
    columns = [f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_SCHEMA]
    spark.range(0, 100_000, 1, 1).selectExpr(*columns).write.parquet(table_path(folder, "taxi_trips"))
    return folder


@pytest.mark.parametrize(
    "report",
    [
        "actual_value_range",
        "actual_vs_predicted_long",
        "dashboard_build",
        "model_comparison",
        "monthly_actual_vs_predicted",
        "predictions_export",
    ],
)
def test_reports_on_predictions(spark, monkeypatch, one_file, report):
    seen = LargestPart()
    monkeypatch.setattr(models, "linear_regression", lambda: seen)
    monkeypatch.setattr(models, "random_forest", lambda seed: seen)
    assert getattr(plans, report)(spark, one_file).count() > 0
    assert len(seen.rows) == 2 and max(seen.rows) < 60_000
