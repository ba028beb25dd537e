"""Feature and model jobs over a folder of trip tables.

``train_and_score_table`` is the training job as a data team runs it: read the
clean month-partitioned table, split by trip id, fit encodings and scaling on
the train split, report the feature row count it trains on, fit both
regressors, score the test split once and export the predictions per model.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import features, models, reports
from tripflow.plans.cleaning import clean_trips
from tripflow.plans.etl import clean_table
from tripflow.plans.sql_fragments import CLEAN_TRIPS_SQL, INTERACTION_FEATURES_SQL
from tripflow.sources import storage
from tripflow.plans.feed import feed_to_clean
from tripflow.plans.reports_csv import save_peaks
from tripflow.schema import CATEGORY_COLUMNS, LABEL_COLUMN
from tripflow.sources.tables import taxi_trips, trip_feed_pages

def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.string_index(clean_trips(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.one_hot(string_index(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.scaled_numeric(clean_trips(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = features.feature_table(clean_trips(spark, data_dir))
    return features.as_arrays(table)


def feature_table_keep_missing(spark: SparkSession, data_dir: str, missing: str = "keep") -> DataFrame:
    """The feature table with trips that lack a payment type or company; their code is all zeros."""
    table, _ = features.feature_table(clean_trips(spark, data_dir), missing=missing)
    return features.as_arrays(table)


def stored_feature_table(spark: SparkSession, table_path: str, months: list[str] | None = None) -> DataFrame:
    """The feature table of a stored clean folder; with ``months``, only their folders are read."""
    clean = storage.read_month_partitioned(spark, table_path)
    table, _ = features.feature_table(clean if months is None else clean.where(F.col("month").isin(months)))
    return features.as_arrays(table)


def feature_table_on_stored_table(spark: SparkSession, data_dir: str, months: list[str] | None = None) -> DataFrame:
    return stored_feature_table(spark, clean_table(spark, data_dir), months)


def save_total_model(clean: DataFrame, path: str) -> None:
    """Fit a trip's total by least squares on all clean trips and save it with its encodings and scaling.

    The payment types and companies of the training rows are saved too: only
    trips with these can be scored.
    """
    fitted = features.fit_features(clean)
    rows = features.feature_rows(fitted, clean, keep=CATEGORY_COLUMNS)
    model = PipelineModel([fitted, models.linear_regression().fit(rows)])
    model.write().overwrite().save(os.path.join(path, "model"))
    for column in CATEGORY_COLUMNS:
        rows.select(column).distinct().write.mode("overwrite").parquet(os.path.join(path, column))


def score_trips(trips: DataFrame, path: str) -> DataFrame:
    """``trip_id, month, trip_total, prediction`` of clean trips by a saved model.

    Trips need a positive duration and distance and known categories. Their own
    total is not looked at, so it may be missing.
    """
    spark = trips.sparkSession
    for column in CATEGORY_COLUMNS:
        trips = trips.join(spark.read.parquet(os.path.join(path, column)), column, "left_semi")
    # The feature stages drop rows without a positive total; a constant stands in for it.
    unlabelled = trips.withColumn("_total", F.col(LABEL_COLUMN)).withColumn(LABEL_COLUMN, F.lit(1.0).cast("float"))
    scored = PipelineModel.load(os.path.join(path, "model")).transform(unlabelled)
    return scored.select("trip_id", "month", F.col("_total").alias(LABEL_COLUMN), "prediction")


def score_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the feed scored by a model fitted on the stored trips, saved and loaded again."""
    path = storage.workspace(spark, "total-model")
    save_total_model(clean_trips(spark, data_dir), path)
    return score_trips(feed_to_clean(trip_feed_pages(spark, data_dir)), path)


def dashboard_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run from the raw download to all that the dashboard shows.

    Writes the clean table, the peak report and the monthly actual and predicted
    revenue; returns all monthly figures and the revenue chart's rows.
    """
    table = clean_table(spark, data_dir)
    clean = storage.read_month_partitioned(spark, table)
    peaks_path, chart_path = (storage.workspace(spark, name) for name in ("peak-report", "revenue-report"))
    save_peaks(clean, peaks_path)
    scored = train_and_score_table(spark, table, storage.workspace(spark, "predictions"))
    storage.write_csv_report(models.monthly_actual_vs_predicted(scored), chart_path)

    base = reports.report_base(clean)
    figures = reports.monthly_report(base, storage.read_csv_report(spark, peaks_path))
    saved = storage.read_csv_report(spark, chart_path, storage.REVENUE_REPORT_SCHEMA)
    shown = saved.where(F.col("model") == models.LINEAR).join(reports.valid_months(base, ordered=False), "month")
    chart = shown.unpivot("month", [LABEL_COLUMN, "prediction"], "report", "value").select(
        "month", "report", F.lit(None).cast("string").alias("label"), F.lit(None).cast("float").alias("latitude"),
        F.lit(None).cast("float").alias("longitude"), "value",
    )
    return figures.unionByName(chart)


def count_feature_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """One row, ``feature_rows``: the size of the feature table built from a clean folder."""
    clean = storage.read_month_partitioned(spark, table_path)
    return features.usable_trips(clean).agg(F.count(F.lit(1)).alias("feature_rows"))


def feature_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_feature_rows(spark, clean_table(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.train_test_split(taxi_trips(spark, data_dir).select("trip_id"))


def _split_feature_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Feature rows fitted on all clean trips, divided by the trip-id split."""
    clean = models.train_test_split(clean_trips(spark, data_dir))
    fitted = features.fit_features(clean)
    rows = features.feature_rows(fitted, clean, keep=["trip_id", "split"])
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split_feature_rows(spark, data_dir)
    fitted = models.linear_regression().fit(train)
    return fitted.transform(test).select("trip_id", "month", "trip_total", "prediction")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split_feature_rows(spark, data_dir)
    fitted = models.random_forest().fit(models.even_parts(train))
    return fitted.transform(test).select("trip_id", "month", "trip_total", "prediction")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = linear_regression(spark, data_dir).withColumn("model", F.lit(models.LINEAR))
    return models.regression_metrics(scored)


def train_and_score_table(spark: SparkSession, table_path: str, export_path: str) -> DataFrame:
    """The training job over the clean table at ``table_path``; predictions exported to ``export_path``.

    The size of the feature table is printed, as the job's own report.
    """
    clean = storage.read_month_partitioned(spark, table_path)
    print(f"feature rows: {count_feature_rows(spark, table_path).first()['feature_rows']}")
    scored, _ = models.train_and_score(clean)
    # Score once: the export and every later use read the same materialised predictions.
    scored = scored.checkpoint(eager=True)
    storage.write_predictions(scored, export_path)
    return scored


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    table = clean_table(spark, data_dir)
    return train_and_score_table(spark, table, storage.workspace(spark, "predictions"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.regression_metrics(train_and_score(spark, data_dir))


def predictions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-model prediction export of the training job, read back."""
    table = clean_table(spark, data_dir)
    export = storage.workspace(spark, "predictions")
    train_and_score_table(spark, table, export)
    return storage.read_predictions(spark, export)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare model's error in each month of the download, had it been fitted on the months before."""
    clean = storage.read_month_partitioned(spark, clean_table(spark, data_dir))
    return models.monthly_backtest(clean, [f"2024-{month:02d}" for month in range(1, 7)])


def monthly_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.monthly_actual_vs_predicted(train_and_score(spark, data_dir))


def actual_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.actual_value_range(train_and_score(spark, data_dir))


def actual_vs_predicted_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.actual_vs_predicted_long(monthly_actual_vs_predicted(spark, data_dir))


# DuckDB statements of the results above, over the tables registered as views.
STRING_INDEX_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
stacked AS (
  SELECT 'payment_type' AS "column", payment_type AS label FROM clean
  UNION ALL SELECT 'company', company FROM clean
),
counts AS (SELECT "column", label, count(*) AS n FROM stacked WHERE label IS NOT NULL GROUP BY 1, 2)
SELECT "column", label, n,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, label) - 1 AS DOUBLE) AS label_index
FROM counts
"""

ONE_HOT_SQL = f"""
WITH idx AS ({STRING_INDEX_SQL}), k AS (SELECT *, count(*) OVER (PARTITION BY "column") AS k FROM idx)
SELECT "column", label, label_index,
       CAST(list_transform(range(k - 1), lambda i: CASE WHEN i = label_index THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS encoded
FROM k
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT trip_id,
       CASE WHEN CAST('0x' || substr(md5(trip_id || ':42'), 1, 8) AS UBIGINT) % 100 >= 80 THEN 'test' ELSE 'train' END
         AS split
FROM taxi_trips
"""

# Rows the scaler is fitted on: known categories and positive trips.
_SCALED_ROWS_SQL = f"""
SELECT * FROM ({INTERACTION_FEATURES_SQL})
WHERE payment_type IS NOT NULL AND company IS NOT NULL
  AND trip_seconds > 0 AND trip_miles > 0 AND trip_total > 0
"""

_NUMERIC = ["trip_seconds", "trip_miles", "direct_distance", "distance_per_second", "minutes", "hours", "speed_mph"]
_DEVIATIONS = ", ".join(f"stddev_samp(CAST({c} AS DOUBLE)) AS sd_{c}" for c in _NUMERIC)
_SCALED_LIST = ", ".join(f"CASE WHEN sd_{c} = 0 THEN 0.0 ELSE CAST({c} AS DOUBLE) / sd_{c} END" for c in _NUMERIC)

STANDARD_SCALE_SQL = f"""
WITH r AS ({_SCALED_ROWS_SQL}), sd AS (SELECT {_DEVIATIONS} FROM r)
SELECT trip_id, [{_SCALED_LIST}] AS scaled FROM r, sd
"""

# The NaN test on the label is written on its text: DuckDB drops an `isnan` filter
# pushed below this join.
FEATURE_TABLE_SQL = f"""
WITH r AS ({_SCALED_ROWS_SQL}), sd AS (SELECT {_DEVIATIONS} FROM r),
idx AS ({STRING_INDEX_SQL}),
codes AS (
  SELECT "column", label,
         list_transform(range(count(*) OVER (PARTITION BY "column") - 1),
                        lambda i: CASE WHEN i = label_index THEN 1.0 ELSE 0.0 END) AS code
  FROM idx
)
SELECT r.month,
       CAST(list_concat([{_SCALED_LIST}], p.code, c.code,
                        [CAST(r.hour_of_day AS DOUBLE), CAST(r.is_weekend AS DOUBLE)]) AS DOUBLE[]) AS features,
       r.trip_total
FROM r, sd, codes p, codes c
WHERE p."column" = 'payment_type' AND p.label = r.payment_type
  AND c."column" = 'company' AND c.label = r.company
  AND CAST(r.trip_total AS VARCHAR) <> 'nan'
"""

FEATURE_ROW_COUNT_SQL = f"""
SELECT count(*) AS feature_rows FROM ({_SCALED_ROWS_SQL}) WHERE NOT isnan(trip_total)
"""

# As the feature table, but every label has a slot and a missing category is all zeros.
FEATURE_TABLE_KEEP_MISSING_SQL = f"""
WITH r AS (
  SELECT * FROM ({INTERACTION_FEATURES_SQL}) WHERE trip_seconds > 0 AND trip_miles > 0 AND trip_total > 0
),
sd AS (SELECT {_DEVIATIONS} FROM r),
idx AS ({STRING_INDEX_SQL}),
sizes AS (SELECT "column", count(*) AS k FROM idx GROUP BY 1)
SELECT r.month,
       CAST(list_concat([{_SCALED_LIST}],
              list_transform(range(pk.k), lambda i: CASE WHEN i = p.label_index THEN 1.0 ELSE 0.0 END),
              list_transform(range(ck.k), lambda i: CASE WHEN i = c.label_index THEN 1.0 ELSE 0.0 END),
              [CAST(r.hour_of_day AS DOUBLE), CAST(r.is_weekend AS DOUBLE)]) AS DOUBLE[]) AS features,
       r.trip_total
FROM r CROSS JOIN sd
JOIN sizes pk ON pk."column" = 'payment_type' JOIN sizes ck ON ck."column" = 'company'
LEFT JOIN idx p ON p."column" = 'payment_type' AND p.label = r.payment_type
LEFT JOIN idx c ON c."column" = 'company' AND c.label = r.company
WHERE CAST(r.trip_total AS VARCHAR) <> 'nan'
"""
