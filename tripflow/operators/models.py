"""Regression models of a trip's total: split, fit, score and evaluate.

The split is a hash of the trip id, so it is the same on every run, in every
partitioning and for every copy of a trip. Fitting uses MLlib estimators,
which aggregate sufficient statistics (least squares) or histograms (forest)
across partitions; only model parameters reach the driver.
"""

from __future__ import annotations

import logging
import math

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import functions as tf
from tripflow.operators.features import feature_rows, fit_features, usable_trips
from tripflow.schema import CATEGORY_COLUMNS, LABEL_COLUMN

log = logging.getLogger(__name__)

LINEAR = "Linear Regression"
FOREST = "Random Forest Regressor"
DEFAULT_SEED = 42
TEST_PERCENT = 20
# Rows of one partition of a forest's training data, on average; a row takes about 600 bytes there.
PART_ROWS = 50_000


def split_bucket(key: str | Column = "trip_id", seed: int = DEFAULT_SEED) -> Column:
    """0-99 bucket of a key: the first 8 hex digits of ``md5("<key>:<seed>")``, modulo 100."""
    c = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(c, F.lit(f":{seed}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def train_test_split(
    df: DataFrame, key: str = "trip_id", seed: int = DEFAULT_SEED, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Add ``split``: ``test`` for the top ``test_percent`` buckets of the key hash, else ``train``."""
    is_test = split_bucket(key, seed) >= 100 - test_percent
    return df.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def linear_regression() -> LinearRegression:
    """Ordinary least squares with an intercept and no regularisation, solved to convergence."""
    return LinearRegression(
        featuresCol="features", labelCol=LABEL_COLUMN, regParam=0.0, fitIntercept=True, tol=1e-12, maxIter=1000
    )


def random_forest(seed: int = DEFAULT_SEED) -> RandomForestRegressor:
    """A forest of 20 trees, depth at most 5, 32 bins, with a fixed seed."""
    return RandomForestRegressor(
        featuresCol="features", labelCol=LABEL_COLUMN, numTrees=20, maxDepth=5, maxBins=32, seed=seed
    )


def even_parts(train: DataFrame, key: str = "trip_id", part_rows: int = PART_ROWS) -> DataFrame:
    """The feature rows in partitions of about ``part_rows``, however large the stored files are.

    A forest keeps its training rows in memory and reads them once per level of
    its trees, a partition per task. Well compressed files hold millions of rows
    in one scan split, far more than a task should hold. Rows lie and are sorted by
    ``key``, so a forest draws the same samples on every run. A table that fits one
    part stays as it is.
    """
    parts = math.ceil(train.count() / part_rows)
    return train.repartition(parts, key).sortWithinPartitions(key) if parts > 1 else train


def score(model, rows: DataFrame, name: str, keep: list[str] | tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """``model, *keep, month, trip_total, prediction`` for every row."""
    return model.transform(rows).select(F.lit(name).alias("model"), *keep, "month", LABEL_COLUMN, "prediction")


def fit_and_score(train: DataFrame, test: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit both regressors on ``train`` feature rows and score ``test`` rows with each.

    The training rows are persisted while the estimators iterate over them;
    lost blocks are recomputed from lineage.
    """
    train = even_parts(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Counting fills the cache both estimators then read, and reports the training size.
        log.info("fitting on %d feature rows", train.count())
        linear = linear_regression().fit(train)
        forest = random_forest(seed).fit(train)
    finally:
        train.unpersist()
    return score(linear, test, LINEAR).unionByName(score(forest, test, FOREST))


def train_and_score(clean: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, PipelineModel]:
    """Split clean trips, fit the feature pipeline and both models on the train split, score the test split.

    Indexes and deviations come from train rows only; a test row whose category
    has no train index is skipped. Returns ``model, trip_id, month, trip_total,
    prediction`` per model and test row, and the fitted feature pipeline.
    """
    split = train_test_split(clean, seed=seed)
    train_clean = split.where(F.col("split") == "train")
    test_clean = split.where(F.col("split") == "test")
    features = fit_features(train_clean)
    train = feature_rows(features, train_clean, keep=["trip_id"])
    test = feature_rows(features, test_clean, keep=["trip_id"])
    return fit_and_score(train, test, seed), features


def monthly_backtest(clean: DataFrame, months: list[str]) -> DataFrame:
    """How well the linear model would have predicted each month from the ones before it.

    For every month but the first, encodings, scaling and coefficients are
    fitted on the trips of the earlier ``months`` alone. The month's trips with a
    payment type and company seen in these training rows are then predicted.
    Returns ``month, train_rows, test_rows, rmse, r2``; a month without such
    trips has no row, and ``r2`` is NULL where all its totals are equal.

    There is one fit a month, and its passes read only the months that it needs
    if ``clean`` is stored by month.
    """
    spark = clean.sparkSession
    scored = spark.createDataFrame([], "month string, train_rows bigint, trip_total float, prediction double")
    for known, month in enumerate(months[1:], start=1):
        past = clean.where(F.col("month").isin(months[:known]))
        usable = usable_trips(past)
        train_rows = usable.count()
        if not train_rows:
            continue
        features = fit_features(past)
        train = feature_rows(features, past).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            model = linear_regression().fit(train)
        finally:
            train.unpersist()
        test = clean.where(F.col("month") == month)
        for column in CATEGORY_COLUMNS:
            test = test.join(usable.select(column).distinct(), column, "left_semi")
        predicted = model.transform(feature_rows(features, test))
        scored = scored.unionByName(
            predicted.select("month", F.lit(train_rows).cast("bigint").alias("train_rows"), LABEL_COLUMN, "prediction")
        )
    return regression_metrics(scored, F.count(F.lit(1)).alias("test_rows"), by=("month", "train_rows"))


def regression_metrics(scored: DataFrame, *more: Column, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """RMSE and R² per group (and ``more`` aggregates before them), in one aggregate.

    ``var_pop`` uses Spark's mergeable central-moment aggregate, so the total
    sum of squares is computed stably in a single pass. R² is NULL where all
    actual values are equal.
    """
    err = F.col(LABEL_COLUMN).cast("double") - F.col("prediction")
    n = F.count(F.lit(1))
    sse = F.sum(err * err)
    sst = F.var_pop(F.col(LABEL_COLUMN).cast("double")) * n
    return scored.groupBy(*by).agg(
        *more,
        F.sqrt(sse / n).alias("rmse"),
        (F.lit(1.0) - F.try_divide(sse, sst)).alias("r2"),
    )


def monthly_actual_vs_predicted(scored: DataFrame) -> DataFrame:
    """Sum of actual and predicted totals per model and month."""
    return scored.groupBy("model", "month").agg(
        F.sum(F.col(LABEL_COLUMN).cast("double")).alias(LABEL_COLUMN),
        F.sum("prediction").alias("prediction"),
    )


def actual_value_range(scored: DataFrame) -> DataFrame:
    """Least and greatest actual total among each model's scored rows."""
    return scored.groupBy("model").agg(
        F.min(LABEL_COLUMN).alias("min_actual"), F.max(LABEL_COLUMN).alias("max_actual")
    )


def actual_vs_predicted_long(monthly: DataFrame, month: str | None = None) -> DataFrame:
    """One ``model, month, type, revenue`` row per value, ``month`` as a display label (``Jan 2024``)."""
    df = monthly if month is None else monthly.where(F.col("month") == month)
    long = df.unpivot(["model", "month"], [LABEL_COLUMN, "prediction"], "type", "revenue")
    return long.select("model", tf.month_label("month").alias("month"), "type", "revenue")
