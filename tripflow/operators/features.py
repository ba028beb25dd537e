"""Model features: category indexes, one-hot codes, scaling and the feature vector.

The feature table is one MLlib :class:`~pyspark.ml.Pipeline`, so the same fitted
stages can be fitted on every trip or on the training split only and then
applied to any rows. Fitting costs two aggregate passes (label counts, then
column deviations); both return per-category or per-column statistics only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.calendar import DEFAULT_WEEKEND_DAYS
from tripflow.operators.cleaning import cast_to_double, interaction_features, positive_trips
from tripflow.schema import CATEGORY_COLUMNS, LABEL_COLUMN, NUMERIC_FEATURES


def string_index(df: DataFrame, columns: Iterable[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Frequency rank of every non-NULL value of each column: ``column, label, n, label_index``.

    Index 0 is the most frequent value; ties go to the smaller text (code
    point order). The columns are stacked into one ``(column, label)`` key so a
    single aggregate counts all of them; the ranking window then runs over the
    distinct labels of one column, which is bounded by that column's cardinality.
    """
    columns = list(columns)
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("label")) for c in columns]))
    )
    counts = stacked.where(F.col("label").isNotNull()).groupBy("column", "label").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("column").orderBy(F.desc("n"), F.asc("label")))
    return counts.withColumn("label_index", (rank - 1).cast("double"))


def one_hot(index: DataFrame) -> DataFrame:
    """One-hot code of each indexed label, length k-1; the last index is all zeros.

    A column with a single label has no code and raises an error.
    """
    k = F.count(F.lit(1)).over(Window.partitionBy("column"))
    with_k = index.withColumn("_k", k)
    code = F.transform(
        F.sequence(F.lit(0), F.col("_k") - 2),
        lambda i: F.when(i.cast("double") == F.col("label_index"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    encoded = F.when(F.col("_k") > 1, code).otherwise(
        F.raise_error(F.concat(F.lit("one-hot encoding needs two labels at least: "), F.col("column")))
    )
    return with_k.select("column", "label", "label_index", encoded.alias("encoded"))


class TripInteractions(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the interaction features, keeps positive trips and casts the numeric inputs to double."""

    weekendDays = Param(Params._dummy(), "weekendDays", "day names counted as the weekend", TypeConverters.toListString)

    def __init__(self, weekend_days: Iterable[str] = DEFAULT_WEEKEND_DAYS):
        super().__init__()
        self._setDefault(weekendDays=list(DEFAULT_WEEKEND_DAYS))
        self._set(weekendDays=list(weekend_days))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = positive_trips(interaction_features(dataset, self.getOrDefault(self.weekendDays)))
        return cast_to_double(df, NUMERIC_FEATURES)


class DropMissingLabel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Drops rows whose label is NULL or NaN (``NaN > 0`` lets NaN through the positive filter)."""

    label = Param(Params._dummy(), "label", "label column", TypeConverters.toString)

    def __init__(self, label: str = LABEL_COLUMN):
        super().__init__()
        self._setDefault(label=LABEL_COLUMN)
        self._set(label=label)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.na.drop(subset=[self.getOrDefault(self.label)])


def feature_pipeline(weekend_days: Iterable[str] = DEFAULT_WEEKEND_DAYS, missing: str = "skip") -> Pipeline:
    """Indexes and one-hot codes, interactions and positive filter, scaling, assembly.

    Stage order matters: indexes are fitted on every row given to ``fit`` (rows
    with a NULL category are then skipped, so the vector width stays fixed),
    while the deviations are fitted on the positive rows only, before rows with
    a NaN label are dropped.

    ``missing`` says what happens to trips without a payment type or company:
    ``skip`` leaves them out, ``keep`` gives them a code of zeros (every label then
    has a slot of its own), ``error`` fails the job.
    """
    index_cols = [f"{c}_index" for c in CATEGORY_COLUMNS]
    code_cols = [f"{c}_encoded" for c in CATEGORY_COLUMNS]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=CATEGORY_COLUMNS,
                outputCols=index_cols,
                handleInvalid=missing,
                stringOrderType="frequencyDesc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=code_cols, dropLast=True),
            TripInteractions(weekend_days),
            VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="numeric_features"),
            StandardScaler(
                inputCol="numeric_features", outputCol="scaled_numeric_features", withMean=False, withStd=True
            ),
            DropMissingLabel(),
            VectorAssembler(
                inputCols=["scaled_numeric_features", *code_cols, "hour_of_day", "is_weekend"],
                outputCol="features",
            ),
        ]
    )


def usable_trips(clean: DataFrame) -> DataFrame:
    """The trips that become rows of the feature table; nothing needs to be fitted to know them."""
    return positive_trips(clean).na.drop(subset=[*CATEGORY_COLUMNS, LABEL_COLUMN])


def fit_features(
    clean: DataFrame, weekend_days: Iterable[str] = DEFAULT_WEEKEND_DAYS, missing: str = "skip"
) -> PipelineModel:
    return feature_pipeline(weekend_days, missing).fit(clean)


def feature_rows(model: PipelineModel, clean: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Apply a fitted feature pipeline: ``*keep, month, features, trip_total``."""
    return model.transform(clean).select(*keep, "month", "features", LABEL_COLUMN)


def feature_table(
    clean: DataFrame, weekend_days: Iterable[str] = DEFAULT_WEEKEND_DAYS, missing: str = "skip"
) -> tuple[DataFrame, PipelineModel]:
    """The model table ``month, features, trip_total`` and the pipeline fitted on ``clean``."""
    model = fit_features(clean, weekend_days, missing)
    return feature_rows(model, clean), model


def as_arrays(df: DataFrame, column: str = "features") -> DataFrame:
    """Expose a vector column as ``array<double>``."""
    return df.withColumn(column, vector_to_array(column))


def scaled_numeric(clean: DataFrame) -> DataFrame:
    """The seven numeric inputs divided by their sample deviation, as ``trip_id, scaled``.

    Rows are those the scaler sees: NULL categories skipped, positive trips.
    """
    base = clean.where(F.col("payment_type").isNotNull() & F.col("company").isNotNull())
    df = TripInteractions().transform(base)
    df = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="numeric_features").transform(df)
    model = StandardScaler(inputCol="numeric_features", outputCol="scaled", withMean=False, withStd=True).fit(df)
    return model.transform(df).select("trip_id", vector_to_array("scaled").alias("scaled"))
