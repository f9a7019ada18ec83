"""Shared training and scoring helpers for the supervised models."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.operators.lineage import materialize
from ludolake.session import shuffle_partitions
from ludolake.sources.storage import scratch_path

_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase words, using character bigrams for scripts without spaces."""
    word = rf"[a-z[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]]++"
    pattern = rf"(?=({word}|[{_UNSPACED_SCRIPTS}]{{1,2}}+))(?:{word}|.)"
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 1)


def fit_and_reload(
    pipeline: Pipeline, train_df: DataFrame, path: str | None
) -> PipelineModel:
    """Fit the pipeline, save it to a new directory and reload it so scoring uses the saved model."""
    spark = train_df.sparkSession
    path = path or scratch_path(spark, "model")
    # Each task emits a model-sized partial aggregate, so the task count must not grow with the data.
    max_partitions = max(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    # Materialize first so coalesce doesn't also limit upstream parallelism.
    pipeline.fit(materialize(train_df).coalesce(max_partitions)).save(path)
    return PipelineModel.load(path)


def fit_binary(
    pipeline: Pipeline, train_df: DataFrame, path: str | None
) -> PipelineModel:
    """Train a binary classifier on the 0/1 column ``label``.

    If either class has no examples, fall back to a constant model that predicts the smoothed
    base rate of the positive class.
    """
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < positive_count < row_count:
        base_rate = (positive_count + 1) / (row_count + 2)
        statement = f"SELECT *, DOUBLE({base_rate}) AS base_rate FROM __THIS__"
        pipeline = Pipeline(stages=[SQLTransformer(statement=statement)])
    return fit_and_reload(pipeline, train_df, path)


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` predicted by a ``fit_binary`` model."""
    scored = model.transform(df)
    if "base_rate" in scored.columns:
        return scored.withColumnRenamed("base_rate", "probability")
    positive_prob = vector_to_array(F.col("probability"))[1]
    return scored.select(*df.columns, positive_prob.alias("probability"))
