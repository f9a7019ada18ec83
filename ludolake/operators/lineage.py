"""Lineage truncation that is resilient to executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ludolake.sources.storage import StoragePath, scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _claim_scratch_folder(spark: SparkSession) -> StoragePath:
    return StoragePath(spark, scratch_path(spark, "step")).claim()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the DataFrame to the shared checkpoint directory and read it back.

    Uses Parquet rather than an RDD checkpoint, so downstream steps benefit from column pruning
    and Spark selects join strategies based on the actual data size.
    """
    return _write_and_reload(
        rows, scratch_path(rows.sparkSession, "step"), partition_by
    )


def materialize_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result and then deleting the previous one."""
    previous_folder = None
    for step in steps:
        folder = _claim_scratch_folder(rows.sparkSession)
        rows = _write_and_reload(step(rows), folder.uri)
        if previous_folder:
            previous_folder.delete_if_own()
        previous_folder = folder
    return rows


def materialize_with_total(rows: DataFrame, total: Column) -> tuple[DataFrame, float]:
    """Materialize the DataFrame and compute a count or sum (0 if empty) in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, total.alias("total")))
    return materialized_df, observation.get.get("total") or 0


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily materialize a large DataFrame, deleting its files when the context exits."""
    folder = _claim_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_reload(rows, folder.uri)
    finally:
        folder.delete_if_own()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up each step's shuffle files as soon as its result is written."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
