"""DataFrame helpers for unions, exploding arrays, top-N per group and repartitioning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ludolake.sources.storage import StoragePath

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def literal_rows(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column (default: all), allowing predicate pushdown.

    Unlike ``dropna``, this filter is pushed down to the scan.
    """
    return df.where(
        " AND ".join(f"`{column}` IS NOT NULL" for column in columns or df.columns)
    )


def explode_non_null(
    df: DataFrame, array_col: Column | str, output_col: str, *keep_cols: Column | str
) -> DataFrame:
    """Select ``keep_cols`` and explode an array, dropping nulls but keeping duplicates."""
    # A plain explode makes Spark add a filter on the array size, which parses the array again.
    return df.select(*keep_cols, F.explode_outer(array_col).alias(output_col)).where(
        F.col(output_col).isNotNull()
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so even a heavily skewed group shuffles at
    most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values."""
    descending_order = [F.desc(column) for column in order_by]
    return top_per_group(df, keys, descending_order, 1, "_position").drop("_position")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input with few files across all cores before expensive per-row work.

    Input that is already large enough to use every core is not shuffled.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(files) >= num_cores:
        return df
    total_bytes = sum(
        size
        for file in files
        for _, size in StoragePath(spark, unquote(file)).data_files()
    )
    return (
        df.repartition(num_cores) if total_bytes < num_cores * _ROW_GROUP_BYTES else df
    )
