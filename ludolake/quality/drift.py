"""Data drift detection between delivered records and stored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.functions.measures import total
from ludolake.operators.rows import literal_rows, union_all
from ludolake.schemas import DELIVERIES, RAW_COLUMNS
from ludolake.sources.datasets import Source, open_source
from ludolake.sources.deliveries import parse_valid_files

# Format patterns (shapes) for raw values. The first match applies, with "text" as the fallback.
# Length limits distinguish counts and game ids from epochs and player ids, and names from free text.
SHAPES = {
    "integer": r"\A[+-]?\d{1,8}+\z",
    "long integer": r"\A[+-]?\d{9,13}+\z",
    "very long integer": r"\A[+-]?\d++\z",
    "decimal": r"\A[+-]?[\d,]*+\.?\d*+\z",
    "date": r"\A\d{4}-\d\d?-\d\d?",
    "list": r"\A\[",
    "word": r"\A[^ ]{1,40}+\z",
    "phrase": r"(?s)\A.{1,60}+\z",
}
# Conventional population stability index (PSI) threshold for significant drift.
MAX_STABLE_INDEX = 0.25


def _classify_shape(value: Column) -> Column:
    shape = F.when(value.isNull(), "null").when(value == "", "empty")
    for name, pattern in SHAPES.items():
        shape = shape.when(value.rlike(pattern), name)
    return shape.otherwise("text")


def _count_shapes(records_df: DataFrame, count_col: str) -> DataFrame:
    return (
        records_df.select(
            "target_table", F.posexplode("fields").alias("position", "value")
        )
        .groupBy(
            "target_table", "position", _classify_shape(F.col("value")).alias("shape")
        )
        .agg(F.count("*").alias(count_col))
    )


def delivery_drift_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure format drift between delivered and stored values for each column, using PSI.

    Files are loaded by position, so swapped columns or a new date format pass every other check.
    ``grown_shape`` is the format whose proportion increased most. Columns are excluded unless they
    have both stored and delivered rows.
    """
    dataset = open_source(spark, source)
    stored_df = union_all(
        dataset.raw(table).select(
            F.lit(table).alias("target_table"), F.array(*names).alias("fields")
        )
        for table, names in RAW_COLUMNS.items()
    )
    sides = {
        "stored": stored_df,
        "delivered": parse_valid_files(dataset.raw(DELIVERIES)),
    }
    column_window = Window.partitionBy("target_table", "position")

    def smoothed_proportion(side: str) -> Column:
        # Additive smoothing keeps the logarithm finite when a format is missing from one side.
        return (F.col(side) + 0.5) / F.sum(F.col(side) + 0.5).over(column_window)

    proportion_delta = F.col("after") - F.col("before")
    psi = F.sum(proportion_delta * F.log(F.col("after") / F.col("before")))
    drift_df = (
        union_all(_count_shapes(records_df, side) for side, records_df in sides.items())
        .groupBy("target_table", "position", "shape")
        .agg(*(total(side).alias(side) for side in sides))
        .withColumns(
            {
                "before": smoothed_proportion("stored"),
                "after": smoothed_proportion("delivered"),
            }
        )
        .groupBy(F.col("target_table").alias("table_name"), "position")
        .agg(
            *(F.sum(side).alias(f"{side}_cnt") for side in sides),
            F.max(F.struct(proportion_delta, "shape"))["shape"].alias("grown_shape"),
            psi.alias("stability_index"),
            (psi > MAX_STABLE_INDEX).alias("drifted"),
        )
        .filter("stored_cnt > 0 AND delivered_cnt > 0")
    )
    columns_df = literal_rows(
        spark,
        (
            (table, *entry)
            for table, names in RAW_COLUMNS.items()
            for entry in enumerate(names)
        ),
        "table_name string, position int, column_name string",
    )
    return columns_df.join(drift_df, ["table_name", "position"]).drop("position")
