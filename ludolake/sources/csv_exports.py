"""Read and write CSV exports: UTF-8, header row, comma-delimited, quotes escaped by doubling."""

from __future__ import annotations

from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludolake.functions.csv_text import has_unclosed_quote, split_fields
from ludolake.sources.csv_splits import RECORD_FRAGMENT_SCHEMA, Splits, pieces


def write_export(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files that ``read_export`` reads back losslessly."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        nullValue="",
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder into string columns, matched to ``schema`` by position.

    An unquoted empty field is null and a quoted one is an empty string. The read fails on an
    unclosed quote or a record with the wrong field count, including a blank line.

    Files of any size are read in parallel, even with multiline values. A line ends a record when
    the cumulative quote count is even, so a first pass computes the quote parity of each input
    split. After that, only records that span a split boundary are shuffled.
    """
    split_columns = [
        F.col(f"_metadata.file_{suffix}")
        for suffix in ("path", "block_start", "block_length")
    ]
    lines_df = spark.read.text(path, lineSep="\n").select(
        *split_columns,
        F.xxhash64(*split_columns).alias("split"),
        F.col("value").alias("line"),
        has_unclosed_quote(F.col("value")).alias("toggles"),
    )
    record = F.col("record")
    record_without_cr = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    validated_fields = F.when(
        F.size("fields") == len(schema), F.col("fields")
    ).otherwise(
        F.raise_error(
            F.concat(F.lit(f"A record without {len(schema)} fields in "), "file")
        )
    )
    return (
        _read_records(
            lines_df.select("split", "line", "toggles"), _find_split_offsets(lines_df)
        )
        .select("file", split_fields(record_without_cr).alias("fields"))
        .select(validated_fields.alias("fields"))
        .select(
            [
                F.col("fields")[index].alias(name)
                for index, name in enumerate(schema.names)
            ]
        )
    )


def _find_split_offsets(lines_df: DataFrame) -> Splits:
    """Find where each input split's first record starts.

    Collects one row per split to the driver, comparable in size to Spark's own scan plan.
    """
    toggle_counts_df = lines_df.groupBy("file_path", "file_block_start", "split").agg(
        F.count_if("toggles")
    )
    splits = {}
    for file_path, file_splits in groupby(
        sorted(toggle_counts_df.collect()), lambda row: row.file_path
    ):
        carryover_offset = None
        for _, split_offset, split_key, toggle_count in file_splits:
            splits[split_key] = file_path, split_offset, carryover_offset
            if toggle_count:
                carryover_offset = (
                    split_offset
                    if (toggle_count + (carryover_offset is not None)) % 2
                    else None
                )
        if carryover_offset is not None:
            raise ValueError(f"Unclosed quote in {file_path}")
    return splits


def _read_records(lines_df: DataFrame, splits: Splits) -> DataFrame:
    """Assemble lines into one row per CSV ``record`` with its ``file``, excluding headers."""
    records_df = lines_df.mapInArrow(
        partial(pieces, splits=splits, crossing=False), RECORD_FRAGMENT_SCHEMA
    ).drop("start")
    if any(carryover_offset is not None for _, _, carryover_offset in splits.values()):
        sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "record")))[
            "record"
        ]
        records_df = records_df.union(
            lines_df.mapInArrow(
                partial(pieces, splits=splits, crossing=True), RECORD_FRAGMENT_SCHEMA
            )
            .groupBy("file", "home")
            .agg(F.max("is_header"), F.array_join(sorted_fragments, "\n"))
        )
    return records_df.filter(~F.col("is_header"))
