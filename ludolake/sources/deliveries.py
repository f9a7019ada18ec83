"""Validate and parse delivered CSV files, stored as one row per file in the landing table.

Each file is accepted or rejected as a whole. Its content is a single column value, so validation
runs per row and needs no grouping by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions import csv_text
from ludolake.operators.rows import repartition_if_small
from ludolake.schemas import RAW_COLUMNS, RAW_TABLES

# Deduplication key: deliveries that match on these columns are the same file.
FILE_KEY_COLUMNS = ["target_table", "file_name", "digest"]


def deduplicate_deliveries(files_df: DataFrame) -> DataFrame:
    """Return the ``FILE_KEY_COLUMNS`` and earliest ``file_id`` of each distinct file."""
    hashed_df = files_df.withColumn("digest", F.sha2("content", 256))
    return hashed_df.groupBy(FILE_KEY_COLUMNS).agg(F.min("file_id").alias("file_id"))


def _first_bad_record(field_counts: Column) -> Column:
    """Return the number of the first data record with the wrong field count, or -1 if none."""
    expected_count = F.coalesce(
        *(
            F.when(F.col("target_table") == t, len(columns))
            for t, columns in RAW_COLUMNS.items()
        )
    )
    mismatches = F.transform(
        field_counts, lambda count, index: (index > 0) & (count != expected_count)
    )
    return (F.array_position(mismatches, True) - 1).cast("int")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate each file and return its ``status``, ``record_cnt`` and ``first_bad_record``."""
    content = F.col("content")
    file_error = F.when(
        ~F.col("target_table").isin(*RAW_TABLES), "unknown_target"
    ).when(csv_text.has_unclosed_quote(content), "unclosed_quote")
    checks_df = (
        repartition_if_small(files_df)
        .withColumn("unusable", file_error)
        .withColumn(
            "widths",
            F.when(F.isnull("unusable"), csv_text.count_fields_per_record(content)),
        )
        .withColumn("record_cnt", F.array_size("widths") - 1)
        .withColumn("misfit", _first_bad_record(F.col("widths")))
    )
    has_bad_record = F.col("misfit") > 0
    status = (
        F.when(has_bad_record, "wrong_field_count")
        .when(F.col("record_cnt") == 0, "no_records")
        .otherwise("ok")
    )
    return checks_df.select(
        "file_id",
        "target_table",
        F.coalesce("unusable", status).alias("status"),
        "record_cnt",
        F.when(has_bad_record, F.col("misfit")).alias("first_bad_record"),
    )


def parse_valid_files(files_df: DataFrame) -> DataFrame:
    """Parse well-formed files into one row of ``fields`` per data record, numbered from 1."""
    content = F.col("content")
    known_target_df = repartition_if_small(
        files_df.filter(F.col("target_table").isin(*RAW_TABLES))
    )
    is_well_formed = ~csv_text.has_unclosed_quote(content) & (
        _first_bad_record(csv_text.count_fields_per_record(content)) < 0
    )
    # Split fields inside the generator. Otherwise, predicate pushdown would re-evaluate the split
    # for every downstream column filter.
    records = F.transform(csv_text.split_records(content), csv_text.split_fields)
    return (
        known_target_df.select(
            "file_id",
            "target_table",
            F.posexplode(F.when(is_well_formed, records)).alias("record_no", "fields"),
        )
        .filter(F.col("record_no") > 0)
        .select("file_id", "record_no", "target_table", "fields")
    )


def to_table_rows(records_df: DataFrame, table: str) -> DataFrame:
    """Select the records for ``table`` as ``file_id``, ``record_no`` and its raw columns."""
    columns = [
        F.get("fields", i).alias(name) for i, name in enumerate(RAW_COLUMNS[table])
    ]
    return records_df.filter(F.col("target_table") == table).select(
        "file_id", "record_no", *columns
    )


def parse_table_deliveries(files_df: DataFrame, table: str) -> DataFrame:
    """Return the rows of valid files for ``table``. Files for other tables are not parsed."""
    return to_table_rows(parse_valid_files(files_df), table)
