"""Staging layer: string-typed tables refreshed from CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.concurrency import retry_once, run_in_parallel
from ludolake.operators.lineage import materialize
from ludolake.operators.rows import union_all
from ludolake.schemas import DELIVERIES, RAW_COLUMNS, RAW_TABLES, raw_schema
from ludolake.sources.csv_exports import read_export
from ludolake.sources.datasets import Source, open_source
from ludolake.sources.deliveries import parse_valid_files, to_table_rows
from ludolake.sources.lakehouse import Lakehouse
from ludolake.sources.storage import StoragePath
from ludolake.sources.tables import Namespace, Table


def create_staging(staging: Namespace) -> None:
    """Create the staging schema and its eight string-typed tables if they don't exist."""
    staging.create_tables({table: raw_schema(table) for table in RAW_TABLES})


def refresh_table(table: Table, csv_path: str) -> None:
    """Overwrite a staging table from a CSV export, retrying once on failure.

    Raises if the table or file is missing or a record is malformed, leaving existing rows intact.
    """
    table.require()
    if not StoragePath(table.spark, csv_path).exists():
        raise FileNotFoundError(f"CSV export not found: {csv_path}")
    schema = table.read().schema
    retry_once(
        lambda: table.overwrite(read_export(table.spark, csv_path, schema)), table.name
    )


def refresh_staging(
    staging: Namespace, csv_folder: str, file_names: Mapping[str, str] | None = None
) -> None:
    """Refresh all eight tables from a folder, after checking that every table and export exists.

    Each table reads ``<table>.csv`` unless ``file_names`` maps it to another relative path.
    """
    relative_paths = {
        **{table: f"{table}.csv" for table in RAW_TABLES},
        **(file_names or {}),
    }
    paths = {table: f"{csv_folder}/{name}" for table, name in relative_paths.items()}
    for table, path in paths.items():
        staging.table(table).require()
        if not StoragePath(staging.spark, path).exists():
            raise FileNotFoundError(f"CSV export not found: {path}")
    run_in_parallel(
        staging.spark,
        lambda table: refresh_table(staging.table(table), paths[table]),
        paths,
    )


def load_deliveries(files_df: DataFrame, staging: Namespace) -> dict[str, Table]:
    """Write records from valid files to one ``<table>_delivered`` table per target."""
    records_df = materialize(parse_valid_files(files_df), partition_by="target_table")
    targets = {table: staging.table(f"{table}_delivered") for table in RAW_TABLES}
    run_in_parallel(
        staging.spark,
        lambda t: targets[t].replace(to_table_rows(records_df, t)),
        targets,
    )
    return targets


def csv_delivery_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load delivered files, all-or-nothing per file, and return the loaded records."""
    files_df = open_source(spark, source).raw(DELIVERIES)
    targets = load_deliveries(files_df, Lakehouse.for_results_of(spark, source).staging)
    return union_all(
        target.read().select(
            "file_id",
            "record_no",
            F.lit(table).alias("target_table"),
            F.array(*RAW_COLUMNS[table]).alias("fields"),
        )
        for table, target in targets.items()
    )
