"""Reconcile the silver layer against cleaned bronze data and reload tables that differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.cleaning import SILVER_RULES
from ludolake.concurrency import run_in_parallel
from ludolake.functions.measures import total
from ludolake.operators.rows import literal_rows
from ludolake.plans.silver import load_table
from ludolake.schemas import RAW_TABLES
from ludolake.sources.datasets import Dataset
from ludolake.sources.tables import Namespace

_REPORT_SCHEMA = (
    "table_name string, expected_rows bigint, stored_rows bigint, surplus_rows bigint, "
    "missing_rows bigint, repaired boolean"
)


def _count_differences(
    expected_df: DataFrame, stored_df: DataFrame
) -> tuple[int, int, int, int]:
    """Return the (expected, stored, surplus, missing) row counts, including duplicates."""
    # Shuffle only a hash of each row, so long text columns don't increase the shuffle size.
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(*expected_df.columns)), 256)).alias(
        "digest"
    )
    hashes_df = expected_df.select(row_hash, F.lit(False).alias("is_stored")).union(
        stored_df.select(row_hash, F.lit(True))
    )
    counts_df = hashes_df.groupBy("digest").agg(
        F.count_if(~F.col("is_stored")).alias("wanted"),
        F.count_if("is_stored").alias("found"),
    )
    count_diff = F.col("found") - F.col("wanted")
    diff_totals = [
        total(F.greatest(diff, F.lit(0))) for diff in (count_diff, -count_diff)
    ]
    return tuple(counts_df.agg(total("wanted"), total("found"), *diff_totals).first())


def repair_silver(bronze: Dataset, silver: Namespace) -> DataFrame:
    """Reload silver tables that differ from cleaned bronze data, and report on all eight tables.

    The comparison covers all columns and counts duplicates, so a repeated or partial append shows
    up as surplus or missing rows. Counts reflect the state before the repair. The expected data
    excludes rows that would fail a load and rows written to silver without going through bronze.
    """

    def repair_table(name: str) -> tuple:
        rules = SILVER_RULES[name]
        table = silver.table(name)
        table.create(rules.schema)
        expected_df = rules.clean(bronze.raw(name), on_unreadable="skip")
        *row_counts, surplus, missing = _count_differences(expected_df, table.read())
        if surplus or missing:
            load_table(bronze, silver, name, on_unreadable="skip")
        return name, *row_counts, surplus, missing, bool(surplus or missing)

    return literal_rows(
        silver.spark,
        run_in_parallel(silver.spark, repair_table, RAW_TABLES),
        _REPORT_SCHEMA,
    )
