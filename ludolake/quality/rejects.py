"""Quarantine and reject-reason reports for rows and files that fail to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.cleaning import SILVER_RULES, Outcome
from ludolake.concurrency import run_in_parallel
from ludolake.operators.rows import union_all
from ludolake.quality.reconcile import row_counts
from ludolake.schemas import DELIVERIES, RAW_TABLES
from ludolake.sources.datasets import Dataset, Source, open_source
from ludolake.sources.deliveries import parse_table_deliveries, validate_files
from ludolake.sources.lakehouse import Lakehouse
from ludolake.sources.tables import Namespace, Table


def quarantine_rejects(bronze: Dataset, silver: Namespace, table: str) -> Table:
    """Write raw rows rejected by the silver rules to ``<table>_rejected``, with their outcome."""
    outcomes_df = SILVER_RULES[table].judge(bronze.raw(table))
    target = silver.table(f"{table}_rejected")
    target.replace(outcomes_df.filter(F.col("outcome") != Outcome.PASSED.value))
    return target


def silver_reject_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine rejected rows from all tables and return raw row counts by table and outcome."""
    bronze = open_source(spark, source)
    silver = Lakehouse.for_results_of(spark, source).silver
    quarantine_tables = run_in_parallel(
        spark, lambda table: quarantine_rejects(bronze, silver, table), RAW_TABLES
    )
    rejected_counts_df = (
        union_all(
            quarantine.read().select(F.lit(table).alias("table_name"), "outcome")
            for table, quarantine in zip(RAW_TABLES, quarantine_tables, strict=True)
        )
        .groupBy("table_name", "outcome")
        .agg(F.count("*").alias("row_cnt"))
    )
    # Derive passed counts as total minus rejected to avoid evaluating the rules twice.
    passed_counts_df = (
        row_counts({table: bronze.raw(table) for table in RAW_TABLES})
        .union(rejected_counts_df.select("table_name", -F.col("row_cnt")))
        .groupBy("table_name")
        .agg(
            F.lit(Outcome.PASSED.value).alias("outcome"),
            F.sum("row_cnt").alias("row_cnt"),
        )
    )
    return rejected_counts_df.union(passed_counts_df.filter(F.col("row_cnt") > 0))


def csv_file_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each delivered file and report its status and first malformed record."""
    return validate_files(open_source(spark, source).raw(DELIVERIES))


def delivery_load_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """List each delivered value that would fail a silver load, with its file, record and column."""
    files_df = open_source(spark, source).raw(DELIVERIES)
    return union_all(
        rules.unreadable_values(
            parse_table_deliveries(files_df, table).withColumn(
                "target_table", F.lit(table)
            ),
            keep=["file_id", "record_no", "target_table"],
        )
        for table, rules in SILVER_RULES.items()
        if rules.can_fail_load
    )
