"""Resumable end-to-end runs of the medallion pipeline."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.concurrency import run_in_parallel
from ludolake.operators.rows import literal_rows, union_all
from ludolake.plans.bronze import load_from_staging
from ludolake.plans.gold import MART_STAGES, MARTS, load_mart, mart_figures
from ludolake.plans.silver import load_table
from ludolake.plans.staging import create_staging, refresh_staging
from ludolake.quality.reconcile import row_counts
from ludolake.schemas import RAW_TABLES
from ludolake.sources.datasets import Dataset
from ludolake.sources.journal import Journal
from ludolake.sources.lakehouse import LAYERS, Lakehouse

_REFINED_LAYERS = ("silver", "gold")


def _get_layer_tables(layer: str) -> tuple[str, ...]:
    return tuple(mart.name for mart in MARTS) if layer == "gold" else RAW_TABLES


def _step_name(layer: str, table: str) -> str:
    return f"{layer}.{table}"


def build_silver_and_gold(
    lake: Lakehouse, journal: Journal, bronze: Dataset | None = None
) -> None:
    """Build silver and then gold, skipping loads that the journal records as completed.

    An interrupted load commits nothing, so it is safe to retry and downstream loads never read
    partial output. Raw data is read from the lakehouse unless ``bronze`` is provided.
    """
    bronze = bronze or lake
    stages = [
        {
            _step_name("silver", t): partial(load_table, bronze, lake.silver, t)
            for t in RAW_TABLES
        }
    ]
    stages += [
        {
            _step_name("gold", mart.name): partial(load_mart, lake, lake.gold, mart)
            for mart in stage
        }
        for stage in MART_STAGES
    ]
    for loads in stages:
        run_in_parallel(lake.spark, lambda load: journal.run_once(*load), loads.items())


def run_from_csv(
    lake: Lakehouse,
    csv_folder: str,
    run_id: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> None:
    """Build all four layers from the CSV exports, stopping at the first layer that fails.

    Pass the ``run_id`` of an interrupted run to resume it.
    """
    journal = lake.journal(run_id or uuid.uuid4().hex)
    create_staging(lake.staging)
    journal.run_once(
        "staging", partial(refresh_staging, lake.staging, csv_folder, file_names)
    )
    journal.run_once("bronze", partial(load_from_staging, lake.staging, lake.bronze))
    build_silver_and_gold(lake, journal)


def stored_row_counts(lake: Lakehouse, layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """Return the row count of every table in the given layers."""
    return union_all(
        row_counts(
            {t: getattr(lake, layer).table(t).read() for t in _get_layer_tables(layer)}
        ).select(F.lit(layer).alias("layer"), "*")
        for layer in layers
    )


def changes_since(
    previous_counts: DataFrame, lake: Lakehouse, layers: tuple[str, ...] = LAYERS
) -> DataFrame:
    """Compare earlier ``stored_row_counts`` with current counts and add current mart metrics."""
    return (
        previous_counts.withColumnRenamed("row_cnt", "rows_before")
        .join(stored_row_counts(lake, layers), ["layer", "table_name"])
        .withColumnRenamed("row_cnt", "rows_after")
        .join(mart_figures(lake.gold), "table_name", "left")
        .select(
            "layer",
            "table_name",
            "rows_before",
            "rows_after",
            "reviews_cnt",
            "mean_rate",
        )
    )


def run_report(lake: Lakehouse, journal: Journal) -> DataFrame:
    """Return each silver and gold table's row count and its load attempts in the journal's run."""
    attempts = literal_rows(
        lake.spark,
        (
            (layer, table, journal.attempts(_step_name(layer, table)))
            for layer in _REFINED_LAYERS
            for table in _get_layer_tables(layer)
        ),
        "layer string, table_name string, attempts int",
    )
    return stored_row_counts(lake, _REFINED_LAYERS).join(
        attempts, ["layer", "table_name"]
    )
