"""The silver layer: cleaned, typed tables.

Loads overwrite the target table unless ``append`` is set, so reruns are idempotent. By default,
a load that encounters an unparseable value fails and leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.cleaning import SILVER_RULES, OnUnreadable
from ludolake.concurrency import run_in_parallel
from ludolake.quality.reconcile import row_counts
from ludolake.schemas import RAW_TABLES
from ludolake.sources.datasets import Dataset, Source, open_source
from ludolake.sources.lakehouse import Lakehouse
from ludolake.sources.monthly import resolve_target_table
from ludolake.sources.tables import Namespace, Table


def load_table(
    bronze: Dataset,
    silver: Namespace,
    table: str,
    *,
    append: bool = False,
    on_unreadable: OnUnreadable = "fail",
) -> Table:
    """Clean a raw table and load it into the silver table of the same name, created if missing."""
    rules = SILVER_RULES[table]
    cleaned_df = rules.clean(bronze.raw(table), on_unreadable=on_unreadable)
    target = resolve_target_table(silver, table)
    target.load(cleaned_df, rules.schema, append=append)
    return target


def build_silver(
    bronze: Dataset,
    silver: Namespace,
    tables: Sequence[str] = RAW_TABLES,
    *,
    append: bool = False,
    on_unreadable: OnUnreadable = "fail",
) -> None:
    """Load the silver tables. The first failure stops the run, but completed loads are kept."""
    run_in_parallel(
        silver.spark,
        lambda t: load_table(
            bronze, silver, t, append=append, on_unreadable=on_unreadable
        ),
        tables,
    )


def silver_layer_build(spark: SparkSession, source: Source) -> DataFrame:
    """Build the silver layer and return the input, output and removed row counts per table."""
    bronze = open_source(spark, source)
    lake = Lakehouse.for_results_of(spark, source)
    build_silver(bronze, lake.silver)
    bronze_counts = row_counts(
        {table: bronze.raw(table) for table in RAW_TABLES}, "bronze_rows"
    )
    silver_counts = row_counts(
        {table: lake.cleaned(table) for table in RAW_TABLES}, "silver_rows"
    )
    return bronze_counts.join(silver_counts, "table_name").withColumn(
        "removed_rows", F.col("bronze_rows") - F.col("silver_rows")
    )


def _load_and_read(spark: SparkSession, source: Source, table: str) -> DataFrame:
    silver = Lakehouse.for_results_of(spark, source).silver
    return load_table(open_source(spark, source), silver, table).read()


def silver_games_list(spark: SparkSession, source: Source) -> DataFrame:
    """Load the game catalogue, with genres as an array and a parsed release date."""
    return _load_and_read(spark, source, "games_list")


def silver_players(spark: SparkSession, source: Source) -> DataFrame:
    """Load the player accounts that have an id and a country."""
    return _load_and_read(spark, source, "players")


def silver_game_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Load each game's USD price from its latest crawl date, breaking ties by highest price."""
    return _load_and_read(spark, source, "game_prices")


def silver_purchased_games(spark: SparkSession, source: Source) -> DataFrame:
    """Load the players' libraries as arrays of game ids."""
    return _load_and_read(spark, source, "purchased_games")


def silver_reviews_s(spark: SparkSession, source: Source) -> DataFrame:
    """Load the small review dataset, with integer ids and a parsed date."""
    return _load_and_read(spark, source, "reviews_s")


def silver_reviews_m(spark: SparkSession, source: Source) -> DataFrame:
    """Load the name-keyed review dataset, dropping vote outliers and unknown recommendations."""
    return _load_and_read(spark, source, "reviews_m")


def silver_games_description(spark: SparkSession, source: Source) -> DataFrame:
    """Load the store pages, stripping the heading and parsing the genres and release date."""
    return _load_and_read(spark, source, "games_description")


def silver_reviews_l(spark: SparkSession, source: Source) -> DataFrame:
    """Load the large review dataset in one pass, dropping incomplete rows and vote outliers."""
    return _load_and_read(spark, source, "reviews_l")
