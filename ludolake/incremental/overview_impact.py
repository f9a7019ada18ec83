"""Preview the impact of delivered files on the overview mart before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.cleaning import SILVER_RULES
from ludolake.cleaning.tables import GAME_PRICES
from ludolake.operators.lineage import materialize
from ludolake.operators.rows import union_all
from ludolake.plans.gold import MARKET_OVERVIEW
from ludolake.schemas import DELIVERIES
from ludolake.sources.datasets import Dataset, Source, open_source
from ludolake.sources.deliveries import (
    parse_valid_files,
    to_table_rows,
    deduplicate_deliveries,
)


def _union_delivered_records(
    dataset: Dataset, records: DataFrame, table: str
) -> DataFrame:
    """Return a silver table as it would be after loading the delivered records."""
    rules = SILVER_RULES[table]
    delivered_df = rules.loadable_rows(to_table_rows(records, table))
    if rules is GAME_PRICES:
        # Rebuild from raw: silver drops the crawl dates needed to pick the latest price.
        return rules.clean(
            union_all([dataset.raw(table), delivered_df]), on_unreadable="skip"
        )
    return union_all(
        [dataset.cleaned(table), rules.clean(delivered_df, on_unreadable="skip")]
    )


def _aggregate_overview_by_game(
    silver_tables: list[DataFrame], alias: str
) -> DataFrame:
    review_count = F.sum("reviews_total_cnt")
    metrics = F.struct(
        F.max("price_usd").alias("price"),
        review_count.alias("reviews"),
        (F.sum("reviews_positive_cnt") / review_count).alias("rate"),
    )
    return (
        MARKET_OVERVIEW.compute(*silver_tables)
        .groupBy("gameid")
        .agg(metrics.alias(alias))
    )


def overview_delivery_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the games that the deliveries would add, remove or change in the mart.

    Each row has the price, review count and positive review rate before and after. A jump in the
    count indicates a duplicate listing. As in the actual load, duplicate files count once and
    unparseable records are skipped.
    """
    dataset = open_source(spark, source)
    tables = MARKET_OVERVIEW.silver_tables
    files = dataset.raw(DELIVERIES).filter(F.col("target_table").isin(*tables))
    unique_files = files.join(deduplicate_deliveries(files), "file_id", "left_semi")
    records = materialize(parse_valid_files(unique_files), partition_by="target_table")
    before_df = _aggregate_overview_by_game(
        [dataset.cleaned(table) for table in tables], "before"
    )
    after_df = _aggregate_overview_by_game(
        [_union_delivered_records(dataset, records, table) for table in tables], "after"
    )

    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    metric_columns = [
        F.col(side)[metric].alias(f"{metric}_{side}")
        for metric in ("price", "reviews", "rate")
        for side in ("before", "after")
    ]
    return (
        before_df.join(after_df, "gameid", "full")
        .filter(~before.eqNullSafe(after))
        .select("gameid", change_type.alias("change_type"), *metric_columns)
    )
