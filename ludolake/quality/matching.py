"""Audits of cross-source matching by name and id, and of overview mart coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.analytics.entities import get_id_keyed_reviews
from ludolake.functions.text import folded, name_key
from ludolake.operators.edit_distance import nearest_within_two_edits
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.rows import union_all
from ludolake.sources.datasets import Source, open_source

NAME_KEYED_TABLES = ("reviews_m", "games_description")

# Name matching rules, from strictest to most lenient.
_NAME_RULES = {
    "exact_games": F.col,
    "trimmed_games": folded,
    "collapsed_games": name_key,
}


def _explode_name_keys() -> Column:
    join_keys = F.array(*(normalize("game_name") for normalize in _NAME_RULES.values()))
    return F.posexplode(join_keys).alias("rule", "key")


def name_match_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the games matched under each rule for every game name in reviews and store pages."""
    dataset = open_source(spark, source)
    names_df = (
        union_all(
            dataset.cleaned(table).select(F.lit(table).alias("source"), "game_name")
            for table in NAME_KEYED_TABLES
        )
        .groupBy("source", "game_name")
        .agg(F.count("*").alias("row_cnt"))
    )
    game_counts_df = (
        dataset.cleaned("games_list")
        .select("gameid", _explode_name_keys())
        .groupBy("rule", "key")
        .agg(F.count_distinct("gameid").alias("games"))
    )
    match_counts = [
        F.coalesce(
            F.max(F.when(F.col("rule") == rule, F.col("games"))), F.lit(0)
        ).alias(column)
        for rule, column in enumerate(_NAME_RULES)
    ]
    num_matches = F.col("collapsed_games")
    return (
        lookup(
            names_df.select("*", _explode_name_keys()),
            game_counts_df,
            ["rule", "key"],
            "left",
        )
        .groupBy(*names_df.columns)
        .agg(*match_counts)
        .withColumn(
            "status",
            F.when(num_matches == 0, "unmatched")
            .when(num_matches == 1, "matched")
            .otherwise("ambiguous"),
        )
    )


def fuzzy_title_match(spark: SparkSession, source: Source) -> DataFrame:
    """Find the closest game within edit distance 2, if any, for each unmatched name in reviews."""
    dataset = open_source(spark, source)
    join_key = name_key("game_name")
    titles_df = materialize(
        dataset.cleaned("games_list")
        .groupBy(join_key.alias("title"))
        .agg(F.min("gameid").alias("id"))
    )
    unmatched_df = materialize(
        dataset.cleaned("reviews_m")
        .groupBy(join_key.alias("name_key"))
        .agg(F.count("*").alias("reviews_cnt"))
        .join(titles_df, F.col("name_key") == F.col("title"), "left_anti")
    )
    nearest_df = nearest_within_two_edits(unmatched_df.select("name_key"), titles_df)
    matches_df = nearest_df.toDF("name_key", "edit_distance", "gameid")
    return unmatched_df.join(matches_df, "name_key", "left").select(
        "name_key", "reviews_cnt", "gameid", "edit_distance"
    )


def overview_coverage_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Report each reviewed game's exclusion reason or per-review fan-out in the overview mart."""
    dataset = open_source(spark, source)
    combined_df = union_all(
        [
            dataset.cleaned("reviews_l").select("gameid", F.lit(True).alias("review")),
            dataset.raw("games_list").select("gameid", F.lit(True).alias("listing")),
            dataset.cleaned("games_list").select(
                "gameid", F.lit(True).alias("kept"), "release_date"
            ),
            dataset.cleaned("game_prices"),
        ]
    )
    dated_count = F.count("release_date")
    exclusion_reason = (
        F.when(F.count("listing") == 0, "unlisted")
        .when(F.count("kept") == 0, "rejected_listing")
        .when(dated_count == 0, "no_release_date")
        .when(F.count("usd") == 0, "no_price")
    )
    return (
        combined_df.groupBy("gameid")
        .agg(
            F.count("review").alias("reviews_cnt"),
            F.coalesce(exclusion_reason, F.lit("included")).alias("status"),
            F.when(exclusion_reason.isNull(), dated_count * dated_count)
            .otherwise(0)
            .alias("times_counted"),
        )
        .filter(F.col("reviews_cnt") > 0)
    )


def cross_source_review_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count authors per game in one or both id-keyed review tables, and those whose dates match."""

    def first_review_date(table: str) -> Column:
        return F.min(F.when(F.col("source") == table, F.col("posted_date")))

    large_date = F.col("large")
    small_date = F.col("small")
    return (
        get_id_keyed_reviews(open_source(spark, source))
        .groupBy("gameid", "playerid")
        .agg(
            first_review_date("reviews_l").alias("large"),
            first_review_date("reviews_s").alias("small"),
        )
        .groupBy("gameid")
        .agg(
            F.count_if(small_date.isNull()).alias("only_large_cnt"),
            F.count_if(large_date.isNull()).alias("only_small_cnt"),
            F.count_if(large_date.isNotNull() & small_date.isNotNull()).alias(
                "both_cnt"
            ),
            F.count_if(large_date == small_date).alias("same_date_cnt"),
        )
    )
