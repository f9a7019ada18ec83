"""Reports on the games that players own."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.analytics.entities import (
    get_game_genres,
    get_id_keyed_reviews,
    explode_libraries,
    get_ownership,
)
from ludolake.functions.measures import total
from ludolake.operators.cooccurrence import count_cooccurrences
from ludolake.operators.itemsets import frequent_pairs_and_triples
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.ordered import running_sum
from ludolake.operators.rows import union_all
from ludolake.plans.marts import player_countries
from ludolake.sources.datasets import Source, open_source


def game_ownership(spark: SparkSession, source: Source) -> DataFrame:
    """Count each owned game's owners and how many of them reviewed it."""
    data = open_source(spark, source)
    player_game_flags = union_all(
        [
            explode_libraries(data).withColumn("owns", F.lit(True)),
            get_id_keyed_reviews(data).select(
                "playerid", "gameid", F.lit(True).alias("reviewed")
            ),
        ]
    )
    players_cnt = (
        data.cleaned("purchased_games").agg(F.count_distinct("playerid")).scalar()
    )
    owners_cnt = F.col("owners_cnt")
    reviewing_owners_cnt = F.col("reviewing_owners_cnt")
    return (
        player_game_flags.groupBy("gameid", "playerid")
        .agg(F.max("owns").alias("owns"), F.max("reviewed").alias("reviewed"))
        .filter("owns")
        .groupBy("gameid")
        .agg(
            F.count("*").alias("owners_cnt"),
            F.count("reviewed").alias("reviewing_owners_cnt"),
        )
        .select(
            "gameid",
            owners_cnt,
            (owners_cnt / players_cnt).alias("owner_share"),
            reviewing_owners_cnt,
            (reviewing_owners_cnt / owners_cnt).alias("review_rate"),
        )
    )


def player_library_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each player's library value at the latest prices and rank all players by it."""
    data = open_source(spark, source)
    ownership = data.cleaned("purchased_games").select(
        "playerid", F.explode_outer("library").alias("gameid")
    )
    prices_in_cents = data.cleaned("game_prices").select(
        "gameid", F.round(F.col("usd") * 100).cast("bigint").alias("cents")
    )
    library_values = materialize(
        lookup(ownership.distinct(), prices_in_cents, "gameid", "left")
        .groupBy("playerid")
        .agg(
            F.count("gameid").alias("games_cnt"),
            F.count("cents").alias("priced_cnt"),
            total("cents").alias("value_cents"),
        )
    )
    ranks = running_sum(
        library_values.groupBy("value_cents").count(),
        [F.desc("value_cents")],
        "count",
        "at_least",
    ).select(
        "value_cents", (F.col("at_least") - F.col("count") + 1).alias("value_rank")
    )
    return lookup(library_values, ranks, "value_cents").select(
        *library_values.columns, "value_rank"
    )


def games_owned_together(
    spark: SparkSession, source: Source, count: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each game's nearest neighbours by Jaccard similarity of their owner sets."""
    ownership = materialize(get_ownership(open_source(spark, source)))
    return count_cooccurrences(ownership, min_shared, best=count).select(
        F.col("item").alias("gameid"),
        F.col("other").alias("other_gameid"),
        F.col("shared").alias("shared_owners"),
        "jaccard",
        F.col("rank").alias("neighbor_rank"),
    )


def frequent_game_bundles(
    spark: SparkSession, source: Source, min_owners: int = 5, min_percent: float = 1
) -> DataFrame:
    """Find bundle candidates: frequent itemsets of two or three games in player libraries."""
    ownership = materialize(get_ownership(open_source(spark, source)))
    players_cnt = ownership.select("playerid").distinct().count()
    min_support = max(min_owners, math.ceil(players_cnt * min_percent / 100))
    expected_share = F.aggregate(
        "item_baskets",
        F.lit(1.0),
        lambda acc, owners_cnt: acc * (owners_cnt / players_cnt),
    )
    return frequent_pairs_and_triples(ownership, min_support).select(
        F.array_join("items", ",").alias("bundle"),
        F.size("items").alias("games_cnt"),
        F.col("baskets").alias("owners_cnt"),
        (F.col("baskets") / players_cnt / expected_share).alias("lift"),
    )


def country_genre_preference(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each genre's share of owned games per country and its lift over the global share."""
    data = open_source(spark, source)
    # A null genre marks the all-genres subtotal, so the same aggregation yields the denominators.
    genre_or_subtotal = F.explode(F.array("genre", F.lit(None))).alias("genre")
    game_genres = get_game_genres(data).select("gameid", genre_or_subtotal).distinct()
    player_genre_counts = (
        lookup(get_ownership(data), game_genres, "gameid")
        .groupBy("playerid", "genre")
        .count()
    )
    country_genre_counts = materialize(
        lookup(
            player_genre_counts, player_countries(data.cleaned("players")), "playerid"
        )
        .groupBy("country", "genre")
        .agg(F.sum("count").alias("holdings_cnt"), F.count("*").alias("owners_cnt"))
    )
    country_totals = country_genre_counts.filter(F.isnull("genre")).select(
        "country", F.col("holdings_cnt").alias("in_country")
    )
    genre_totals = country_genre_counts.groupBy("genre").agg(
        F.sum("holdings_cnt").alias("in_genre")
    )
    genre_share = F.col("holdings_cnt") / F.col("in_country")
    overall_share = F.col("in_genre") / country_totals.agg(F.sum("in_country")).scalar()
    return lookup(
        lookup(country_genre_counts, country_totals, "country"), genre_totals, "genre"
    ).select(
        *country_genre_counts.columns,
        genre_share.alias("genre_share"),
        (genre_share / overall_share).alias("lift"),
    )
