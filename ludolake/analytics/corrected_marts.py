"""Corrected versions of the overview and genre marts.

The stored marts double-count reviews for duplicate listings, mix playtime units and report review
counts as player counts. These versions count each review once, convert playtime to hours and
count distinct players.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.analytics.entities import get_priced_games, get_unambiguous_names
from ludolake.functions.measures import (
    minutes_to_hours,
    sum_columns,
    recommendation_counts,
)
from ludolake.functions.text import name_key
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.rows import drop_nulls, explode_non_null, union_all
from ludolake.operators.tags import count_members_per_tag
from ludolake.plans.marts import REVIEW_TOTALS, review_totals
from ludolake.sources.datasets import Dataset, Source, open_source


def _totals_by_game_and_player(data: Dataset) -> DataFrame:
    """Aggregate review totals by game and player. Name-keyed reviews have a null ``playerid``."""
    totals_by_id = (
        data.cleaned("reviews_l")
        .groupBy("gameid", "playerid")
        .agg(*recommendation_counts(), F.sum(minutes_to_hours()).alias("hours"))
    )
    totals_by_name = review_totals(
        data.cleaned("reviews_m"),
        name_key("game_name").alias("name"),
        F.col("hours_played"),
    )
    return union_all(
        [
            totals_by_id,
            totals_by_name.join(get_unambiguous_names(data), "name").drop("name"),
        ]
    )


def _review_measures() -> list[Column]:
    return [
        F.col("reviews_cnt").alias("reviews_total_cnt"),
        (F.col("positive_cnt") / F.col("reviews_cnt")).alias("recommendation_rate"),
        (F.col("hours") / F.col("reviews_cnt")).alias("avg_hours_played"),
    ]


def overview_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per priced, reviewed game, with corrected review and player counts."""
    data = open_source(spark, source)
    return (
        _totals_by_game_and_player(data)
        .groupBy("gameid")
        .agg(*sum_columns(*REVIEW_TOTALS), F.count("playerid").alias("players_cnt"))
        .join(get_priced_games(data), "gameid")
        .select("gameid", "game_name", "price_usd", *_review_measures(), "players_cnt")
    )


def _resolve_game_genres(data: Dataset) -> DataFrame:
    """Return each game's distinct genres from the store pages that match its names.

    Listings with no matching page fall back to their own genres.
    """
    normalized_name = name_key("game_name").alias("name")
    listings = data.cleaned("games_list").select("gameid", "genres", normalized_name)
    pages = data.cleaned("games_description").select("genres", normalized_name)
    page_genres = lookup(
        listings.select("gameid", "name").distinct(),
        explode_non_null(pages, "genres", "genre", "name").distinct(),
        "name",
    )
    unmatched_listings = lookup(
        listings, pages.select("name").distinct(), "name", "left_anti"
    )
    listing_genres = explode_non_null(unmatched_listings, "genres", "genre", "gameid")
    return listing_genres.union(page_genres.select("gameid", "genre")).distinct()


def genre_performance_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate metrics by genre, counting each game and each player once per genre."""
    data = open_source(spark, source)
    totals = materialize(_totals_by_game_and_player(data))
    game_genres = materialize(
        lookup(_resolve_game_genres(data), data.cleaned("game_prices"), "gameid")
    )
    players_per_genre = count_members_per_tag(
        drop_nulls(totals.select("gameid", "playerid")),
        game_genres.select("gameid", "genre"),
    )
    players_cnt = F.coalesce("count", F.lit(0)).alias("players_cnt")
    return (
        lookup(
            game_genres,
            totals.groupBy("gameid").agg(*sum_columns(*REVIEW_TOTALS)),
            "gameid",
        )
        .groupBy("genre")
        .agg(
            F.count("*").alias("games_cnt"),
            F.avg("usd").alias("avg_price"),
            *sum_columns(*REVIEW_TOTALS),
        )
        .join(players_per_genre.withColumnRenamed("tag", "genre"), "genre", "left")
        .select("genre", "games_cnt", "avg_price", *_review_measures(), players_cnt)
    )
