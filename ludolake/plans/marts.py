"""Transformations for the four gold marts.

The marts are defined over joins that fan out, so a game listed twice has its reviews counted
more than once. To avoid running those joins, reviews are pre-aggregated by game id or name, and
the totals are multiplied by the number of catalogue rows each would have matched.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.measures import (
    minutes_to_hours,
    sum_columns,
    recommendation_counts,
)
from ludolake.functions.text import folded, name_key
from ludolake.operators.joins import lookup
from ludolake.operators.rows import drop_nulls, explode_non_null, latest_per_key

REVIEW_TOTALS = ("reviews_cnt", "positive_cnt", "hours")
PLAYER_INPUTS = (
    "playerid",
    "gameid",
    "recommended",
    "hours_played",
    "helpful",
    "funny",
)
PLAYER_TOTALS = (*REVIEW_TOTALS, "helpful", "funny")

# Output columns of the engagement mart, derived from a player's country, ``games_cnt`` and totals.
ENGAGEMENT_COLUMNS = (
    "playerid",
    "country",
    "games_cnt AS games_reviewed_cnt",
    "hours AS total_hours_played",
    "try_divide(hours, games_cnt) AS avg_hours_per_game",
    "reviews_cnt AS reviews_total_cnt",
    "try_divide(positive_cnt, reviews_cnt) AS recommendation_rate",
    "helpful AS helpful_votes_total",
    "funny AS funny_votes_total",
)

# USD price buckets in ascending order: (label, inclusive lower bound, exclusive upper bound).
PRICE_BUCKETS = (("0-10", 0, 10), ("10-20", 10, 20), ("20-30", 20, 30))
OTHER_PRICES = "30+"


def review_totals(reviews: DataFrame, key: Column | str, hours: Column) -> DataFrame:
    """Aggregate the review count, positive review count and hours played per key."""
    valid_reviews = drop_nulls(reviews, "recommended", "hours_played")
    return valid_reviews.groupBy(key).agg(
        *recommendation_counts(), F.sum(hours).alias("hours")
    )


def game_totals(reviews_l: DataFrame) -> DataFrame:
    """Compute ``review_totals`` per game for the large review dataset."""
    return review_totals(reviews_l, "gameid", minutes_to_hours())


def player_countries(players: DataFrame) -> DataFrame:
    """Return the minimum country per player, so duplicate accounts resolve deterministically."""
    return players.groupBy("playerid").agg(F.min("country").alias("country"))


def _normalize_overview_name(name: str) -> Column:
    """Normalize a game name into the overview mart's join key.

    Inner whitespace is preserved, but a literal backslash followed by one or more ``s``
    characters is replaced with a space.
    """
    return folded(F.regexp_replace(name, r"\\s+", " "))


def _scale_totals_by_copies() -> list[Column]:
    return [(F.col(column) * F.col("copies")).alias(column) for column in REVIEW_TOTALS]


def _avg_per_review(total_col: str) -> Column:
    return F.try_divide(total_col, "reviews_cnt")


def market_overview(
    games_list: DataFrame,
    game_prices: DataFrame,
    reviews_l: DataFrame,
    reviews_m: DataFrame,
    *,
    collapse_names: bool = False,
    reviews_m_unit: Literal["minutes", "hours"] = "minutes",
    dedupe_games: bool = False,
) -> DataFrame:
    """Compute review metrics from both datasets for each listing with a release date and price.

    Reviews with a null ``recommended`` are excluded. The defaults reproduce the mart's existing
    metrics, and each option corrects one known inaccuracy: ``collapse_names`` normalizes inner
    whitespace when matching names, ``reviews_m_unit="hours"`` stops that dataset's hours from
    being divided by 60, and ``dedupe_games`` keeps only the latest listing per game.
    """
    dated_listings = drop_nulls(games_list, "release_date")
    if dedupe_games:
        dated_listings = latest_per_key(
            dated_listings, ["gameid"], ["release_date", "game_name", "genres"]
        )
    listings = dated_listings.groupBy(
        "gameid", "game_name", "release_date", "genres"
    ).agg(F.count("*").alias("copies"))
    name = (name_key if collapse_names else _normalize_overview_name)(
        "game_name"
    ).alias("name")
    reviews_m_hours = {"minutes": minutes_to_hours(), "hours": F.col("hours_played")}[
        reviews_m_unit
    ]
    totals_by_id = lookup(listings, game_totals(reviews_l), "gameid")
    totals_by_name = lookup(
        listings.select("gameid", "copies", name),
        review_totals(reviews_m, name, reviews_m_hours),
        "name",
    )
    games = (
        totals_by_id.select("gameid", *_scale_totals_by_copies())
        .union(totals_by_name.select("gameid", *_scale_totals_by_copies()))
        .groupBy("gameid")
        .agg(*sum_columns(*REVIEW_TOTALS))
        .join(drop_nulls(game_prices), "gameid")
    )
    review_count = F.col("reviews_cnt") * F.col("copies")
    positive_count = F.col("positive_cnt") * F.col("copies")
    return lookup(listings, games, "gameid").select(
        "gameid",
        "game_name",
        "release_date",
        F.col("usd").alias("price_usd"),
        "genres",
        review_count.alias("reviews_total_cnt"),
        positive_count.alias("reviews_positive_cnt"),
        (review_count - positive_count).alias("reviews_negative_cnt"),
        _avg_per_review("positive_cnt").alias("recommendation_rate"),
        _avg_per_review("hours").alias("avg_hours_played"),
        review_count.alias("players_total_cnt"),
    )


def player_game_totals(reviews_l: DataFrame) -> DataFrame:
    """Aggregate ``PLAYER_TOTALS`` per player and game, reducing skew from very active players."""
    valid_reviews = drop_nulls(reviews_l, *PLAYER_INPUTS)
    return valid_reviews.groupBy("playerid", "gameid").agg(
        *recommendation_counts(),
        F.sum(minutes_to_hours()).alias("hours"),
        *sum_columns("helpful", "funny"),
    )


def player_engagement(players: DataFrame, reviews_l: DataFrame) -> DataFrame:
    """Compute games reviewed, playtime, recommendation rate and votes received per reviewer."""
    return (
        player_game_totals(reviews_l)
        .groupBy("playerid")
        .agg(F.count("*").alias("games_cnt"), *sum_columns(*PLAYER_TOTALS))
        .join(player_countries(players), "playerid")
        .selectExpr(*ENGAGEMENT_COLUMNS)
    )


def genre_performance(
    games_list: DataFrame,
    games_description: DataFrame,
    game_prices: DataFrame,
    reviews_l: DataFrame,
    reviews_m: DataFrame,
) -> DataFrame:
    """Compute game count, average price, review metrics and playtime per genre.

    A listing counts once per store page matched by name, using that page's genres, or once with
    its own genres if no page matches. Each game is weighted by its occurrences of the genre.
    """
    name = name_key("game_name").alias("name")
    page_counts = games_description.groupBy(name).agg(F.count("*").alias("pages"))
    listings = lookup(
        games_list.select("gameid", "genres", name), page_counts, "name", "left"
    )
    name_counts = listings.groupBy("gameid", "name").agg(
        F.count("*").alias("listings"),
        F.sum(F.coalesce("pages", F.lit(1))).alias("copies"),
    )

    page_genres = explode_non_null(games_description, "genres", "genre", name).groupBy(
        "name", "genre"
    )
    page_genre_weights = lookup(name_counts, page_genres.count(), "name").select(
        "gameid", "genre", (F.col("listings") * F.col("count")).alias("copies")
    )
    fallback_genres = explode_non_null(
        listings.filter(F.isnull("pages")), "genres", "genre", "gameid"
    )
    genre_weights = (
        page_genre_weights.union(fallback_genres.withColumn("copies", F.lit(1)))
        .groupBy("gameid", "genre")
        .agg(*sum_columns("copies"))
    )

    totals_by_name = lookup(
        name_counts, review_totals(reviews_m, name, F.col("hours_played")), "name"
    )
    games = (
        game_totals(reviews_l)
        .union(totals_by_name.select("gameid", *_scale_totals_by_copies()))
        .groupBy("gameid")
        .agg(*sum_columns(*REVIEW_TOTALS))
        .join(drop_nulls(game_prices), "gameid")
    )
    return (
        lookup(genre_weights, games, "gameid")
        .select(
            "genre",
            "copies",
            (F.col("usd") * F.col("copies")).alias("usd"),
            *_scale_totals_by_copies(),
        )
        .groupBy("genre")
        .agg(
            F.count("*").alias("games_cnt"),
            *sum_columns("copies", "usd", *REVIEW_TOTALS),
        )
        .select(
            "genre",
            "games_cnt",
            F.try_divide("usd", "copies").alias("avg_price"),
            F.col("reviews_cnt").alias("players_total_cnt"),
            _avg_per_review("positive_cnt").alias("recommendation_rate"),
            _avg_per_review("hours").alias("avg_hours_played"),
        )
    )


def price_bucket(price: Column) -> Column:
    """Return the price's bucket label. Unmatched prices, including negative ones, get ``30+``."""
    cases = [
        F.when((price >= low) & (price < high), label)
        for label, low, high in PRICE_BUCKETS
    ]
    return F.coalesce(*cases, F.lit(OTHER_PRICES))


def sort_by_price_bucket(df: DataFrame) -> DataFrame:
    """Sort the price mart by price bucket in ascending order."""
    labels = [label for label, _, _ in PRICE_BUCKETS] + [OTHER_PRICES]
    return df.orderBy(F.array_position(F.lit(labels), F.col("price_bucket")))


def price_vs_feedback(overview: DataFrame) -> DataFrame:
    """Aggregate the overview mart by price bucket, weighting all rows equally."""
    return overview.groupBy(price_bucket(F.col("price_usd")).alias("price_bucket")).agg(
        F.count_distinct("gameid").alias("games_cnt"),
        F.avg("recommendation_rate").alias("avg_rating"),
        F.avg("recommendation_rate").alias("recommendation_rate"),
        F.avg("avg_hours_played").alias("avg_hours_played"),
        *sum_columns("reviews_total_cnt"),
    )
