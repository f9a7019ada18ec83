"""Reports on games, genres, publishers and store pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.analytics.entities import (
    get_game_attributes,
    get_game_genres,
    count_recommendations_by_game,
)
from ludolake.functions.measures import total, recommendation_counts, wilson_lower_bound
from ludolake.functions.text import folded, name_key
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.ordered import (
    MEDIAN_POSITIONS,
    median_from_positions,
    order_statistics,
)
from ludolake.operators.rows import top_per_group
from ludolake.sources.datasets import Source, open_source


def game_attribute_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Explode the catalogue's four list columns into a bridge table.

    Includes items containing apostrophes, which the silver layer cannot parse.
    """
    return get_game_attributes(open_source(spark, source))


def publisher_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate game, price and review metrics per publisher, with its top game's review share."""
    data = open_source(spark, source)
    game_stats = count_recommendations_by_game(data).join(
        data.cleaned("game_prices"), "gameid", "full"
    )
    reviews_cnt = F.col("reviews_cnt")
    top_gameid = F.min(F.when(reviews_cnt > 0, F.struct(-reviews_cnt, "gameid")))[
        "gameid"
    ]
    return (
        lookup(get_game_attributes(data, ["publishers"]), game_stats, "gameid", "left")
        .groupBy(F.col("item").alias("publisher"))
        .agg(
            F.count("*").alias("games_cnt"),
            F.avg("usd").alias("avg_price"),
            total(reviews_cnt).alias("reviews_cnt"),
            (F.sum("positive_cnt") / F.sum(reviews_cnt)).alias("recommendation_rate"),
            top_gameid.alias("top_gameid"),
            (F.max(reviews_cnt) / F.sum(reviews_cnt)).alias("top_game_share"),
        )
    )


def language_support_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Find localization candidates: languages that a game is reviewed in but does not support."""
    data = open_source(spark, source)
    supported_languages = get_game_attributes(data, ["supported_languages"]).select(
        "gameid", F.lower("item").alias("language"), F.lit(True).alias("supported")
    )
    review_counts = (
        data.cleaned("reviews_l")
        .groupBy("gameid", folded("language").alias("language"))
        .agg(*recommendation_counts())
        .filter(F.col("language") != "")
    )
    languages = materialize(
        review_counts.join(
            supported_languages.distinct(), ["gameid", "language"], "full"
        )
    )
    supported = F.col("supported")
    game_stats = (
        languages.groupBy("gameid")
        .agg(
            F.sum("reviews_cnt").alias("all_reviews"),
            F.count(supported).alias("offered_cnt"),
            (
                F.sum(F.when(supported, F.col("positive_cnt")))
                / F.sum(F.when(supported, F.col("reviews_cnt")))
            ).alias("supported_rate"),
        )
        .filter(F.col("offered_cnt") > 0)
    )
    return lookup(languages.filter(supported.isNull()), game_stats, "gameid").select(
        "gameid",
        "language",
        "reviews_cnt",
        (F.col("reviews_cnt") / F.col("all_reviews")).alias("review_share"),
        (F.col("positive_cnt") / F.col("reviews_cnt")).alias("recommendation_rate"),
        "supported_rate",
    )


def top_games_per_genre(
    spark: SparkSession, source: Source, count: int = 10, min_reviews: int = 10
) -> DataFrame:
    """Return the top games per genre by Wilson lower bound, which penalizes small samples."""
    data = open_source(spark, source)
    reviews_cnt = F.col("reviews_cnt")
    positive_cnt = F.col("positive_cnt")
    game_scores = (
        count_recommendations_by_game(data)
        .filter((reviews_cnt >= min_reviews) & (positive_cnt > 0))
        .withColumn("score", wilson_lower_bound(positive_cnt, reviews_cnt))
    )
    scores_by_genre = lookup(get_game_genres(data), game_scores, "gameid").select(
        "genre", *game_scores.columns
    )
    return top_per_group(
        scores_by_genre, ["genre"], [F.desc("score"), "gameid"], count, "genre_rank"
    )


def store_rating_vs_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the pooled and median game recommendation rates for each store rating label."""
    data = open_source(spark, source)
    normalized_name = name_key("game_name").alias("name")
    label_col = "overall_player_rating"
    game_labels = lookup(
        data.cleaned("games_list").select("gameid", normalized_name).distinct(),
        data.cleaned("games_description").select(normalized_name, label_col).distinct(),
        "name",
    )
    game_stats = lookup(
        game_labels.select("gameid", label_col).distinct(),
        count_recommendations_by_game(data),
        "gameid",
    )
    rate = F.col("positive_cnt") / F.col("reviews_cnt")
    return order_statistics(
        game_stats, [label_col], rate, MEDIAN_POSITIONS, ["reviews_cnt", "positive_cnt"]
    ).select(
        label_col,
        F.col("size").alias("games_cnt"),
        "reviews_cnt",
        rate.alias("pooled_rate"),
        median_from_positions().alias("median_game_rate"),
    )
