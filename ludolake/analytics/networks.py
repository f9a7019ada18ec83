"""Graph-based reports on games, players and studios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.analytics.entities import get_game_attributes
from ludolake.analytics.libraries import games_owned_together
from ludolake.functions.measures import recommendation_rate
from ludolake.operators.graph import (
    connected_components,
    page_rank,
    propagate_labels,
    resident_edges,
)
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.sequences import pair_with_next
from ludolake.sources.datasets import Source, open_source

# Regularization: each bias is estimated as if there were this many extra zero-residual ratings.
GAME_SHRINKAGE = 10
PLAYER_SHRINKAGE = 5


def game_journey_rank(
    spark: SparkSession, source: Source, iterations: int = 15
) -> DataFrame:
    """Score games by PageRank over players' game-to-game transitions, in first-review order."""
    first_reviews = (
        open_source(spark, source)
        .cleaned("reviews_l")
        .groupBy("playerid", "gameid")
        .agg(F.min("posted_date").alias("first_date"))
    )
    edges = materialize(
        pair_with_next(first_reviews, "playerid", ["first_date", "gameid"], "gameid")
        .groupBy(F.col("current").alias("src"), F.col("following").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    incoming_weights = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    return (
        page_rank(edges, iterations)
        .join(incoming_weights, "node", "left")
        .select(
            F.col("node").alias("gameid"),
            F.coalesce("weight", F.lit(0)).alias("incoming_weight"),
            "score",
        )
    )


def studio_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group developers and publishers into connected components linked by shared games."""
    game_studios = materialize(
        get_game_attributes(
            open_source(spark, source), ["developers", "publishers"]
        ).select("gameid", F.col("item").alias("studio"))
    )
    # Linking each studio to one hub studio per game gives the same components as linking all pairs.
    hubs = game_studios.groupBy("gameid").agg(F.min("studio").alias("lead"))
    edges = lookup(game_studios, hubs, "gameid").select("studio", "lead").distinct()
    games_per_hub = hubs.groupBy(F.col("lead").alias("node")).agg(
        F.count("*").alias("games_led")
    )
    studios = materialize(
        connected_components(edges).join(games_per_hub, "node", "left")
    )
    component_stats = studios.groupBy("component").agg(
        F.min("node").alias("group_name"),
        F.count("*").alias("group_studios_cnt"),
        F.sum("games_led").alias("group_games_cnt"),
    )
    return lookup(studios, component_stats, "component").select(
        F.col("node").alias("studio"),
        "group_name",
        "group_studios_cnt",
        "group_games_cnt",
    )


def game_communities(
    spark: SparkSession, source: Source, iterations: int = 10
) -> DataFrame:
    """Detect game communities by label propagation on the co-ownership graph."""
    edges = games_owned_together(spark, source).select("gameid", "other_gameid")
    games = propagate_labels(materialize(edges), iterations).toDF("gameid", "community")
    community_sizes = games.groupBy("community").agg(
        F.count("*").alias("community_size")
    )
    return lookup(games, community_sizes, "community").select(
        *games.columns, "community_size"
    )


def bias_adjusted_game_scores(
    spark: SparkSession, source: Source, iterations: int = 10
) -> DataFrame:
    """Compute each game's recommendation rate, adjusted for reviewer bias.

    A rating is modelled as the global mean plus a game bias plus a player bias. The biases are
    fitted by alternating least squares.
    """
    ratings = materialize(
        open_source(spark, source)
        .cleaned("reviews_l")
        .groupBy("playerid", "gameid")
        .agg(recommendation_rate().alias("rating"))
    )
    global_mean = ratings.agg(F.avg("rating")).first()[0] or 0.0

    def fit_biases(
        df: DataFrame, key: str, other_bias: Column, shrinkage: int
    ) -> DataFrame:
        residual_sum = F.sum(F.col("rating") - global_mean - other_bias)
        return df.groupBy(key).agg(
            (residual_sum / (F.count("*") + shrinkage)).alias("effect")
        )

    bias = F.col("effect")
    game_biases = fit_biases(ratings, "gameid", F.lit(0.0), GAME_SHRINKAGE)
    with (
        resident_edges(ratings, "gameid") as join_on_game,
        resident_edges(ratings, "playerid") as join_on_player,
    ):
        for _ in range(iterations - 1):
            player_biases = fit_biases(
                join_on_game(game_biases), "playerid", bias, PLAYER_SHRINKAGE
            )
            game_biases = materialize(
                fit_biases(
                    join_on_player(player_biases), "gameid", bias, GAME_SHRINKAGE
                )
            )
    return (
        ratings.groupBy("gameid")
        .agg(F.count("*").alias("reviewers_cnt"), F.avg("rating").alias("raw_rate"))
        .join(
            game_biases.select("gameid", (bias + global_mean).alias("adjusted_rate")),
            "gameid",
        )
    )
