"""Game recommendations using item-based collaborative filtering on co-ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.analytics.entities import get_ownership
from ludolake.operators.best_additions import recommend_basket_items
from ludolake.operators.cooccurrence import count_cooccurrences
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.ordered import number_rows
from ludolake.operators.rows import top_per_group, union_all
from ludolake.sources.datasets import Source, open_source

MIN_SHARED_OWNERS = 3
# Added to each game's owner count when computing similarity, to down-weight rare games.
SHRINKAGE = 10
# Small enough that popularity only breaks ties and pads short recommendation lists.
POPULARITY_WEIGHT = 1e-6

_RANK_BATCH_SIZE = 1_024


def recommend(
    ownership: DataFrame, count: int, neighbours: int | None = None
) -> DataFrame:
    """Return each player's top ``count`` unowned games, from distinct ``playerid``, ``gameid`` rows.

    A candidate's score is the sum, over the player's games, of the fraction of their owners who
    also own the candidate. All pairs with enough shared owners are used, unless ``neighbours``
    limits the number per game.
    """
    pairs = count_cooccurrences(
        ownership, MIN_SHARED_OWNERS, best=neighbours, by="shared"
    )
    similarity = F.col("shared") / (F.col("item_baskets") + SHRINKAGE)
    candidates = recommend_basket_items(
        ownership, pairs.select("item", "other", similarity), count
    )
    candidates = materialize(candidates.toDF("playerid", "gameid", "score"))

    players = _compute_fallback_depths(ownership, candidates, count)
    popularity_ranks = number_rows(
        ownership.groupBy("gameid").count(), [F.desc("count"), "gameid"], "place"
    )
    max_rank = players.agg(F.max("last_place")).first()[0] or 0
    popularity_ranks = materialize(
        popularity_ranks.filter(F.col("place") <= max_rank).select("gameid", "place")
    )
    fallbacks = _recommend_popular_games(
        ownership, materialize(players.filter("is_short")), popularity_ranks, count
    )
    popularity = F.when(
        F.col("place") <= F.col("last_place"), POPULARITY_WEIGHT / F.col("place")
    )
    score = F.coalesce(F.max("score"), F.lit(0.0)) + F.max(popularity.otherwise(0.0))
    scored = (
        lookup(union_all([candidates, fallbacks]), popularity_ranks, "gameid", "left")
        .repartition("playerid")
        .join(players, "playerid")
        .groupBy("playerid", "gameid")
        .agg(score.alias("score"))
    )
    recommendations = top_per_group(
        scored, ["playerid"], [F.desc("score"), "gameid"], count, "pick_rank"
    )
    return recommendations.select("playerid", "pick_rank", "gameid", "score")


def _compute_fallback_depths(
    ownership: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Compute each player's ``last_place``, a popularity rank cutoff covering ``count`` unowned games.

    ``is_short`` flags players with so few strong candidates that another game could be
    recommended on popularity alone.
    """
    combined = union_all(
        [ownership.select("playerid"), candidates.select("playerid", "score")]
    )
    return materialize(
        combined.groupBy("playerid").agg(
            (F.count_if(F.isnull("score")) + count).alias("last_place"),
            (F.count_if(F.col("score") > POPULARITY_WEIGHT) < count).alias("is_short"),
        )
    )


def _recommend_popular_games(
    ownership: DataFrame, players: DataFrame, popularity_ranks: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` most popular games that each player does not own."""
    max_rank = F.col("last_place")
    batch_start = F.col("first")
    batch_ranks = F.sequence(
        batch_start, F.least(batch_start + _RANK_BATCH_SIZE - 1, max_rank)
    )
    candidate_ranks = players.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANK_BATCH_SIZE)))
    ).select("playerid", F.explode(batch_ranks).alias("place"))
    owned = lookup(ownership, players, "playerid", "left_semi")
    unowned = lookup(candidate_ranks, popularity_ranks, "place").join(
        owned, ["playerid", "gameid"], "left_anti"
    )
    return top_per_group(unowned, ["playerid"], ["place"], count, "rank").drop(
        "place", "rank"
    )


def library_recommender(
    spark: SparkSession, source: Source, count: int = 10, neighbours: int | None = None
) -> DataFrame:
    """Recommend games to every owner. ``reviewed`` flags games they have already reviewed."""
    data = open_source(spark, source)
    recommendations = recommend(materialize(get_ownership(data)), count, neighbours)
    reviewed = data.cleaned("reviews_l").select(
        "playerid", "gameid", F.lit(True).alias("found")
    )
    return recommendations.join(
        reviewed.distinct(), ["playerid", "gameid"], "left"
    ).select(*recommendations.columns, F.col("found").isNotNull().alias("reviewed"))
