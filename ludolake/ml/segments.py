"""Behavioural segmentation of players who write reviews."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.concurrency import run_in_parallel
from ludolake.operators.lineage import materialize_with_total
from ludolake.plans.marts import player_engagement
from ludolake.sources.datasets import Source, open_source

# These features are long-tailed, so they are log-transformed.
SIZE_FEATURES = ("games_reviewed_cnt", "avg_hours_per_game", "helpful_votes_total")
FEATURES = ("recommendation_rate", *SIZE_FEATURES)

# k-means can converge to a poor local optimum, so try several seeds and keep the best model.
SEEDS = (1, 2, 3)


def _standardize_features(players: DataFrame) -> Column:
    """Return a vector of features scaled to mean 0 and variance 1. Constant features become 0."""
    stats = players.agg(
        *(F.struct(F.avg(f), F.stddev_pop(f)) for f in FEATURES)
    ).first()
    scaled = [
        (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(FEATURES, stats, strict=True)
    ]
    return array_to_vector(F.array(*scaled))


def player_segments(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Assign each player in the engagement mart to one of ``count`` k-means segments."""
    data = open_source(spark, source)
    players, player_count = materialize_with_total(
        player_engagement(data.cleaned("players"), data.cleaned("reviews_l"))
        .withColumns(
            {name: F.log1p(F.greatest(name, F.lit(0))) for name in SIZE_FEATURES}
        )
        .select("playerid", "country", *FEATURES),
        F.count("*"),
    )
    if not player_count:
        return players.select("playerid", "country", F.lit(0).alias("segment"))

    players = players.withColumn("features", _standardize_features(players))
    # The default solver fails when there are fewer distinct points than segments.
    k_means = partial(KMeans, k=count, tol=1e-2, solver="row", predictionCol="segment")
    models = run_in_parallel(spark, lambda seed: k_means(seed=seed).fit(players), SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(players).select("playerid", "country", "segment")
