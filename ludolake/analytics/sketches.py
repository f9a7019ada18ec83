"""Approximate aggregations using mergeable sketches, for metrics that are costly to compute exactly.

Each task aggregates its rows into one sketch per group, so skew from a popular game or genre does
not increase the shuffle cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.analytics.entities import get_game_genres, explode_libraries
from ludolake.functions.measures import minutes_to_hours
from ludolake.operators.joins import lookup
from ludolake.operators.ordered import number_rows
from ludolake.session import shuffle_partitions
from ludolake.session import shuffle_partitions
from ludolake.sources.datasets import Dataset, Source, open_source
from ludolake.sources.lakehouse import Lakehouse
from ludolake.sources.tables import Namespace, Table

# Distinct-count sketches keep 2^14 registers or hashes, for a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# This many counters keep the error of frequent-item counts below 0.03 percent of all entries.
TRACKED_ITEMS = 10_000

ROLLING_DAYS = {"week_estimate": 7, "month_estimate": 30}
PLAYTIME_QUANTILES = {"median_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def _player_hash() -> Column:
    # Hash the ID because sketches ignore empty strings, which are valid IDs here.
    return F.xxhash64("playerid")


def _build_player_sketches(reviews: DataFrame, *keys: str) -> DataFrame:
    return reviews.groupBy(*keys).agg(
        F.count("*").alias("reviews_cnt"),
        F.hll_sketch_agg(_player_hash(), HLL_LG_CONFIG_K).alias("players"),
    )


def write_player_sketches(dataset: Dataset, gold: Namespace) -> Table:
    """Write one HyperLogLog sketch of reviewers per game, at most 16 KiB each."""
    target = gold.table("game_player_summaries")
    target.replace(_build_player_sketches(dataset.cleaned("reviews_l"), "gameid"))
    return target


def estimate_players_per_genre(sketches: DataFrame, genres: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per genre from per-game sketches, without rescanning reviews."""
    return (
        lookup(genres, sketches, "gameid")
        .groupBy("genre")
        .agg(
            F.count("*").alias("games_cnt"),
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players_estimate"),
        )
    )


def approx_players_per_game(spark: SparkSession, source: Source) -> DataFrame:
    """Return each game's exact review count and approximate distinct reviewer count."""
    dataset = open_source(spark, source)
    gold = Lakehouse.for_results_of(spark, source).gold
    estimate = F.hll_sketch_estimate("players").alias("players_estimate")
    return (
        write_player_sketches(dataset, gold)
        .read()
        .select("gameid", "reviews_cnt", estimate)
    )


def approx_players_per_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct reviewers per genre, deduplicated across the genre's games."""
    dataset = open_source(spark, source)
    gold = Lakehouse.for_results_of(spark, source).gold
    return estimate_players_per_genre(
        write_player_sketches(dataset, gold).read(), get_game_genres(dataset)
    )


def approx_rolling_reviewers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate rolling 7-day and 30-day distinct reviewers per language and day."""
    daily_sketches = _build_player_sketches(
        open_source(spark, source).cleaned("reviews_l"), "language", "posted_date"
    )
    date_window = Window.partitionBy("language").orderBy(F.unix_date("posted_date"))
    estimates = {
        name: F.hll_sketch_estimate(
            F.hll_union_agg("players").over(date_window.rangeBetween(1 - days, 0))
        )
        for name, days in ROLLING_DAYS.items()
    }
    return daily_sketches.withColumns(estimates).drop("players")


def approx_playtime_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of playtime over all reviews of each genre."""
    dataset = open_source(spark, source)
    reviews = dataset.cleaned("reviews_l").select(
        "gameid", minutes_to_hours().alias("hours")
    )
    quantiles = F.percentile_approx(
        "hours", list(PLAYTIME_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup(reviews, get_game_genres(dataset), "gameid")
        .groupBy("genre")
        .agg(
            F.count("*").alias("reviews_cnt"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PLAYTIME_QUANTILES)
            ),
        )
    )


def approx_most_owned_games(
    spark: SparkSession, source: Source, min_share: float = 0.0045
) -> DataFrame:
    """Find games estimated to have at least ``min_share`` of all library entries, in fixed memory."""
    max_items_tracked = F.lit(TRACKED_ITEMS)
    # Merge sketches in two stages, so that no task receives one from every input partition.
    merge_bucket = F.spark_partition_id() % shuffle_partitions(spark)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("summary"), max_items_tracked
    )
    top_games = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(2 / min_share))
    )
    return (
        explode_libraries(open_source(spark, source))
        .withColumn("merger", merge_bucket)
        .groupBy("merger")
        .agg(
            F.count("*").alias("entries"),
            F.call_function(
                "approx_top_k_accumulate", F.col("gameid"), max_items_tracked
            ).alias("summary"),
        )
        # Group by a constant so that empty input yields no rows rather than an empty sketch.
        .groupBy(F.lit("all"))
        .agg(F.sum("entries").alias("entries_total"), top_games.alias("top"))
        .select(F.inline("top").alias("gameid", "entries_estimate"), "entries_total")
        .filter(F.col("entries_estimate") >= min_share * F.col("entries_total"))
    )


def approx_genre_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the union and intersection sizes of game owners for each pair of genres."""
    dataset = open_source(spark, source)
    genre_sketches = number_rows(
        lookup(explode_libraries(dataset), get_game_genres(dataset), "gameid")
        .groupBy("genre")
        .agg(F.theta_sketch_agg(_player_hash(), HLL_LG_CONFIG_K).alias("audience")),
        ["genre"],
        "number",
    )
    # Self-join the sketches to get one row per genre pair, avoiding a player-level join.
    sketches_b = (
        genre_sketches.toDF("genre_b", "b", "position")
        .filter(F.col("position") > 1)
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.col("position") - 1)))
    )
    union_estimate = F.theta_sketch_estimate(F.theta_union("a", "b", HLL_LG_CONFIG_K))
    intersection_estimate = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    pairs = lookup(sketches_b, genre_sketches.toDF("genre_a", "a", "number"), "number")
    return pairs.repartition(shuffle_partitions(spark), "genre_a", "genre_b").select(
        "genre_a",
        "genre_b",
        union_estimate.alias("either_estimate"),
        F.least(intersection_estimate, union_estimate).alias("both_estimate"),
    )
