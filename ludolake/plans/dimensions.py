"""The game dimension: one row per game id referenced by any silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.text import name_key
from ludolake.operators.joins import lookup
from ludolake.operators.rows import explode_non_null, union_all
from ludolake.sources.datasets import Dataset, Source, open_source
from ludolake.sources.lakehouse import Lakehouse

GAME_DIMENSION = "dim_game"


def _games(dataset: Dataset) -> DataFrame:
    genre = F.explode_outer("genres").alias("genre")
    genres = F.sort_array(F.collect_set("genre"))
    listed_games = (
        dataset.cleaned("games_list")
        .select("*", genre)
        .groupBy("gameid")
        .agg(
            F.min("game_name").alias("title"),
            F.min("release_date").alias("listed_date"),
            genres.alias("listed_genres"),
        )
    )
    store_pages = (
        dataset.cleaned("games_description")
        .select(name_key("game_name").alias("name"), "release_date", genre)
        .groupBy("name")
        .agg(F.min("release_date").alias("page_date"), genres.alias("page_genres"))
    )
    # Deduplicate each source first, so the sort-based min(game_name) processes fewer rows.
    game_references = union_all(
        df.distinct()
        for df in (
            dataset.cleaned("game_prices"),
            dataset.cleaned("reviews_l").select("gameid", "game_name"),
            dataset.cleaned("reviews_s").select(F.col("gameid").cast("string")),
            explode_non_null(dataset.cleaned("purchased_games"), "library", "gameid"),
        )
    )
    referenced_games = game_references.groupBy("gameid").agg(
        F.min("game_name").alias("reviewed_as"), F.max("usd").alias("price_usd")
    )
    all_games = (
        listed_games.join(referenced_games, "gameid", "full")
        .withColumn("game_name", F.coalesce("title", "reviewed_as"))
        .withColumn("name", name_key("game_name"))
    )
    return lookup(all_games, store_pages, "name", "left").select(
        "gameid",
        F.isnotnull("title").alias("listed"),
        "game_name",
        F.coalesce("listed_date", "page_date").alias("release_date"),
        F.coalesce("page_genres", "listed_genres", F.array()).alias("genres"),
        "price_usd",
    )


def game_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return gold ``dim_game``. Each review, price and library entry matches one row.

    The game name is the minimum catalogue name, falling back to the minimum name in its reviews.
    The release date is the earliest in the catalogue, falling back to store pages matched by name.
    Genres come from those pages, or from the game's listings if no page matches.
    """
    table = Lakehouse.for_results_of(spark, source).gold.table(GAME_DIMENSION)
    table.replace(_games(open_source(spark, source)))
    return table.read()
