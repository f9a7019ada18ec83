"""Entity definitions shared by the reports, such as ownership, genres and review versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.lists import quoted_list
from ludolake.functions.measures import recommendation_counts
from ludolake.functions.scalars import amount, epoch, iso_date
from ludolake.functions.text import arrival_order, name_key
from ludolake.operators.rows import explode_non_null, latest_per_key, union_all
from ludolake.sources.datasets import Dataset

LIST_ATTRIBUTES = ("developers", "publishers", "genres", "supported_languages")


def explode_libraries(data: Dataset) -> DataFrame:
    """Explode player libraries into (``playerid``, ``gameid``) rows, keeping duplicates."""
    return explode_non_null(
        data.cleaned("purchased_games"), "library", "gameid", "playerid"
    )


def get_ownership(data: Dataset) -> DataFrame:
    """Return the distinct (player, game) pairs across all libraries."""
    return explode_libraries(data).distinct()


def get_game_genres(data: Dataset) -> DataFrame:
    """Return the distinct (game, genre) pairs across all listings."""
    return explode_non_null(
        data.cleaned("games_list"), "genres", "genre", "gameid"
    ).distinct()


def get_game_attributes(
    data: Dataset, attributes: Sequence[str] = LIST_ATTRIBUTES
) -> DataFrame:
    """Explode the raw catalogue's list columns into distinct (game, attribute, item) rows."""
    unpivoted = (
        data.raw("games_list")
        .filter(F.col("gameid").isNotNull())
        .unpivot("gameid", list(attributes), "attribute", "text")
    )
    return explode_non_null(
        unpivoted, quoted_list(F.col("text")), "item", "gameid", "attribute"
    ).distinct()


def get_priced_games(data: Dataset) -> DataFrame:
    """Return one row per listed, priced game, with ``price_usd`` and the name that sorts first."""
    return (
        data.cleaned("games_list")
        .groupBy("gameid")
        .agg(F.min("game_name").alias("game_name"))
        .join(
            data.cleaned("game_prices").withColumnRenamed("usd", "price_usd"), "gameid"
        )
    )


def get_unambiguous_names(data: Dataset) -> DataFrame:
    """Map each normalized ``name`` that matches exactly one game to its ``gameid``."""
    return (
        data.cleaned("games_list")
        .groupBy(name_key("game_name").alias("name"))
        .agg(F.min("gameid").alias("gameid"), F.max("gameid").alias("last_gameid"))
        .filter(F.col("gameid") == F.col("last_gameid"))
        .drop("last_gameid")
    )


def count_recommendations_by_game(data: Dataset) -> DataFrame:
    """Compute ``reviews_cnt`` and ``positive_cnt`` for each game in the large review table."""
    return data.cleaned("reviews_l").groupBy("gameid").agg(*recommendation_counts())


def get_id_keyed_reviews(data: Dataset) -> DataFrame:
    """Union player, game and date from both id-keyed review tables, casting ids to strings."""
    return union_all(
        data.cleaned(table).select(
            F.lit(table).alias("source"),
            F.col("playerid").cast("string"),
            F.col("gameid").cast("string"),
            "posted_date",
        )
        for table in ("reviews_l", "reviews_s")
    )


def get_latest_review_versions(
    raw_reviews: DataFrame, arrival_cols: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest raw version of each review, with its edit time as ``updated_epoch``.

    Ties are broken by latest arrival, ordered by ``arrival_cols`` or, by default, ``row_id``.
    """
    versions = raw_reviews.withColumn(
        "updated_epoch", epoch(F.col("text_updated"))
    ).filter(F.col("review_id").isNotNull() & F.col("updated_epoch").isNotNull())
    order_by = [F.col("updated_epoch"), *(arrival_cols or arrival_order())]
    return latest_per_key(versions, ["review_id"], order_by)


def parse_usd_prices(raw_prices: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse crawled prices, keeping rows with a ``gameid`` and valid ``price_date`` and ``usd``."""
    return raw_prices.select(
        "gameid",
        iso_date(F.col("date_acquired")).alias("price_date"),
        amount(F.col("usd")).alias("usd"),
        *extra_cols,
    ).filter("gameid IS NOT NULL AND price_date IS NOT NULL AND usd IS NOT NULL")


def get_daily_max_prices(prices: DataFrame) -> DataFrame:
    """Return the maximum price for each game and date."""
    return prices.groupBy("gameid", "price_date").agg(F.max("usd").alias("usd"))
