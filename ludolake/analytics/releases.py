"""Game release reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.analytics.entities import get_game_genres
from ludolake.functions.lists import json_or_single_quoted_list
from ludolake.functions.measures import month_index, sum_columns, recommendation_counts
from ludolake.functions.scalars import store_date
from ludolake.operators.joins import lookup
from ludolake.operators.ordered import order_statistics, percentile_position
from ludolake.operators.rows import drop_nulls, explode_non_null
from ludolake.sources.datasets import Source, open_source

# Store page columns that list system requirements, keyed by requirement level.
REQUIREMENT_COLUMNS = {
    "minimum": "minimum_system_requirement",
    "recommended": "recommend_system_requirement",
}
# Captures resource, number and unit from a requirement like "RAM: 6GB" or "Disk: 678 MB free".
SIZE_REQUIREMENT_PATTERN = r"\A\s*+([a-z]++):\s*+(\d{1,9}+(?:\.\d++)?)\s*+([mg])b"
MEGABYTES_PER_GIGABYTE = 1024


def launch_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return review volume and recommendation rate by genre and calendar months since release.

    Months before a game's earliest listed release are negative. ``share_so_far`` is the cumulative
    share of the genre's reviews at the end of that month.
    """
    dataset = open_source(spark, source)
    releases = (
        drop_nulls(dataset.cleaned("games_list"), "release_date")
        .groupBy("gameid")
        .agg(F.min(month_index("release_date")).alias("release_month"))
    )
    monthly_counts = (
        dataset.cleaned("reviews_l")
        .groupBy("gameid", month_index("posted_date").alias("month"))
        .agg(*recommendation_counts())
    )
    # Window partitions stay small because each genre has only one row per month.
    genre_window = Window.partitionBy("genre")
    review_count = F.sum("reviews_cnt")
    return (
        lookup(
            monthly_counts,
            lookup(get_game_genres(dataset), releases, "gameid"),
            "gameid",
        )
        .groupBy(
            "genre", (F.col("month") - F.col("release_month")).alias("months_since")
        )
        .agg(
            F.count("*").alias("games_cnt"),
            *sum_columns("reviews_cnt"),
            (F.sum("positive_cnt") / review_count).alias("recommendation_rate"),
        )
        .withColumn(
            "share_so_far",
            review_count.over(genre_window.orderBy("months_since"))
            / review_count.over(genre_window),
        )
    )


def early_access_shift(
    spark: SparkSession, source: Source, min_reviews: int = 5
) -> DataFrame:
    """Compare each game's recommendation rate during and after early access.

    ``z_score`` is the two-proportion z-test statistic, or null if all reviews have the same
    recommendation. An absolute value above about 2 is statistically significant.
    """
    is_early_access = F.col("written_during_early_access")
    is_recommended = F.col("recommended")

    def build_phase_aggregates(prefix: str, condition: Column) -> list[Column]:
        rate = F.try_divide(
            F.count_if(condition & is_recommended), F.count_if(condition)
        )
        return [
            F.count_if(condition).alias(f"{prefix}_cnt"),
            rate.alias(f"{prefix}_rate"),
        ]

    pooled_rate = F.col("pooled_rate")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / F.col("early_cnt") + 1 / F.col("released_cnt"))
    )
    rate_change = F.col("released_rate") - F.col("early_rate")
    return (
        open_source(spark, source)
        .cleaned("reviews_l")
        .groupBy("gameid")
        .agg(
            *build_phase_aggregates("early", is_early_access),
            *build_phase_aggregates("released", ~is_early_access),
            F.avg(is_recommended.cast("int")).alias("pooled_rate"),
        )
        .filter(F.least("early_cnt", "released_cnt") >= max(min_reviews, 1))
        .withColumn("z_score", F.try_divide(rate_change, F.sqrt(variance)))
        .drop("pooled_rate")
    )


def system_requirements_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return median and p90 memory and disk requirements in gigabytes, by release year and level."""
    keys = ["release_year", "level", "resource"]
    requirements = (
        open_source(spark, source)
        .raw("games_description")
        .select(
            F.year(store_date(F.col("release_date"))).alias("release_year"),
            *(
                F.col(column).alias(level)
                for level, column in REQUIREMENT_COLUMNS.items()
            ),
        )
        .unpivot("release_year", list(REQUIREMENT_COLUMNS), "level", "text")
    )
    lines = explode_non_null(
        requirements, json_or_single_quoted_list(F.col("text")), "line", *keys[:2]
    )
    line = F.lower("line")
    resource, size, unit = (
        F.regexp_extract(line, SIZE_REQUIREMENT_PATTERN, group) for group in (1, 2, 3)
    )
    gigabytes = size.try_cast("double") / F.when(
        unit == "m", MEGABYTES_PER_GIGABYTE
    ).otherwise(1)
    size_requirements = (
        drop_nulls(lines)
        .withColumn("resource", resource)
        .filter(F.col("resource") != "")
    )
    positions = {
        "median_gb": percentile_position(50),
        "p90_gb": percentile_position(90),
    }
    trend = order_statistics(size_requirements, keys, gigabytes, positions)
    return trend.withColumnRenamed("size", "stated_cnt")
