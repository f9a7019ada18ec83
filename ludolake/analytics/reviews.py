"""Review reports: time series, segmentation and text analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ludolake.analytics.entities import (
    get_latest_review_versions,
    get_id_keyed_reviews,
    get_unambiguous_names,
)
from ludolake.functions.measures import (
    minutes_to_hours,
    month_index,
    month_start,
    sum_columns,
    recommendation_counts,
)
from ludolake.functions.scalars import boolean, integer
from ludolake.functions.text import name_key, words
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.ordered import order_statistics, percentile_position
from ludolake.operators.rows import (
    explode_non_null,
    repartition_if_small,
    top_per_group,
    union_all,
)
from ludolake.sources.datasets import Source, open_source
from ludolake.sources.lakehouse import Lakehouse

# A burst is a majority-negative day with at least this many negative reviews.
MIN_BURST_REVIEWS = 5
# A review bomb is a burst above REVIEW_BOMB_FACTOR times the mean of the previous BASELINE_DAYS.
BASELINE_DAYS = 28
REVIEW_BOMB_FACTOR = 5

PLAYTIME_PERCENTILES = {
    "p25_hours": 25,
    "median_hours": 50,
    "p75_hours": 75,
    "p95_hours": 95,
}
SEGMENT_COLUMNS = ("language", "received_for_free", "written_during_early_access")


def unified_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Write the three review datasets to one fact table, with string IDs and playtime in hours."""
    dataset = open_source(spark, source)
    name_keyed_reviews = dataset.cleaned("reviews_m").withColumn(
        "name", name_key("game_name")
    )
    reviews_by_source = {
        "reviews_l": dataset.cleaned("reviews_l").withColumn(
            "hours_played", minutes_to_hours()
        ),
        "reviews_m": lookup(
            name_keyed_reviews, get_unambiguous_names(dataset), "name", "left"
        ),
        "reviews_s": dataset.cleaned("reviews_s").withColumns(
            {key: F.col(key).cast("string") for key in ("gameid", "playerid")}
        ),
    }
    facts = union_all(
        df.withColumn("source", F.lit(name)) for name, df in reviews_by_source.items()
    ).select(
        "source",
        "gameid",
        "playerid",
        "posted_date",
        "recommended",
        F.col("hours_played").alias("hours"),
        "helpful",
        "funny",
    )
    target = Lakehouse.for_results_of(spark, source).gold.table("unified_reviews")
    target.replace(facts)
    return target.read()


def monthly_game_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled monthly review counts per game, with 3-month and cumulative positive rates."""
    month_window = Window.partitionBy("gameid").orderBy("month_start")
    review_month = F.col("reviewed_month")
    next_review_month = F.lead(review_month).over(
        Window.partitionBy("gameid").orderBy(review_month)
    )
    months_until_next = F.coalesce(
        month_index(next_review_month) - month_index(review_month), F.lit(1)
    )

    def zero_fill_gaps(count: str) -> Column:
        return F.when(F.col("offset") == 0, F.col(count)).otherwise(0).alias(count)

    def compute_positive_rate(window: WindowSpec) -> Column:
        return F.try_divide(
            F.sum("positive_cnt").over(window), F.sum("reviews_cnt").over(window)
        )

    monthly_counts = (
        open_source(spark, source)
        .cleaned("reviews_l")
        .groupBy("gameid", month_start("posted_date").alias("reviewed_month"))
        .agg(*recommendation_counts())
        .withColumn("months", months_until_next)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
        .select(
            "gameid",
            F.add_months(review_month, "offset").alias("month_start"),
            zero_fill_gaps("reviews_cnt"),
            zero_fill_gaps("positive_cnt"),
        )
    )
    return monthly_counts.withColumns(
        {
            "reviews_change": F.col("reviews_cnt")
            - F.lag("reviews_cnt").over(month_window),
            "recent_rate": compute_positive_rate(month_window.rowsBetween(-2, 0)),
            "overall_rate": compute_positive_rate(
                month_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def is_negative_burst() -> Column:
    """Check whether ``negative_cnt`` meets the burst threshold and exceeds half of ``reviews_cnt``."""
    negative_count = F.col("negative_cnt")
    return (negative_count >= MIN_BURST_REVIEWS) & (
        2 * negative_count > F.col("reviews_cnt")
    )


def review_bomb_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days on which a game has a negative review burst far above its rolling baseline."""
    baseline_window = (
        Window.partitionBy("gameid")
        .orderBy(F.unix_date("posted_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    is_spike = BASELINE_DAYS * F.col("negative_cnt") > REVIEW_BOMB_FACTOR * F.col(
        "prior_negative_cnt"
    )
    return (
        open_source(spark, source)
        .cleaned("reviews_l")
        .groupBy("gameid", "posted_date")
        .agg(
            F.count("*").alias("reviews_cnt"),
            F.count_if(~F.col("recommended")).alias("negative_cnt"),
        )
        .filter(F.col("negative_cnt") > 0)
        .withColumn(
            "prior_negative_cnt",
            F.coalesce(F.sum("negative_cnt").over(baseline_window), F.lit(0)),
        )
        .filter(is_negative_burst() & is_spike)
    )


def repeat_review_bombers(
    spark: SparkSession, source: Source, min_bombs: int = 2
) -> DataFrame:
    """Return players with negative reviews in at least ``min_bombs`` review bombs, for moderation."""
    join_keys = ["gameid", "posted_date"]
    # Materialize so Spark knows this side is small and can filter the reviews without a shuffle.
    bomb_days = materialize(review_bomb_days(spark, source).select(*join_keys))
    negative_reviews = (
        open_source(spark, source).cleaned("reviews_l").filter(~F.col("recommended"))
    )
    return (
        lookup(negative_reviews, bomb_days, join_keys, "left_semi")
        .select("playerid", *join_keys)
        .distinct()
        .groupBy("playerid")
        .agg(
            F.count("*").alias("bombs_cnt"),
            F.count_distinct("gameid").alias("games_cnt"),
            F.min("posted_date").alias("first_date"),
            F.max("posted_date").alias("last_date"),
        )
        .filter(F.col("bombs_cnt") >= min_bombs)
    )


def most_helpful_reviews(
    spark: SparkSession, source: Source, count: int = 3
) -> DataFrame:
    """Return each game's top positive and negative reviews by helpful votes, using latest versions."""
    candidates = (
        get_latest_review_versions(open_source(spark, source).raw("reviews_l"))
        .select(
            F.col("app_id").alias("gameid"),
            boolean(F.col("recommended")).alias("recommended"),
            "review_id",
            integer(F.col("votes_helpful")).alias("helpful"),
            "review",
        )
        .dropna()
    )
    group_keys = ["gameid", "recommended"]
    top_reviews = top_per_group(
        candidates, group_keys, [F.desc("helpful"), "review_id"], count, "helpful_rank"
    )
    return top_reviews.select(
        *group_keys, "helpful_rank", "review_id", "helpful", "review"
    )


def review_segment_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of recommendation rate and playtime by language, free copy and early access."""
    # Pre-aggregate by author so that far fewer rows are expanded into the eight grouping sets.
    author_totals = (
        open_source(spark, source)
        .cleaned("reviews_l")
        .groupBy(*SEGMENT_COLUMNS, "playerid")
        .agg(*recommendation_counts(), F.sum(minutes_to_hours()).alias("hours"))
    )
    cube = author_totals.cube(*SEGMENT_COLUMNS).agg(
        *sum_columns("reviews_cnt"),
        F.count_distinct("playerid").alias("reviewers_cnt"),
        (F.sum("positive_cnt") / F.sum("reviews_cnt")).alias("recommendation_rate"),
        (F.sum("hours") / F.sum("reviews_cnt")).alias("avg_hours_played"),
        F.grouping_id().cast("int").alias("rollup_level"),
    )
    return cube.select("rollup_level", *cube.columns[:-1])


def playtime_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact playtime quantiles per game and recommendation, which are robust to outliers."""
    return order_statistics(
        open_source(spark, source).cleaned("reviews_l"),
        ["gameid", "recommended"],
        minutes_to_hours(),
        {
            name: percentile_position(percent)
            for name, percent in PLAYTIME_PERCENTILES.items()
        },
    ).withColumnRenamed("size", "reviews_cnt")


def reviewer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly reviewer retention, with cohorts defined by the month of the first review."""
    # Window partitions stay small: each player here, and each cohort below, has one row per month.
    monthly_activity = (
        get_id_keyed_reviews(open_source(spark, source))
        .select("playerid", month_start("posted_date").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("playerid")))
    )
    months_since = month_index("month") - month_index("cohort_month")
    return (
        monthly_activity.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_cnt"))
        .withColumn(
            "cohort_size", F.max("active_cnt").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", F.col("active_cnt") / F.col("cohort_size"))
    )


def review_terms_by_verdict(
    spark: SparkSession, source: Source, count: int = 20, min_reviews: int = 5
) -> DataFrame:
    """Return the terms that best distinguish positive and negative reviews in each language."""
    group_keys = ["language", "recommended"]
    reviews = repartition_if_small(
        open_source(spark, source).cleaned("reviews_l").select(*group_keys, "review")
    )
    unpivoted_counts = F.stack(
        F.lit(2),
        F.lit(True),
        "positive",
        "negative",
        F.lit(False),
        "negative",
        "positive",
    ).alias("recommended", "reviews_cnt", "other_cnt")
    scored_terms = (
        explode_non_null(
            reviews, F.array_distinct(words("review")), "term", *group_keys
        )
        .groupBy("language", "term")
        .agg(
            F.count_if("recommended").alias("positive"),
            F.count_if(~F.col("recommended")).alias("negative"),
        )
        .select("language", "term", unpivoted_counts)
        .filter(F.col("reviews_cnt") >= min_reviews)
        .select(*group_keys, "term", "reviews_cnt", "other_cnt")
        .withColumn("score", F.col("reviews_cnt") / (F.col("other_cnt") + 1))
    )
    return top_per_group(
        scored_terms, group_keys, [F.desc("score"), "term"], count, "term_rank"
    )
