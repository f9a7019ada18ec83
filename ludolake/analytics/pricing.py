"""Price history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.analytics.entities import get_daily_max_prices, parse_usd_prices
from ludolake.functions.measures import month_start, total, recommendation_counts
from ludolake.functions.scalars import amount, epoch_day
from ludolake.operators.joins import as_of_join, forward_fill
from ludolake.operators.lineage import materialize
from ludolake.operators.ordered import (
    MEDIAN_POSITIONS,
    median_from_positions,
    order_statistics,
    running_sum,
)
from ludolake.operators.rows import union_all
from ludolake.operators.sequences import build_validity_intervals
from ludolake.sources.datasets import Source, open_source

LOCAL_CURRENCIES = ("eur", "gbp", "jpy", "rub")

# A sale price is below SALE_FACTOR times the previous price and lasts at most MAX_SALE_DAYS.
SALE_FACTOR = 0.9
MAX_SALE_DAYS = 30


def regional_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min, median and max ratio of local price to USD price per month and currency."""
    crawls = parse_usd_prices(
        open_source(spark, source).raw("game_prices"), *LOCAL_CURRENCIES
    )
    local_prices = [
        F.struct(
            F.lit(currency).alias("currency"), amount(F.col(currency)).alias("local")
        )
        for currency in LOCAL_CURRENCIES
    ]
    dated_ratio = F.struct("price_date", (F.col("local") / F.col("usd")).alias("ratio"))
    latest_ratios = (
        crawls.filter(F.col("usd") > 0)
        .select("gameid", "price_date", "usd", F.inline(F.array(*local_prices)))
        .filter(F.col("local") > 0)
        .groupBy("gameid", "currency", month_start("price_date").alias("month_start"))
        .agg(F.max(dated_ratio)["ratio"].alias("ratio"))
    )
    keys = ["month_start", "currency"]
    positions = {
        "min_ratio": lambda size: F.lit(1),
        **MEDIAN_POSITIONS,
        "max_ratio": lambda size: size,
    }
    return order_statistics(latest_ratios, keys, F.col("ratio"), positions).select(
        *keys,
        F.col("size").alias("games_cnt"),
        "min_ratio",
        median_from_positions().alias("median_ratio"),
        "max_ratio",
    )


def price_at_review_time(spark: SparkSession, source: Source) -> DataFrame:
    """Join each review row to its game's latest price on or before the review date."""
    dataset = open_source(spark, source)
    reviews = (
        dataset.raw("reviews_l")
        .select(
            "row_id",
            F.col("app_id").alias("gameid"),
            epoch_day(F.col("text_created")).alias("posted_date"),
        )
        .filter("gameid IS NOT NULL AND posted_date IS NOT NULL")
    )
    prices = get_daily_max_prices(parse_usd_prices(dataset.raw("game_prices")))
    reviews_with_prices = as_of_join(
        reviews, prices, "gameid", "posted_date", "price_date"
    )
    return reviews_with_prices.select(*reviews.columns, "price_date", "usd")


def discount_review_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Return review volume and recommendation rate per game and price band.

    The bands are full price (the running maximum), discounted, and half price or less. The current
    price interval is open-ended and is excluded.
    """
    dataset = open_source(spark, source)
    prices = get_daily_max_prices(parse_usd_prices(dataset.raw("game_prices")))
    usd = F.col("usd")
    full_price = F.max(usd).over(Window.partitionBy("gameid").orderBy("valid_from"))
    price_band = (
        F.when(usd == full_price, "full")
        .when(2 * usd <= full_price, "deep")
        .otherwise("reduced")
    )
    intervals = build_validity_intervals(prices, "gameid", "price_date", "usd").select(
        "gameid",
        "valid_from",
        F.datediff("valid_to", "valid_from").alias("days"),
        F.when(F.col("valid_to").isNotNull(), price_band).alias("price_band"),
    )
    daily_counts = (
        dataset.cleaned("reviews_l")
        .groupBy("gameid", "posted_date")
        .agg(*recommendation_counts())
    )
    reviews = forward_fill(
        daily_counts, intervals.drop("days"), "gameid", "posted_date", "valid_from"
    )
    return (
        union_all([intervals, reviews])
        .filter(F.col("price_band").isNotNull())
        .groupBy("gameid", "price_band")
        .agg(
            F.sum("days").alias("days_cnt"),
            total("reviews_cnt").alias("reviews_cnt"),
            (total("reviews_cnt") / F.sum("days")).alias("reviews_per_day"),
            (F.sum("positive_cnt") / F.sum("reviews_cnt")).alias("recommendation_rate"),
        )
    )


def _find_sale_periods(crawls: DataFrame) -> DataFrame:
    """Return each game's sale ``start`` and ``end`` dates; a mid-sale price cut is not a new sale."""
    date_window = Window.partitionBy("gameid").orderBy("price_date")
    previous_price = F.lag("usd").over(date_window)
    price_cuts = crawls.select(
        "gameid",
        F.col("price_date").alias("start"),
        "usd",
        (SALE_FACTOR * previous_price).alias("bar"),
    ).filter("bar > 0 AND usd < bar")
    crawls_with_next = crawls.select(
        "gameid",
        "price_date",
        F.lead(F.struct("price_date", "usd")).over(date_window).alias("following"),
    )
    start_window = Window.partitionBy("gameid").orderBy("start")
    preceding_window = start_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        price_cuts.join(crawls_with_next, "gameid")
        .filter(F.datediff("price_date", "start").between(0, MAX_SALE_DAYS))
        .filter("following IS NULL OR following.usd >= bar")
        .groupBy("gameid", "start")
        .agg(F.min(F.coalesce("following.price_date", "price_date")).alias("end"))
        .withColumn("end", F.least("end", F.date_add("start", MAX_SALE_DAYS)))
        .withColumn("covered_until", F.max("end").over(preceding_window))
        .filter("covered_until IS NULL OR start > covered_until")
    )


def sale_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Count started, ended and active sales for each crawl date or sale end date.

    A sale starts when a crawled price falls below ``SALE_FACTOR`` times the previous price. It ends
    when the price recovers, capped at ``MAX_SALE_DAYS`` and the game's last crawl. A price that
    stays low beyond ``MAX_SALE_DAYS`` is then treated as a permanent cut rather than a sale.
    """
    prices = parse_usd_prices(open_source(spark, source).raw("game_prices"))
    crawls = materialize(get_daily_max_prices(prices))
    delta = F.col("step")
    sale_events = F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias(
        "price_date", "step"
    )
    daily_counts = (
        union_all(
            [
                crawls.select("price_date"),
                _find_sale_periods(crawls).select(sale_events),
            ]
        )
        .groupBy("price_date")
        .agg(
            F.count_if(delta.isNull()).alias("crawled_cnt"),
            F.count_if(delta > 0).alias("started_cnt"),
            F.count_if(delta < 0).alias("ended_cnt"),
        )
    )
    net_change = F.col("started_cnt") - F.col("ended_cnt")
    return running_sum(daily_counts, ["price_date"], net_change, "on_sale_cnt")


def price_crawl_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Report each game's crawl gaps and the staleness of the latest price shown in the marts."""
    crawls = parse_usd_prices(open_source(spark, source).raw("game_prices"))
    previous_date = F.lag("price_date").over(
        Window.partitionBy("gameid").orderBy("price_date")
    )
    crawl_stats = materialize(
        get_daily_max_prices(crawls)
        .withColumn("gap", F.datediff("price_date", previous_date))
        .groupBy("gameid")
        .agg(
            F.count("*").alias("crawl_days"),
            F.max("gap").alias("longest_gap_days"),
            F.max("price_date").alias("last_date"),
        )
    )
    latest_crawl_date = crawl_stats.agg(F.max("last_date")).scalar()
    return crawl_stats.withColumn(
        "age_days", F.datediff(latest_crawl_date, "last_date")
    )
