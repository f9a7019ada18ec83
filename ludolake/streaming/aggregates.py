"""Running aggregates held in Spark's state store. Each micro-batch upserts the changed rows.

There are no watermarks, so late data is never dropped. State grows with the number of games and
weeks, not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.analytics.entities import parse_usd_prices, get_priced_games
from ludolake.cleaning.tables import REVIEWS_L
from ludolake.functions.measures import (
    minutes_to_hours,
    recommendation_rate,
    recommendation_counts,
)
from ludolake.functions.scalars import boolean, epoch, epoch_to_utc_date
from ludolake.operators.lineage import materialize
from ludolake.sources.batch_tables import KeyedTable
from ludolake.sources.datasets import Dataset
from ludolake.sources.tables import Namespace
from ludolake.streaming.job import StreamJob


class RunningAggregate(StreamJob):
    """A streaming job whose ``transform`` aggregates by ``keys`` into the columns of ``schema``."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...] = ("gameid",)

    def __init__(self, namespace: Namespace):
        super().__init__(namespace)
        self.table = KeyedTable(namespace, self.name, self.schema, self.keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class LatestPrices(RunningAggregate):
    """Tracks each game's latest and lowest USD price. Late data never overwrites a newer price."""

    name = "latest_prices"
    raw_table = "game_prices"
    schema = "gameid string, price_date date, usd double, lowest_usd double"

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return (
            parse_usd_prices(raw_df)
            .groupBy("gameid")
            .agg(
                F.max(F.struct("price_date", "usd")).alias("latest"),
                F.min("usd").alias("lowest_usd"),
            )
            .select("gameid", "latest.*", "lowest_usd")
        )


class LiveOverview(RunningAggregate):
    """Aggregates reviews for each priced game in a catalogue snapshot taken at startup."""

    name = "live_overview"
    schema = (
        "gameid string, game_name string, price_usd double, reviews_total_cnt bigint, "
        "reviews_positive_cnt bigint, recommendation_rate double, avg_hours_played double, "
        "last_review_date date"
    )

    def __init__(self, namespace: Namespace, catalogue: Dataset):
        super().__init__(namespace)
        self._games = materialize(get_priced_games(catalogue))

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return (
            REVIEWS_L.clean(raw_df, on_unreadable="skip")
            .groupBy("gameid")
            .agg(
                F.count("*").alias("reviews_total_cnt"),
                F.count_if("recommended").alias("reviews_positive_cnt"),
                recommendation_rate().alias("recommendation_rate"),
                F.avg(minutes_to_hours()).alias("avg_hours_played"),
                F.max("posted_date").alias("last_review_date"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Join after aggregating to avoid skew from popular games. Materialize the batch first:
        # a join with an empty catalogue would skip evaluating it, so state would not be committed.
        batch_df.persist().count()
        try:
            super().write_batch(self._games.join(batch_df, "gameid"), batch_id)
        finally:
            batch_df.unpersist()


class TrendingWindows(RunningAggregate):
    """Counts reviews per game in sliding event-time windows that have at least ``min_reviews``."""

    name = "trending_windows"
    schema = "gameid string, window_start date, reviews_cnt bigint, positive_cnt bigint"
    keys = ("gameid", "window_start")

    def __init__(
        self,
        namespace: Namespace,
        window_days: int = 28,
        slide_days: int = 7,
        min_reviews: int = 5,
    ):
        super().__init__(namespace)
        self._window = F.window("written", f"{window_days} days", f"{slide_days} days")
        self._min_reviews = min_reviews

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return (
            raw_df.select(
                F.col("app_id").alias("gameid"),
                F.timestamp_seconds(epoch(F.col("text_created"))).alias("written"),
                boolean(F.col("recommended")).alias("recommended"),
            )
            .dropna()
            .groupBy("gameid", self._window)
            .agg(*recommendation_counts())
            .filter(F.col("reviews_cnt") >= self._min_reviews)
            .withColumn(
                "window_start", epoch_to_utc_date(F.unix_seconds("window.start"))
            )
            .drop("window")
        )
