"""Price history as validity intervals (SCD Type 2), with support for late-arriving crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.analytics.entities import get_daily_max_prices, parse_usd_prices
from ludolake.operators.sequences import build_validity_intervals
from ludolake.sources.batch_tables import BatchTable, KeyedTable
from ludolake.sources.datasets import Source, open_source
from ludolake.sources.lakehouse import Lakehouse
from ludolake.sources.tables import Namespace


class PriceHistory:
    """Maintains price validity intervals and the daily prices they are derived from.

    Intervals alone can't tell when the previous price resumed after a late-arriving one, so the
    daily prices are stored too. A merge recomputes only the games with new observations.
    """

    def __init__(self, silver: Namespace):
        self._observed = BatchTable(
            silver, "daily_prices", "gameid string, price_date date, usd double"
        )
        self.intervals = KeyedTable(
            silver,
            "price_history",
            "gameid string, valid_from date, valid_to date, usd double, observed_days bigint",
            ["gameid", "valid_from"],
        )

    def merge(self, raw_prices: DataFrame) -> None:
        """Merge crawled prices for any dates. Previously merged rows are safe to replay."""
        batch_no = self._observed.next_batch()
        self._observed.write(
            batch_no, get_daily_max_prices(parse_usd_prices(raw_prices))
        )
        # This also picks up games from an earlier merge that failed before its second write.
        affected_games = self._observed.written_since(
            self.intervals.next_batch()
        ).select("gameid")
        daily_prices = get_daily_max_prices(self._observed.read(within=affected_games))
        intervals = build_validity_intervals(
            daily_prices, "gameid", "price_date", "usd"
        )
        self.intervals.replace_groups(batch_no, intervals, affected_games)


def price_history_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Build the history from weekday crawls, then merge the rest as late-arriving rows."""
    raw_prices = open_source(spark, source).raw("game_prices")
    is_weekday = F.coalesce(
        F.weekday(raw_prices.date_acquired.try_cast("date")) < 5, F.lit(False)
    )
    history = PriceHistory(Lakehouse.scratch(spark).silver)
    history.merge(raw_prices.filter(is_weekday))
    history.merge(raw_prices.filter(~is_weekday))
    return history.intervals.read()
