"""Streaming jobs whose results depend on each key's full, ordered history.

A late row can fall anywhere in that history, so none of it can be evicted. In the state store it
would be one unbounded value per key, processed by a single task. It is stored in a table instead,
clustered so that each micro-batch reads only the history near its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.functions.measures import sum_columns
from ludolake.functions.scalars import SECONDS_PER_DAY, boolean, epoch
from ludolake.functions.text import arrival_order
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize, materialize_with_total
from ludolake.operators.rows import union_all
from ludolake.operators.sequences import with_session_start
from ludolake.sources.batch_tables import BatchTable, KeyedTable
from ludolake.sources.tables import Namespace
from ludolake.streaming.job import StreamJob

# Versions are sorted within periods of this length, then across periods, to bound window sizes.
# A period has at most one version per second, and years 1 to 9999 span about as many periods.
_PERIOD_SECONDS = 2**19


def _review_id_bucket() -> Column:
    """Bucket reviews by ID range. IDs are sequential, so most of a batch falls in a few buckets."""
    numeric_id = F.coalesce(
        F.col("review_id").try_cast("long"), F.xxhash64("review_id")
    )
    return F.pmod(F.shiftright(numeric_id, 10), F.lit(2**16))


def _deduplicate_versions(deliveries_df: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*arrival_order(), "recommended"))
    return deliveries_df.groupBy("review_id", "updated_epoch").agg(
        *sum_columns("deliveries_cnt"),
        latest["row_id"].alias("row_id"),
        latest["recommended"].alias("recommended"),
    )


def _merge_version_ranges(ranges_df: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive version ranges per key, adding recommendation changes at the boundaries."""
    previous = F.lag("recommended").over(
        Window.partitionBy(*keys).orderBy("updated_epoch")
    )
    return (
        ranges_df.withColumn("flips_here", previous != F.col("first_verdict"))
        .groupBy(*keys)
        .agg(
            *sum_columns("deliveries_cnt", "versions_cnt"),
            F.max("updated_epoch").alias("updated_epoch"),
            F.min_by("first_verdict", "updated_epoch").alias("first_verdict"),
            F.max_by("recommended", "updated_epoch").alias("recommended"),
            (F.sum("flips_cnt") + F.count_if("flips_here")).alias("flips_cnt"),
        )
    )


class ReviewVersions(StreamJob):
    """Tracks each review's deliveries, versions, latest recommendation and how often it changed."""

    name = "review_versions"

    def __init__(self, namespace: Namespace):
        super().__init__(namespace)
        self._history = BatchTable(
            namespace,
            f"{self.name}_history",
            "review_id string, updated_epoch bigint, deliveries_cnt bigint, row_id string, "
            "recommended boolean",
            cluster_by=_review_id_bucket(),
        )
        self.table = KeyedTable(
            namespace,
            self.name,
            "review_id string, deliveries_cnt bigint, versions_cnt bigint, updated_epoch bigint, "
            "recommended boolean, flips_cnt bigint",
            ["review_id"],
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            "review_id",
            "row_id",
            epoch(F.col("text_updated")).alias("updated_epoch"),
            boolean(F.col("recommended")).alias("recommended"),
            F.lit(1).alias("deliveries_cnt"),
        ).dropna()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._history.write(batch_id, _deduplicate_versions(batch_df))
        review_ids_df = self._history.batch(batch_id).select("review_id")
        versions_df = _deduplicate_versions(
            self._history.read(within=review_ids_df)
        ).withColumns(
            {
                "period": F.floor(F.col("updated_epoch") / _PERIOD_SECONDS),
                "first_verdict": F.col("recommended"),
                "versions_cnt": F.lit(1),
                "flips_cnt": F.lit(0),
            }
        )
        periods_df = _merge_version_ranges(versions_df, "review_id", "period")
        self.table.upsert(batch_id, _merge_version_ranges(periods_df, "review_id"))

    def read(self) -> DataFrame:
        return self.table.read()


class ReviewSprees(StreamJob):
    """Tracks sessions in which a player reviews several games. Late data can merge sessions."""

    name = "review_sprees"

    def __init__(
        self, namespace: Namespace, gap_seconds: int = 3_600, min_games: int = 2
    ):
        super().__init__(namespace)
        self._gap_seconds = gap_seconds
        self._min_games = min_games
        self._history = BatchTable(
            namespace,
            f"{self.name}_history",
            "playerid string, gameid string, written bigint, reviews_cnt bigint, day bigint",
            cluster_by=F.col("day"),
        )
        self.table = KeyedTable(
            namespace,
            self.name,
            "playerid string, start_epoch bigint, end_epoch bigint, reviews_cnt bigint, "
            "games_cnt bigint",
            ["playerid", "start_epoch"],
            cluster_by=self._day(F.col("start_epoch")),
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            F.col("author_steamid").alias("playerid"),
            F.col("app_id").alias("gameid"),
            epoch(F.col("text_created")).alias("written"),
        ).dropna()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*batch_df.columns).agg(
            F.count("*").alias("reviews_cnt")
        )
        self._history.write(
            batch_id, counts_df.withColumn("day", self._day(F.col("written")))
        )
        sessions_df, stale_keys_df = map(
            union_all, zip(*self._whole_sessions(batch_id), strict=True)
        )
        qualifying_df = sessions_df.filter(F.col("games_cnt") >= self._min_games)
        self.table.replace_groups(batch_id, qualifying_df, stale_keys_df)

    def read(self) -> DataFrame:
        return self.table.read()

    def _day(self, seconds: Column) -> Column:
        return F.floor(seconds / max(SECONDS_PER_DAY, self._gap_seconds))

    def _whole_sessions(self, batch_id: int) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield chunks of the sessions a batch affects, with the session keys they may replace.

        The search radius expands only for players whose sessions may be incomplete, so one
        continuously active account doesn't force a read of every other player's history.
        """
        batch_df = self._history.batch(batch_id)
        session_keys = self.table.keys
        pending_df = batch_df
        radius_days = 1
        has_incomplete = True
        while has_incomplete:
            events_df = self._events_around(pending_df, batch_id, radius_days)
            sessions_df, has_incomplete = materialize_with_total(
                self._touched_sessions(events_df, radius_days), F.count_if("may_go_on")
            )
            if has_incomplete:
                incomplete_df = (
                    sessions_df.filter("may_go_on").select("playerid").distinct()
                )
                sessions_df = lookup(
                    sessions_df, incomplete_df, "playerid", "left_anti"
                )
                pending_df = lookup(batch_df, incomplete_df, "playerid", "left_semi")
                radius_days = radius_days * 8
            # Any review in a merged session may be the start key of a previously stored session.
            starts_df = lookup(
                events_df, sessions_df, session_keys, "left_semi"
            ).select("playerid", "written")
            yield sessions_df.drop("may_go_on"), starts_df.toDF(*session_keys)

    def _events_around(
        self, new_df: DataFrame, batch_id: int, radius_days: int
    ) -> DataFrame:
        """Sessionize new reviews with their authors' stored reviews within ``radius_days``."""
        day = F.col("day")
        nearby_day = F.explode(F.sequence(day - radius_days, day + radius_days)).alias(
            "day"
        )
        player_days_df = (
            new_df.select("playerid", "day").distinct().select("playerid", nearby_day)
        )
        history_df = self._history.read(before=batch_id, within=player_days_df)
        events_df = union_all([history_df, new_df.withColumn("new_day", day)])
        return materialize(
            with_session_start(
                events_df, "playerid", "written", self._gap_seconds, "start_epoch"
            )
        )

    def _touched_sessions(self, events_df: DataFrame, radius_days: int) -> DataFrame:
        """Aggregate sessions with new reviews, flagging any that may extend past the days read."""
        may_start_earlier = (
            self._day(F.col("start_epoch") - self._gap_seconds)
            < F.min("new_day") - radius_days
        )
        may_end_later = (
            self._day(F.max("written") + self._gap_seconds)
            > F.max("new_day") + radius_days
        )
        return (
            events_df.groupBy("playerid", "start_epoch")
            .agg(
                F.max("written").alias("end_epoch"),
                *sum_columns("reviews_cnt"),
                F.count_distinct("gameid").alias("games_cnt"),
                (may_start_earlier | may_end_later).alias("may_go_on"),
            )
            .filter(F.isnotnull("may_go_on"))
        )
