"""Incremental refresh of the player engagement mart from batches of new reviews."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.cleaning.tables import REVIEWS_L
from ludolake.functions.measures import sum_columns
from ludolake.operators.lineage import materialize
from ludolake.operators.rows import union_all
from ludolake.plans.gold import PLAYER_ENGAGEMENT
from ludolake.plans.marts import (
    ENGAGEMENT_COLUMNS,
    PLAYER_INPUTS,
    PLAYER_TOTALS,
    player_countries,
    player_game_totals,
)
from ludolake.sources.batch_tables import BatchTable, KeyedTable
from ludolake.sources.datasets import Source, open_source
from ludolake.sources.lakehouse import Lakehouse
from ludolake.sources.monthly import resolve_target_table
from ludolake.sources.tables import Namespace

HALF_YEARS_2024 = (date(2024, 1, 1), date(2024, 7, 1))


class EngagementMart:
    """Stores additive aggregates so that a batch never has to rescan earlier reviews.

    The mart is a view that derives rates and means from the aggregates. Each player's reviewed
    games are tracked separately, since a game that appears in two batches must count once. Totals
    are also kept for authors without an account, who enter the mart with the first batch in which
    they have one.
    """

    def __init__(self, gold: Namespace):
        self._mart = gold.table(PLAYER_ENGAGEMENT.name)
        self._reviewed = BatchTable(
            gold, "player_reviewed_games", "playerid string, gameid string"
        )
        self._totals = KeyedTable(
            gold,
            "player_engagement_totals",
            "playerid string, country string, games_cnt bigint, reviews_cnt bigint, "
            "positive_cnt bigint, hours double, helpful bigint, funny bigint",
            ["playerid"],
        )

    def start_from(self, reviews: DataFrame, players: DataFrame) -> None:
        """Initialize the mart, unless it is already a view over the totals table.

        A full gold build replaces the view, so the next refresh reinitializes from silver.
        """
        if self._mart.is_view():
            return
        player_games = materialize(player_game_totals(reviews))
        self._reviewed.reset(player_games)
        self._totals.reset(
            _aggregate_player_totals(
                player_games.withColumn("games_cnt", F.lit(1)), players
            )
        )
        columns = ", ".join(ENGAGEMENT_COLUMNS)
        view_sql = f"SELECT {columns} FROM {{table}} WHERE country IS NOT NULL"
        self._mart.show(self._totals.current, view_sql, PLAYER_ENGAGEMENT.schema)

    def apply(self, batch_no: int, reviews: DataFrame, players: DataFrame) -> None:
        """Apply a batch of silver reviews. Batch numbers must increase; stale ones are skipped."""
        if batch_no < self._totals.next_batch():
            return
        seen_games = self._reviewed.read(before=batch_no).withColumn(
            "known", F.lit(True)
        )
        player_games = materialize(
            player_game_totals(reviews).join(seen_games, ["playerid", "gameid"], "left")
        )
        increments = player_games.withColumn(
            "games_cnt", F.isnull("known").cast("bigint")
        )
        previous_totals = self._totals.read(
            before=batch_no, within=player_games.select("playerid")
        )
        totals = _aggregate_player_totals(
            union_all([increments, previous_totals]), players
        )
        self._reviewed.write(batch_no, player_games.filter(F.isnull("known")))
        # This upsert marks the batch as applied, so it must come last.
        self._totals.upsert(batch_no, totals)

    def read(self) -> DataFrame:
        """Return the mart, which has the same rows as a full rebuild."""
        return self._mart.read()


def _aggregate_player_totals(
    partial_totals: DataFrame, players: DataFrame
) -> DataFrame:
    totals = partial_totals.groupBy("playerid").agg(
        *sum_columns("games_cnt", *PLAYER_TOTALS)
    )
    return totals.join(player_countries(players), "playerid", "left")


def refresh_engagement(lake: Lakehouse, batch_no: int, reviews: DataFrame) -> None:
    """Idempotently add a numbered batch of new, cleaned reviews to the mart and to silver."""
    mart = EngagementMart(lake.gold)
    players = lake.cleaned("players")
    silver_table = resolve_target_table(lake.silver, REVIEWS_L.name)
    silver_table.create(REVIEWS_L.schema)
    mart.start_from(silver_table.read(), players)
    mart.apply(batch_no, reviews, players)
    silver_table.append_once(reviews, f"engagement-{batch_no}")


def engagement_incremental_refresh(
    spark: SparkSession, source: Source, batch_starts: Sequence[date] = HALF_YEARS_2024
) -> DataFrame:
    """Initialize the mart from the first period, apply each later one, then replay the last."""
    dataset = open_source(spark, source)
    mart = EngagementMart(Lakehouse.scratch(spark).gold)
    period = sum(
        ((F.col("posted_date") >= start).cast("int") for start in batch_starts),
        F.lit(0),
    )
    # Clean once and partition by period so that each batch reads only its own reviews.
    reviews = materialize(
        dataset.cleaned("reviews_l").select(*PLAYER_INPUTS, period.alias("period")),
        "period",
    )
    players = dataset.cleaned("players")
    batch_numbers = range(1, len(batch_starts) + 1)
    mart.start_from(reviews.filter(F.col("period") == 0), players)
    for batch_no in (*batch_numbers, *batch_numbers[-1:]):
        mart.apply(batch_no, reviews.filter(F.col("period") == batch_no), players)
    return mart.read()
