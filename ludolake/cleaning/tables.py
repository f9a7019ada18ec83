"""Cleaning rules for the eight silver tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.cleaning.rules import (
    Field,
    LatestPriceRules,
    Outcome,
    RowFilter,
    TableRules,
)
from ludolake.functions import lists, scalars

# Reviews with more votes than this are outliers.
MAX_VOTES = 1000

# Matches the boilerplate heading at the start of every store page's long description.
PAGE_HEADING_PATTERN = r"\AAbout This Game\n\t*"


def _strip_heading(description: Column) -> Column:
    return F.regexp_replace(description, PAGE_HEADING_PATTERN, "")


def _parse_vote_count(text: Column) -> Column:
    return scalars.integer(text, at_most=MAX_VOTES)


def _build_vote_filters(*columns: str) -> list[RowFilter]:
    return [
        RowFilter(column, _parse_vote_count, Outcome.BAD_VOTES) for column in columns
    ]


GAMES_LIST = TableRules(
    "games_list",
    [
        Field("gameid"),
        Field("game_name", source="title"),
        Field("genres", "array<string>", lists.single_quoted_list, Outcome.BAD_LIST),
        Field("release_date", "date", scalars.iso_date, Outcome.PASSED),
    ],
)

PLAYERS = TableRules("players", [Field("playerid"), Field("country")])

GAME_PRICES = LatestPriceRules(
    "game_prices",
    [Field("gameid"), Field("usd", "double", scalars.amount)],
    [RowFilter("date_acquired", scalars.iso_date, Outcome.BAD_DATE)],
)

PURCHASED_GAMES = TableRules(
    "purchased_games",
    [Field("playerid"), Field("library", "array<string>", lists.id_list)],
)

REVIEWS_S = TableRules(
    "reviews_s",
    [
        Field("playerid", "bigint", scalars.integer),
        Field("gameid", "bigint", scalars.integer),
        Field("review"),
        Field("helpful", "int", scalars.small_integer),
        Field("funny", "int", scalars.small_integer),
        Field(
            "posted_date", "date", scalars.iso_date, Outcome.BAD_DATE, source="posted"
        ),
    ],
)

REVIEWS_M = TableRules(
    "reviews_m",
    [
        Field("hours_played", "double", scalars.amount),
        Field("helpful", "int", scalars.small_integer),
        Field("funny", "int", scalars.small_integer),
        Field(
            "recommended",
            "boolean",
            scalars.verdict,
            Outcome.BAD_VERDICT,
            source="recommendation",
        ),
        Field("game_name"),
    ],
    _build_vote_filters("helpful", "funny"),
)

GAMES_DESCRIPTION = TableRules(
    "games_description",
    [
        Field("game_name", source="name"),
        Field("short_description"),
        Field("long_description", "string", _strip_heading, Outcome.MISSING_VALUE),
        Field(
            "genres",
            "array<string>",
            lists.json_or_single_quoted_list,
            Outcome.BAD_LIST,
        ),
        Field("release_date", "date", scalars.store_date, Outcome.BAD_DATE),
        Field("overall_player_rating"),
    ],
)

REVIEWS_L = TableRules(
    "reviews_l",
    [
        Field("gameid", source="app_id"),
        Field("game_name", source="app_name"),
        Field("language"),
        Field("review"),
        Field(
            "posted_date",
            "date",
            scalars.epoch_day,
            Outcome.BAD_DATE,
            source="text_created",
        ),
        Field("recommended", "boolean", scalars.boolean),
        Field("helpful", "int", scalars.small_integer, source="votes_helpful"),
        Field("funny", "int", scalars.small_integer, source="votes_funny"),
        Field("received_for_free", "boolean", scalars.boolean),
        Field("written_during_early_access", "boolean", scalars.boolean),
        Field("playerid", source="author_steamid"),
        Field(
            "hours_played", "double", scalars.number, source="author_playtime_at_review"
        ),
    ],
    _build_vote_filters("votes_helpful", "votes_funny"),
)

SILVER_RULES: dict[str, TableRules] = {
    rules.name: rules
    for rules in (
        GAMES_LIST,
        PLAYERS,
        GAME_PRICES,
        PURCHASED_GAMES,
        REVIEWS_S,
        REVIEWS_M,
        GAMES_DESCRIPTION,
        REVIEWS_L,
    )
}
