"""Schemas for the store's raw exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of the eight exports, in file order. All values are ingested as strings.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "games_list": (
        "gameid",
        "title",
        "developers",
        "publishers",
        "genres",
        "supported_languages",
        "release_date",
    ),
    "players": ("playerid", "country", "created"),
    "game_prices": ("gameid", "usd", "eur", "gbp", "jpy", "rub", "date_acquired"),
    "purchased_games": ("playerid", "library"),
    "reviews_s": (
        "reviewid",
        "playerid",
        "gameid",
        "review",
        "helpful",
        "funny",
        "awards",
        "posted",
    ),
    "reviews_m": (
        "review",
        "hours_played",
        "helpful",
        "funny",
        "recommendation",
        "date",
        "game_name",
        "username",
    ),
    "games_description": (
        "name",
        "short_description",
        "long_description",
        "genres",
        "minimum_system_requirement",
        "recommend_system_requirement",
        "release_date",
        "developer",
        "publisher",
        "overall_player_rating",
        "number_of_reviews_from_purchased_people",
        "number_of_english_reviews",
        "link",
    ),
    "reviews_l": (
        "row_id",
        "app_id",
        "app_name",
        "review_id",
        "language",
        "review",
        "text_created",
        "text_updated",
        "recommended",
        "votes_helpful",
        "votes_funny",
        "weighted_vote_score",
        "comment_count",
        "steam_purchase",
        "received_for_free",
        "written_during_early_access",
        "author_steamid",
        "author_num_games_owned",
        "author_num_reviews",
        "author_playtime_forever",
        "author_playtime_last_two_weeks",
        "author_playtime_at_review",
        "author_last_played",
    ),
}

RAW_TABLES = tuple(RAW_COLUMNS)

# The landing table: one row per CSV file delivered after the exports.
DELIVERIES = "csv_files"
DELIVERIES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("target_table", StringType()),
        StructField("file_name", StringType()),
        StructField("delivered_at", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)

# Account erasure requests. The player id is raw user input.
ERASURE_REQUESTS = "erasure_requests"
# Account updates received after the exports, one record per observation.
PLAYER_UPDATES = "player_updates"

FEED_SCHEMAS = {
    DELIVERIES: DELIVERIES_SCHEMA,
    ERASURE_REQUESTS: StructType()
    .add("request_id", LongType())
    .add("playerid", StringType())
    .add("requested_at", TimestampNTZType()),
    PLAYER_UPDATES: StructType()
    .add("update_id", LongType())
    .add("playerid", StringType())
    .add("country", StringType())
    .add("observed_at", TimestampNTZType()),
}


def text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(column, StringType()) for column in columns])


def raw_schema(table: str) -> StructType:
    """Return the declared schema of a raw export or incremental feed."""
    return FEED_SCHEMAS.get(table) or text_schema(RAW_COLUMNS[table])
