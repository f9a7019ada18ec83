"""DuckDB SQL reference implementation of the cleaning rules, used to test the silver loads."""

from ludolake.functions.duckdb_sql import (
    amount,
    boolean,
    to_double_quotes,
    epoch,
    integer,
    is_json_list,
    iso_date,
    parse_json_list,
    parse_json_or_single_quoted_list,
    number,
    parse_store_date,
    trim,
    epoch_to_utc_date,
)

_LIBRARY_ID = f"""CASE json_type(element)
    WHEN 'VARCHAR' THEN {integer("(element ->> '$')", "INTEGER")}
    ELSE try_cast(round({number("element::VARCHAR")}) AS INTEGER) END"""
_LIBRARY_ELEMENTS = (
    f"json_extract(CASE WHEN {is_json_list('library')} THEN library END, '$[*]')"
)
_LIBRARY = f"""CASE WHEN len(list_filter({_LIBRARY_ELEMENTS},
        lambda element: json_type(element) <> 'NULL' AND {_LIBRARY_ID} IS NULL)) = 0
    THEN list_transform({_LIBRARY_ELEMENTS}, lambda element: ({_LIBRARY_ID})::VARCHAR) END"""

_CATALOGUE_GENRES = parse_json_list(to_double_quotes("genres"))
_PAGE_GENRES = parse_json_or_single_quoted_list("genres")
_NORMALISED_RECOMMENDATION = f"lower({trim('recommendation')})"

# Parsing expressions per table for the columns where an unparseable value fails the load.
STRICT_VALUES = {
    "game_prices": {"usd": amount("usd")},
    "purchased_games": {"library": _LIBRARY},
    "reviews_s": {
        "playerid": integer("playerid"),
        "gameid": integer("gameid"),
        "helpful": integer("helpful", "INTEGER"),
        "funny": integer("funny", "INTEGER"),
    },
    "reviews_m": {
        "hours_played": amount("hours_played"),
        "helpful": integer("helpful", "INTEGER"),
        "funny": integer("funny", "INTEGER"),
    },
    "reviews_l": {
        "recommended": boolean("recommended"),
        "votes_helpful": integer("votes_helpful", "INTEGER"),
        "votes_funny": integer("votes_funny", "INTEGER"),
        "received_for_free": boolean("received_for_free"),
        "written_during_early_access": boolean("written_during_early_access"),
        "author_playtime_at_review": number("author_playtime_at_review"),
    },
}


def _any_null(columns: str) -> str:
    return " OR ".join(f"{column} IS NULL" for column in columns.split())


def _any_invalid_votes(*vote_columns: str) -> str:
    return " OR ".join(
        f"coalesce({integer(column)} > 1000, true)" for column in vote_columns
    )


# Row-level drop conditions per table, keyed by reason in order of precedence.
DROP_REASONS = {
    "games_list": {
        "missing_value": _any_null("gameid title genres"),
        "bad_list": f"{_CATALOGUE_GENRES} IS NULL",
    },
    "players": {"missing_value": _any_null("playerid country")},
    "game_prices": {
        "missing_value": _any_null("gameid usd date_acquired"),
        "bad_date": f"{iso_date('date_acquired')} IS NULL",
    },
    "purchased_games": {"missing_value": _any_null("playerid library")},
    "reviews_s": {
        "missing_value": _any_null("playerid gameid review helpful funny posted"),
        "bad_date": f"{iso_date('posted')} IS NULL",
    },
    "reviews_m": {
        "missing_value": _any_null(
            "hours_played helpful funny recommendation game_name"
        ),
        "bad_votes": _any_invalid_votes("helpful", "funny"),
        "bad_verdict": f"{_NORMALISED_RECOMMENDATION} NOT IN ('recommended', 'not recommended')",
    },
    "games_description": {
        "missing_value": _any_null(
            "name short_description long_description genres release_date overall_player_rating"
        ),
        "bad_list": f"{_PAGE_GENRES} IS NULL",
        "bad_date": f"{parse_store_date('release_date')} IS NULL",
    },
    "reviews_l": {
        "missing_value": _any_null(
            "app_id app_name language review text_created author_steamid "
            + " ".join(STRICT_VALUES["reviews_l"])
        ),
        "bad_date": f"{epoch('text_created')} IS NULL",
        "bad_votes": _any_invalid_votes("votes_helpful", "votes_funny"),
    },
}


def is_dropped(table: str) -> str:
    return f"({' OR '.join(DROP_REASONS[table].values())})"


def is_unreadable(table: str) -> str:
    null_checks = [f"{expr} IS NULL" for expr in STRICT_VALUES.get(table, {}).values()]
    return f"({' OR '.join(null_checks) or 'false'})"


def valid_rows(table: str, rows: str | None = None) -> str:
    """Return a subquery for the rows that pass validation, with the strict columns parsed."""
    parsed_columns = ", ".join(
        f"{expr} AS {name}" for name, expr in STRICT_VALUES.get(table, {}).items()
    )
    columns = f"* REPLACE ({parsed_columns})" if parsed_columns else "*"
    return (
        f"(SELECT {columns} FROM {rows or table} "
        f"WHERE NOT {is_dropped(table)} AND NOT {is_unreadable(table)})"
    )


SILVER_GAMES_LIST = f"""
SELECT gameid, title AS game_name, {_CATALOGUE_GENRES} AS genres,
    {iso_date("release_date")} AS release_date
FROM {valid_rows("games_list")}"""

SILVER_PLAYERS = f"SELECT playerid, country FROM {valid_rows('players')}"

SILVER_GAME_PRICES = f"""
SELECT gameid, max(price) AS usd
FROM (
    SELECT gameid, {amount("usd")} AS price FROM game_prices WHERE NOT {is_dropped("game_prices")}
    QUALIFY rank() OVER (PARTITION BY gameid ORDER BY {iso_date("date_acquired")} DESC) = 1)
GROUP BY gameid HAVING count(price) = count(*)"""

SILVER_PURCHASED_GAMES = (
    f"SELECT playerid, library FROM {valid_rows('purchased_games')}"
)

REVIEWS_S_COLUMNS = (
    f"playerid, gameid, review, helpful, funny, {iso_date('posted')} AS posted_date"
)
SILVER_REVIEWS_S = f"SELECT {REVIEWS_S_COLUMNS} FROM {valid_rows('reviews_s')}"

SILVER_REVIEWS_M = f"""
SELECT hours_played, helpful, funny, {_NORMALISED_RECOMMENDATION} = 'recommended' AS recommended, game_name
FROM {valid_rows("reviews_m")}"""

SILVER_GAMES_DESCRIPTION = rf"""
SELECT name AS game_name, short_description,
    regexp_replace(long_description, '^About This Game\n\t*', '') AS long_description,
    {_PAGE_GENRES} AS genres, {parse_store_date("release_date")} AS release_date, overall_player_rating
FROM {valid_rows("games_description")}"""

REVIEWS_L_COLUMNS = f"""
    app_id AS gameid, app_name AS game_name, language, review,
    {epoch_to_utc_date(epoch("text_created"))} AS posted_date, recommended, votes_helpful AS helpful,
    votes_funny AS funny, received_for_free, written_during_early_access,
    author_steamid AS playerid, author_playtime_at_review AS hours_played"""
SILVER_REVIEWS_L = f"SELECT {REVIEWS_L_COLUMNS} FROM {valid_rows('reviews_l')}"
