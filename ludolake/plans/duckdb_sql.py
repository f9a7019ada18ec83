"""DuckDB reference queries that tests use to verify the output of the layer pipelines."""

from ludolake.cleaning.duckdb_sql import (
    SILVER_GAME_PRICES,
    SILVER_GAMES_DESCRIPTION,
    SILVER_GAMES_LIST,
    SILVER_PLAYERS,
    SILVER_PURCHASED_GAMES,
    SILVER_REVIEWS_L,
    SILVER_REVIEWS_M,
    SILVER_REVIEWS_S,
    is_dropped,
    is_unreadable,
)
from ludolake.functions.duckdb_sql import name_key, trim
from ludolake.schemas import RAW_COLUMNS

SILVER_TABLES = {
    "games_list": SILVER_GAMES_LIST,
    "players": SILVER_PLAYERS,
    "game_prices": SILVER_GAME_PRICES,
    "purchased_games": SILVER_PURCHASED_GAMES,
    "reviews_s": SILVER_REVIEWS_S,
    "reviews_m": SILVER_REVIEWS_M,
    "games_description": SILVER_GAMES_DESCRIPTION,
    "reviews_l": SILVER_REVIEWS_L,
}

SILVER_LAYER_BUILD = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS bronze_rows,
        count(*) AS silver_rows, (SELECT count(*) FROM {table}) - count(*) AS removed_rows
    FROM ({silver_query})""" for table, silver_query in SILVER_TABLES.items()
)

_WIDTHS = " ".join(
    f"WHEN '{table}' THEN {len(columns)}" for table, columns in RAW_COLUMNS.items()
)

PARSED_FILES = rf"""
SELECT file_id, target_table, CASE target_table {_WIDTHS} END AS width,
    len(regexp_extract_all(content, '"')) % 2 = 0 AS quotes_close,
    list_transform(
        regexp_extract_all(
            content || CASE WHEN ends_with(content, chr(10)) THEN '' ELSE chr(13) || chr(10) END,
            '(?:[^"\n]|"[^"]*")*\n')[2:],
        lambda line: regexp_extract_all(
            regexp_replace(line, '\r?\n$', ','), '((?:[^",]|"[^"]*")*),', 1)) AS records
FROM csv_files"""

CSV_DELIVERY_LOAD = rf"""
SELECT file_id, record_no, target_table,
    list_transform(record, lambda field: CASE WHEN field <> '' THEN
        replace(regexp_replace(field, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') END) AS fields
FROM (
    SELECT file_id, generate_subscripts(records, 1)::INTEGER AS record_no, target_table,
        unnest(records) AS record
    FROM ({PARSED_FILES})
    WHERE quotes_close AND list_bool_and(list_transform(records, lambda r: len(r) = width)))"""


def delivered(table: str) -> str:
    """Build a subquery that selects a table's accepted CSV records with its raw column names."""
    columns = ", ".join(
        f'fields[{i}] AS "{c}"' for i, c in enumerate(RAW_COLUMNS[table], start=1)
    )
    return (
        f"(SELECT file_id, record_no, {columns} FROM ({CSV_DELIVERY_LOAD}) "
        f"WHERE target_table = '{table}')"
    )


def with_deliveries(query: str) -> str:
    """Wrap a query in CTEs that append each distinct file's loadable records to the raw tables."""
    ctes = ", ".join(
        f"""{table} AS (
            FROM main.{table}
            UNION ALL SELECT * EXCLUDE (file_id, record_no) FROM {delivered(table)}
            WHERE ({is_dropped(table)} OR NOT {is_unreadable(table)}) AND file_id IN (
                SELECT min(file_id) FROM csv_files GROUP BY target_table, file_name, content))"""
        for table in RAW_COLUMNS
    )
    return f"WITH {ctes} FROM ({query})"


PARAMETERIZED_LOOKUP = """
SELECT call_no, players.*
FROM (VALUES (1, 'Ardovia'), (2, 'Côte d''Ambrel'), (3, 'x'' OR ''1''=''1')) calls(call_no, wanted)
JOIN players ON country = wanted"""

_OVERVIEW_NAME = trim(r"regexp_replace(game_name, '\\s+', ' ', 'g')")

GOLD_MARKET_GAMES_OVERVIEW = f"""
WITH listings AS (SELECT * FROM ({SILVER_GAMES_LIST}) WHERE release_date IS NOT NULL),
handles AS (
    SELECT gameid, unnest(['id ' || gameid, 'name ' || lower({_OVERVIEW_NAME})]) AS handle
    FROM listings),
reviews AS (
    SELECT 'id ' || gameid AS handle, recommended, hours_played FROM ({SILVER_REVIEWS_L})
    UNION ALL
    SELECT 'name ' || lower({_OVERVIEW_NAME}), recommended, hours_played
    FROM ({SILVER_REVIEWS_M}))
SELECT gameid, game_name, release_date, usd AS price_usd, genres, count(*) AS reviews_total_cnt,
    count(*) FILTER (recommended) AS reviews_positive_cnt,
    count(*) FILTER (NOT recommended) AS reviews_negative_cnt,
    avg(recommended::INTEGER) AS recommendation_rate, avg(hours_played / 60) AS avg_hours_played,
    count(*) AS players_total_cnt
FROM reviews JOIN handles USING (handle) JOIN listings USING (gameid)
JOIN ({SILVER_GAME_PRICES}) USING (gameid)
GROUP BY ALL"""

PLAYER_COUNTRIES = (
    f"SELECT playerid, min(country) AS country FROM ({SILVER_PLAYERS}) GROUP BY ALL"
)

GOLD_PLAYER_ENGAGEMENT = f"""
SELECT playerid, country, count(DISTINCT gameid) AS games_reviewed_cnt,
    sum(hours_played / 60) AS total_hours_played,
    sum(hours_played / 60) / count(DISTINCT gameid) AS avg_hours_per_game,
    count(*) AS reviews_total_cnt, avg(recommended::INTEGER) AS recommendation_rate,
    sum(helpful)::BIGINT AS helpful_votes_total, sum(funny)::BIGINT AS funny_votes_total
FROM ({SILVER_REVIEWS_L}) JOIN ({PLAYER_COUNTRIES}) USING (playerid)
GROUP BY ALL"""

NAMED_LISTINGS = f"SELECT *, {name_key('game_name')} AS name FROM ({SILVER_GAMES_LIST})"
NAMED_PAGES = (
    f"SELECT *, {name_key('game_name')} AS name FROM ({SILVER_GAMES_DESCRIPTION})"
)
NAMED_REVIEWS = f"SELECT *, {name_key('game_name')} AS name FROM ({SILVER_REVIEWS_M})"

GENRE_ENTRIES = f"""
SELECT gameid, name, usd, coalesce(page.genres, listing.genres) AS genres
FROM ({NAMED_LISTINGS}) listing JOIN ({SILVER_GAME_PRICES}) USING (gameid)
LEFT JOIN ({NAMED_PAGES}) page USING (name)"""

GOLD_GENRE_PERFORMANCE = f"""
WITH entries AS ({GENRE_ENTRIES}),
games AS (
    SELECT gameid, count(*) AS reviews, count(*) FILTER (recommended) AS liked, sum(hours) AS hours
    FROM (
        SELECT gameid, recommended, hours_played / 60 AS hours FROM ({SILVER_REVIEWS_L})
        UNION ALL
        SELECT gameid, recommended, hours_played FROM ({NAMED_REVIEWS}) JOIN entries USING (name))
    GROUP BY ALL)
SELECT genre, count(DISTINCT gameid) AS games_cnt, avg(usd) AS avg_price,
    sum(reviews)::BIGINT AS players_total_cnt, sum(liked) / sum(reviews) AS recommendation_rate,
    sum(hours) / sum(reviews) AS avg_hours_played
FROM (SELECT gameid, usd, unnest(genres) AS genre FROM entries) JOIN games USING (gameid)
WHERE genre IS NOT NULL GROUP BY ALL"""

GOLD_PRICE_VS_FEEDBACK = f"""
SELECT CASE floor(price_usd / 10) WHEN 0 THEN '0-10' WHEN 1 THEN '10-20' WHEN 2 THEN '20-30'
        ELSE '30+' END AS price_bucket,
    count(DISTINCT gameid) AS games_cnt, avg(recommendation_rate) AS avg_rating,
    avg(recommendation_rate) AS recommendation_rate, avg(avg_hours_played) AS avg_hours_played,
    sum(reviews_total_cnt)::BIGINT AS reviews_total_cnt
FROM ({GOLD_MARKET_GAMES_OVERVIEW}) GROUP BY ALL"""

GOLD_TABLES = {
    "dm_market_games_overview": GOLD_MARKET_GAMES_OVERVIEW,
    "dm_player_engagement": GOLD_PLAYER_ENGAGEMENT,
    "dm_genre_performance": GOLD_GENRE_PERFORMANCE,
    "dm_price_vs_feedback": GOLD_PRICE_VS_FEEDBACK,
}

GAME_DIMENSION = f"""
WITH listings AS ({SILVER_GAMES_LIST}), pages AS ({NAMED_PAGES}), reviews AS ({SILVER_REVIEWS_L}),
ids AS (
    SELECT gameid FROM listings UNION SELECT gameid FROM ({SILVER_GAME_PRICES})
    UNION SELECT gameid FROM reviews UNION SELECT gameid::VARCHAR FROM ({SILVER_REVIEWS_S})
    UNION SELECT unnest(library) FROM ({SILVER_PURCHASED_GAMES})),
listed AS (
    SELECT gameid, min(game_name) AS title, min(release_date) AS released,
        flatten(list(genres)) AS genres
    FROM listings GROUP BY gameid),
described AS (
    SELECT name, min(release_date) AS released, flatten(list(genres)) AS genres
    FROM pages GROUP BY name)
SELECT gameid, title IS NOT NULL AS listed, coalesce(title, reviewed_as) AS game_name,
    coalesce(listed.released, described.released) AS release_date,
    list_sort(list_distinct(coalesce(described.genres, listed.genres, []))) AS genres,
    usd AS price_usd
FROM ids LEFT JOIN listed USING (gameid) LEFT JOIN ({SILVER_GAME_PRICES}) USING (gameid)
LEFT JOIN (SELECT gameid, min(game_name) AS reviewed_as FROM reviews GROUP BY ALL) USING (gameid)
LEFT JOIN described ON name = {name_key("coalesce(title, reviewed_as)")}
WHERE gameid IS NOT NULL"""
