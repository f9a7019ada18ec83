"""DuckDB reference queries for tests, which fully recompute each incremental load's result."""

from ludolake.analytics.duckdb_sql import (
    LATEST_REVIEW_VERSIONS,
    OWNERSHIP,
    PRICE_INTERVALS,
)
from ludolake.cleaning.duckdb_sql import (
    REVIEWS_L_COLUMNS,
    REVIEWS_S_COLUMNS,
    SILVER_REVIEWS_S,
    valid_rows,
)
from ludolake.functions.duckdb_sql import epoch
from ludolake.plans.duckdb_sql import (
    GOLD_MARKET_GAMES_OVERVIEW,
    GOLD_PLAYER_ENGAGEMENT,
    PLAYER_COUNTRIES,
    delivered,
    with_deliveries,
)

PRICE_HISTORY_INTERVALS = PRICE_INTERVALS

ENGAGEMENT_INCREMENTAL_REFRESH = GOLD_PLAYER_ENGAGEMENT

# DuckDB has no CRC-32 function, so compute it bit by bit. Epoch strings are always ASCII.
_CREATED_CRC32 = """xor(4294967295, list_reduce(
    list_transform(range(8 * length(text_created)),
        lambda i: ((ascii(text_created[i // 8 + 1]) >> (i % 8)) & 1)::BIGINT),
    lambda crc, digit: xor(crc >> 1, xor(crc & 1, digit) * 3988292384), 4294967295))"""

REVIEWS_WITH_SLICE = f"""
SELECT ({_CREATED_CRC32} % 4)::INTEGER AS slice_no, {REVIEWS_L_COLUMNS}
FROM {valid_rows("reviews_l")}"""

SILVER_REVIEWS_L_SLICED = f"""
SELECT slice_no, gameid, count(*) AS reviews_cnt, count(*) FILTER (recommended) AS positive_cnt,
    min(posted_date) AS first_date, max(posted_date) AS last_date
FROM ({REVIEWS_WITH_SLICE})
GROUP BY ALL"""

SILVER_APPEND_DELIVERIES = f"""
SELECT *, NULL::BIGINT AS file_id FROM ({SILVER_REVIEWS_S})
UNION ALL
SELECT {REVIEWS_S_COLUMNS}, file_id FROM {valid_rows("reviews_s", delivered("reviews_s"))}
WHERE file_id IN (
    SELECT min(file_id) FROM csv_files WHERE target_table = 'reviews_s'
    GROUP BY file_name, content)"""

REVIEWS_UPSERT_DELIVERIES = f"""
SELECT review_id, app_id, author_steamid, recommended, review, updated_epoch,
    CASE WHEN file_id IS NULL THEN 'unchanged'
        WHEN bool_or(file_id IS NULL) OVER (PARTITION BY review_id) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM (
    FROM ({LATEST_REVIEW_VERSIONS})
    UNION ALL BY NAME
    SELECT *, {epoch("text_updated")} AS updated_epoch FROM {delivered("reviews_l")})
WHERE review_id IS NOT NULL AND updated_epoch IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY updated_epoch DESC, file_id DESC NULLS FIRST, record_no DESC) = 1"""

LIBRARY_CHANGE_FEED = f"""
WITH sent AS (
    FROM {valid_rows("purchased_games", delivered("purchased_games"))}
    QUALIFY row_number() OVER (PARTITION BY playerid ORDER BY file_id DESC, record_no DESC) = 1),
owned_now AS (SELECT playerid, unnest(library) AS gameid FROM sent),
owned_before AS ({OWNERSHIP})
SELECT playerid, gameid, change_type, file_id
FROM (
    SELECT *, 'added' AS change_type FROM (FROM owned_now EXCEPT FROM owned_before)
    UNION ALL
    SELECT *, 'removed' FROM (FROM owned_before EXCEPT FROM owned_now))
JOIN sent USING (playerid) WHERE gameid IS NOT NULL"""

PLAYER_COUNTRY_HISTORY = f"""
WITH daily AS (
    SELECT playerid, NULL::DATE AS day, country FROM ({PLAYER_COUNTRIES})
    UNION ALL
    SELECT playerid, observed_at::DATE,
        last(country ORDER BY observed_at, update_id NULLS FIRST, file_id, record_no)
    FROM (
        SELECT playerid, country, delivered_at AS observed_at, file_id, record_no
        FROM {delivered("players")} JOIN csv_files USING (file_id)
        UNION ALL BY NAME FROM player_updates)
    WHERE playerid IS NOT NULL AND country IS NOT NULL GROUP BY ALL),
moves AS (
    FROM daily QUALIFY country IS DISTINCT FROM
        lag(country) OVER (PARTITION BY playerid ORDER BY day NULLS FIRST))
SELECT playerid, day AS valid_from,
    lead(day) OVER (PARTITION BY playerid ORDER BY day NULLS FIRST) AS valid_to, country
FROM moves"""

_OVERVIEW_PER_GAME = f"""
SELECT gameid, price_usd AS price, sum(reviews_total_cnt)::BIGINT AS reviews,
    sum(reviews_positive_cnt) / sum(reviews_total_cnt) AS rate
FROM ({GOLD_MARKET_GAMES_OVERVIEW}) GROUP BY ALL"""

OVERVIEW_DELIVERY_IMPACT = f"""
SELECT gameid,
    CASE WHEN b.reviews IS NULL THEN 'added' WHEN a.reviews IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    b.price AS price_before, a.price AS price_after, b.reviews AS reviews_before,
    a.reviews AS reviews_after, b.rate AS rate_before, a.rate AS rate_after
FROM ({_OVERVIEW_PER_GAME}) b
FULL JOIN ({with_deliveries(_OVERVIEW_PER_GAME)}) a USING (gameid)
WHERE (b.price, b.reviews, b.rate) IS DISTINCT FROM (a.price, a.reviews, a.rate)"""
