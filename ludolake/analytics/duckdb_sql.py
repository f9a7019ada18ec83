"""DuckDB reference queries that tests use to verify the reports."""

from ludolake.cleaning.duckdb_sql import (
    SILVER_GAME_PRICES,
    SILVER_GAMES_LIST,
    SILVER_PURCHASED_GAMES,
    SILVER_REVIEWS_L,
    SILVER_REVIEWS_S,
)
from ludolake.functions.duckdb_sql import (
    amount,
    boolean,
    epoch,
    integer,
    iso_date,
    parse_json_or_single_quoted_list,
    month_start,
    parse_quoted_list,
    parse_store_date,
    trim,
    epoch_to_utc_date,
)
from ludolake.plans.duckdb_sql import (
    GENRE_ENTRIES,
    NAMED_LISTINGS,
    NAMED_PAGES,
    NAMED_REVIEWS,
    PLAYER_COUNTRIES,
)

OWNERSHIP = f"""
SELECT DISTINCT * FROM (SELECT playerid, unnest(library) AS gameid FROM ({SILVER_PURCHASED_GAMES}))
WHERE gameid IS NOT NULL"""

GAME_GENRES = f"""
SELECT DISTINCT * FROM (SELECT gameid, unnest(genres) AS genre FROM ({SILVER_GAMES_LIST}))
WHERE genre IS NOT NULL"""

GAME_RECOMMENDATION_COUNTS = f"""
SELECT gameid, count(*) AS reviews_cnt, count(*) FILTER (recommended) AS positive_cnt
FROM ({SILVER_REVIEWS_L}) GROUP BY ALL"""

UNAMBIGUOUS_NAMES = f"""
SELECT name, min(gameid) AS gameid FROM ({NAMED_LISTINGS})
GROUP BY name HAVING count(DISTINCT gameid) = 1"""

PRICED_GAMES = f"""
SELECT gameid, min(game_name) AS game_name, usd AS price_usd
FROM ({SILVER_GAMES_LIST}) JOIN ({SILVER_GAME_PRICES}) USING (gameid) GROUP BY gameid, usd"""

ID_KEYED_REVIEWS = f"""
SELECT 'reviews_l' AS source, playerid, gameid, posted_date FROM ({SILVER_REVIEWS_L})
UNION ALL
SELECT 'reviews_s', playerid::VARCHAR, gameid::VARCHAR, posted_date FROM ({SILVER_REVIEWS_S})"""

LATEST_REVIEW_VERSIONS = f"""
SELECT *, {epoch("text_updated")} AS updated_epoch FROM reviews_l
WHERE review_id IS NOT NULL AND updated_epoch IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY updated_epoch DESC, length(row_id) DESC, row_id DESC) = 1"""

USD_PRICES = f"""
SELECT * FROM (
    SELECT * REPLACE ({amount("usd")} AS usd), {iso_date("date_acquired")} AS price_date
    FROM game_prices)
WHERE gameid IS NOT NULL AND price_date IS NOT NULL AND usd IS NOT NULL"""

DAILY_PRICES = (
    f"SELECT gameid, price_date, max(usd) AS usd FROM ({USD_PRICES}) GROUP BY ALL"
)

PRICE_INTERVALS = f"""
WITH changes AS (
    SELECT *, usd IS DISTINCT FROM lag(usd) OVER (PARTITION BY gameid ORDER BY price_date) AS moved
    FROM ({DAILY_PRICES})),
runs AS (
    SELECT *, sum(moved::INTEGER) OVER (PARTITION BY gameid ORDER BY price_date) AS run
    FROM changes)
SELECT gameid, min(price_date) AS valid_from,
    lead(min(price_date)) OVER (PARTITION BY gameid ORDER BY run) AS valid_to,
    min(usd) AS usd, count(*) AS observed_days
FROM runs GROUP BY gameid, run"""

OVERVIEW_CORRECTED = f"""
SELECT gameid, game_name, price_usd, count(*) AS reviews_total_cnt,
    avg(recommended::INTEGER) AS recommendation_rate, avg(hours) AS avg_hours_played,
    count(DISTINCT playerid) AS players_cnt
FROM (
    SELECT gameid, recommended, hours_played / 60 AS hours, playerid FROM ({SILVER_REVIEWS_L})
    UNION ALL
    SELECT gameid, recommended, hours_played, NULL
    FROM ({NAMED_REVIEWS}) JOIN ({UNAMBIGUOUS_NAMES}) USING (name))
JOIN ({PRICED_GAMES}) USING (gameid) GROUP BY ALL"""

GENRE_PERFORMANCE_CORRECTED = f"""
WITH genres AS (
    SELECT DISTINCT * FROM (SELECT gameid, unnest(genres) AS genre FROM ({GENRE_ENTRIES}))
    WHERE genre IS NOT NULL),
audiences AS (
    SELECT genre, count(DISTINCT playerid) AS audience
    FROM genres LEFT JOIN ({SILVER_REVIEWS_L}) USING (gameid) GROUP BY ALL)
SELECT genre, count(*) AS games_cnt, avg(price_usd) AS avg_price,
    sum(g.reviews_total_cnt)::BIGINT AS reviews_total_cnt,
    weighted_avg(g.recommendation_rate, g.reviews_total_cnt) AS recommendation_rate,
    weighted_avg(g.avg_hours_played, g.reviews_total_cnt) AS avg_hours_played,
    audience AS players_cnt
FROM ({OVERVIEW_CORRECTED}) g JOIN genres USING (gameid) JOIN audiences USING (genre)
GROUP BY genre, audience"""

GAME_ATTRIBUTE_BRIDGE = f"""
SELECT DISTINCT * FROM (
    SELECT gameid, attribute, unnest({parse_quoted_list("list_text")}) AS item
    FROM games_list
    UNPIVOT (list_text FOR attribute IN (developers, publishers, genres, supported_languages)))
WHERE gameid IS NOT NULL AND item <> ''"""

PUBLISHER_SCORECARD = f"""
SELECT item AS publisher, count(*) AS games_cnt, avg(usd) AS avg_price,
    coalesce(sum(v.reviews_cnt), 0)::BIGINT AS reviews_cnt,
    sum(positive_cnt) / sum(v.reviews_cnt) AS recommendation_rate,
    first(v.gameid ORDER BY v.reviews_cnt DESC NULLS LAST, v.gameid) AS top_gameid,
    max(v.reviews_cnt) / sum(v.reviews_cnt) AS top_game_share
FROM ({GAME_ATTRIBUTE_BRIDGE}) LEFT JOIN ({SILVER_GAME_PRICES}) USING (gameid)
LEFT JOIN ({GAME_RECOMMENDATION_COUNTS}) v USING (gameid)
WHERE attribute = 'publishers' GROUP BY item"""

LANGUAGE_SUPPORT_GAP = f"""
WITH offered AS (
    SELECT gameid, list(lower(item)) AS languages FROM ({GAME_ATTRIBUTE_BRIDGE})
    WHERE attribute = 'supported_languages' GROUP BY ALL),
reviews AS (
    SELECT gameid, lower({trim("language")}) AS tongue, recommended::INTEGER AS liked,
        list_contains(languages, tongue) AS supported
    FROM ({SILVER_REVIEWS_L}) JOIN offered USING (gameid) WHERE tongue <> ''),
games AS (
    SELECT gameid, count(*) AS everything, avg(liked) FILTER (supported) AS supported_rate
    FROM reviews GROUP BY ALL)
SELECT gameid, tongue AS language, count(*) AS reviews_cnt, count(*) / everything AS review_share,
    avg(liked) AS recommendation_rate, supported_rate
FROM reviews JOIN games USING (gameid) WHERE NOT supported
GROUP BY gameid, tongue, everything, supported_rate"""

TOP_GAMES_PER_GENRE = f"""
SELECT *, row_number() OVER (PARTITION BY genre ORDER BY score DESC, gameid)::INTEGER AS genre_rank
FROM (
    SELECT genre, gameid, reviews_cnt, positive_cnt,
        (positive_cnt + 1.96 ^ 2 / 2
            - 1.96 * sqrt(positive_cnt * (reviews_cnt - positive_cnt) / reviews_cnt + 1.96 ^ 2 / 4))
        / (reviews_cnt + 1.96 ^ 2) AS score
    FROM ({GAME_RECOMMENDATION_COUNTS}) JOIN ({GAME_GENRES}) USING (gameid)
    WHERE reviews_cnt >= 10 AND positive_cnt > 0)
QUALIFY genre_rank <= 10"""

STORE_RATING_VS_REVIEWS = f"""
SELECT overall_player_rating, count(*) AS games_cnt, sum(v.reviews_cnt)::BIGINT AS reviews_cnt,
    sum(positive_cnt) / sum(v.reviews_cnt) AS pooled_rate,
    median(positive_cnt / v.reviews_cnt) AS median_game_rate
FROM (
    SELECT DISTINCT gameid, overall_player_rating
    FROM ({NAMED_LISTINGS}) JOIN ({NAMED_PAGES}) USING (name))
JOIN ({GAME_RECOMMENDATION_COUNTS}) v USING (gameid) GROUP BY ALL"""

GAME_OWNERSHIP = f"""
SELECT gameid, count(*) AS owners_cnt,
    count(*) / (SELECT count(DISTINCT playerid) FROM ({SILVER_PURCHASED_GAMES})) AS owner_share,
    count(reviewed) AS reviewing_owners_cnt, count(reviewed) / count(*) AS review_rate
FROM ({OWNERSHIP})
LEFT JOIN (SELECT DISTINCT playerid, gameid, true AS reviewed FROM ({ID_KEYED_REVIEWS}))
    USING (playerid, gameid)
GROUP BY gameid"""

PLAYER_LIBRARY_VALUE = f"""
SELECT *, rank() OVER (ORDER BY value_cents DESC) AS value_rank
FROM (
    SELECT playerid, count(gameid) AS games_cnt, count(usd) AS priced_cnt,
        coalesce(sum(round(usd * 100)::BIGINT), 0)::BIGINT AS value_cents
    FROM (SELECT DISTINCT playerid FROM ({SILVER_PURCHASED_GAMES}))
    LEFT JOIN ({OWNERSHIP}) USING (playerid) LEFT JOIN ({SILVER_GAME_PRICES}) USING (gameid)
    GROUP BY ALL)"""

_OWNERSHIP_WITH_OWNER_COUNTS = (
    f"SELECT *, count(*) OVER (PARTITION BY gameid) AS owners FROM ({OWNERSHIP})"
)

GAMES_OWNED_TOGETHER = f"""
WITH owned AS ({_OWNERSHIP_WITH_OWNER_COUNTS})
SELECT *, row_number() OVER (
    PARTITION BY gameid ORDER BY jaccard DESC, other_gameid)::INTEGER AS neighbor_rank
FROM (
    SELECT a.gameid, b.gameid AS other_gameid, count(*) AS shared_owners,
        count(*) / (a.owners + b.owners - count(*)) AS jaccard
    FROM owned a JOIN owned b ON a.playerid = b.playerid AND a.gameid <> b.gameid
    GROUP BY a.gameid, b.gameid, a.owners, b.owners HAVING count(*) >= 3)
QUALIFY neighbor_rank <= 10"""

FREQUENT_GAME_BUNDLES = f"""
WITH everyone AS (SELECT *, count(DISTINCT playerid) OVER () AS n FROM ({_OWNERSHIP_WITH_OWNER_COUNTS})),
owned AS (SELECT *, owners / n AS share FROM everyone WHERE owners >= 5 AND 100 * owners >= n),
sets AS (
    SELECT a.gameid AS x, b.gameid AS y, NULL AS z, a.n, a.share * b.share AS expected
    FROM owned a JOIN owned b ON a.playerid = b.playerid AND a.gameid < b.gameid
    UNION ALL
    SELECT a.gameid, b.gameid, c.gameid, a.n, a.share * b.share * c.share
    FROM owned a JOIN owned b ON a.playerid = b.playerid AND a.gameid < b.gameid
    JOIN owned c ON a.playerid = c.playerid AND b.gameid < c.gameid)
SELECT concat_ws(',', x, y, z) AS bundle, CASE WHEN z IS NULL THEN 2 ELSE 3 END AS games_cnt,
    count(*) AS owners_cnt, count(*) / n / expected AS lift
FROM sets GROUP BY x, y, z, n, expected HAVING count(*) >= 5 AND 100 * count(*) >= n"""

COUNTRY_GENRE_PREFERENCE = f"""
WITH lines AS (
    SELECT *, (playerid, gameid) AS holding
    FROM ({OWNERSHIP}) JOIN ({PLAYER_COUNTRIES}) USING (playerid)
    JOIN ({GAME_GENRES}) USING (gameid)),
countries AS (SELECT country, count(DISTINCT holding) AS in_country FROM lines GROUP BY ALL),
genres AS (
    SELECT genre, count(*) / (SELECT count(DISTINCT holding) FROM lines) AS overall
    FROM lines GROUP BY genre)
SELECT country, genre, count(*) AS holdings_cnt, count(DISTINCT playerid) AS owners_cnt,
    count(*) / in_country AS genre_share, count(*) / in_country / overall AS lift
FROM lines JOIN countries USING (country) JOIN genres USING (genre)
GROUP BY country, genre, in_country, overall"""

REGIONAL_PRICE_INDEX = f"""
SELECT month_start, currency, count(*) AS games_cnt, min(ratio) AS min_ratio,
    median(ratio) AS median_ratio, max(ratio) AS max_ratio
FROM (
    SELECT {month_start("price_date")} AS month_start, currency, {amount("quoted")} / usd AS ratio
    FROM ({USD_PRICES}) UNPIVOT (quoted FOR currency IN (eur, gbp, jpy, rub))
    WHERE usd > 0 AND {amount("quoted")} > 0
    QUALIFY row_number() OVER (
        PARTITION BY gameid, currency, month_start ORDER BY price_date DESC, ratio DESC) = 1)
GROUP BY ALL"""

PRICE_AT_REVIEW_TIME = f"""
SELECT row_id, r.gameid, posted_date, price_date, usd
FROM (
    SELECT row_id, app_id AS gameid, {epoch_to_utc_date(epoch("text_created"))} AS posted_date
    FROM reviews_l WHERE app_id IS NOT NULL AND posted_date IS NOT NULL) r
ASOF LEFT JOIN ({DAILY_PRICES}) p ON r.gameid = p.gameid AND posted_date >= price_date"""

DISCOUNT_REVIEW_LIFT = f"""
WITH intervals AS (
    SELECT *, max(usd) OVER (PARTITION BY gameid ORDER BY valid_from) AS peak
    FROM ({PRICE_INTERVALS}) WHERE valid_to IS NOT NULL),
counted AS (
    SELECT i.gameid, valid_from, valid_to - valid_from AS days,
        CASE WHEN usd = peak THEN 'full' WHEN 2 * usd <= peak THEN 'deep' ELSE 'reduced' END
            AS price_band,
        count(recommended) AS reviews, count(*) FILTER (recommended) AS liked
    FROM intervals i LEFT JOIN ({SILVER_REVIEWS_L}) r
        ON r.gameid = i.gameid AND posted_date >= valid_from AND posted_date < valid_to
    GROUP BY ALL)
SELECT gameid, price_band, sum(days)::BIGINT AS days_cnt, sum(reviews)::BIGINT AS reviews_cnt,
    sum(reviews) / sum(days) AS reviews_per_day,
    sum(liked) / nullif(sum(reviews), 0) AS recommendation_rate
FROM counted GROUP BY ALL"""

UNIFIED_REVIEWS = f"""
SELECT 'reviews_l' AS source, gameid, playerid, posted_date, recommended,
    hours_played / 60 AS hours, helpful, funny
FROM ({SILVER_REVIEWS_L})
UNION ALL
SELECT 'reviews_m', gameid, NULL, NULL, recommended, hours_played, helpful, funny
FROM ({NAMED_REVIEWS}) LEFT JOIN ({UNAMBIGUOUS_NAMES}) USING (name)
UNION ALL
SELECT 'reviews_s', gameid::VARCHAR, playerid::VARCHAR, posted_date, NULL, NULL, helpful, funny
FROM ({SILVER_REVIEWS_S})"""

MONTHLY_GAME_SENTIMENT = f"""
WITH reviews AS (
    SELECT gameid, {month_start("posted_date")} AS month_start, recommended
    FROM ({SILVER_REVIEWS_L})),
calendar AS (
    SELECT gameid,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM reviews GROUP BY gameid),
months AS (
    SELECT gameid, month_start, count(recommended) AS reviews_cnt,
        count(*) FILTER (recommended) AS positive_cnt
    FROM calendar LEFT JOIN reviews USING (gameid, month_start) GROUP BY ALL)
SELECT *, reviews_cnt - lag(reviews_cnt) OVER so_far AS reviews_change,
    sum(positive_cnt) OVER recent / nullif(sum(reviews_cnt) OVER recent, 0) AS recent_rate,
    sum(positive_cnt) OVER so_far / sum(reviews_cnt) OVER so_far AS overall_rate
FROM months
WINDOW so_far AS (PARTITION BY gameid ORDER BY month_start),
    recent AS (PARTITION BY gameid ORDER BY month_start ROWS 2 PRECEDING)"""

REVIEW_BOMB_DAYS = f"""
WITH days AS (
    SELECT gameid, posted_date, count(*) AS reviews_cnt,
        count(*) FILTER (NOT recommended) AS negative_cnt
    FROM ({SILVER_REVIEWS_L}) GROUP BY ALL)
SELECT * FROM (
    SELECT *, (
        SELECT coalesce(sum(negative_cnt), 0)::BIGINT FROM days earlier
        WHERE earlier.gameid = days.gameid
            AND days.posted_date - earlier.posted_date BETWEEN 1 AND 28) AS prior_negative_cnt
    FROM days WHERE negative_cnt >= 5 AND 2 * negative_cnt > reviews_cnt)
WHERE 28 * negative_cnt > 5 * prior_negative_cnt"""

MOST_HELPFUL_REVIEWS = f"""
SELECT gameid, verdict AS recommended,
    row_number() OVER (PARTITION BY gameid, verdict ORDER BY helpful DESC, review_id)::INTEGER
        AS helpful_rank,
    review_id, helpful, review
FROM (
    SELECT app_id AS gameid, {boolean("recommended")} AS verdict, review_id,
        {integer("votes_helpful")} AS helpful, review
    FROM ({LATEST_REVIEW_VERSIONS}))
WHERE COLUMNS(*) IS NOT NULL QUALIFY helpful_rank <= 3"""

REVIEW_SEGMENT_CUBE = f"""
SELECT grouping(language, received_for_free, written_during_early_access)::INTEGER AS rollup_level,
    language, received_for_free, written_during_early_access, count(*) AS reviews_cnt,
    count(DISTINCT playerid) AS reviewers_cnt, avg(recommended::INTEGER) AS recommendation_rate,
    avg(hours_played / 60) AS avg_hours_played
FROM ({SILVER_REVIEWS_L})
GROUP BY CUBE (language, received_for_free, written_during_early_access) HAVING count(*) > 0"""

PLAYTIME_QUANTILES = f"""
SELECT gameid, recommended, n AS reviews_cnt,
    hours[(25 * n + 99) // 100] AS p25_hours, hours[(50 * n + 99) // 100] AS median_hours,
    hours[(75 * n + 99) // 100] AS p75_hours, hours[(95 * n + 99) // 100] AS p95_hours
FROM (
    SELECT gameid, recommended, count(*) AS n, list_sort(list(hours_played / 60)) AS hours
    FROM ({SILVER_REVIEWS_L}) GROUP BY ALL)"""

REVIEWER_COHORT_RETENTION = f"""
WITH reviews AS (
    SELECT playerid, posted_date,
        min({month_start("posted_date")}) OVER (PARTITION BY playerid) AS cohort_month
    FROM ({ID_KEYED_REVIEWS})),
cohorts AS (SELECT cohort_month, count(DISTINCT playerid) AS cohort_size FROM reviews GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, posted_date)::INTEGER AS months_since,
    count(DISTINCT playerid) AS active_cnt, cohort_size,
    count(DISTINCT playerid) / cohort_size AS retention
FROM reviews JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

REVIEW_TERMS_BY_VERDICT = rf"""
WITH counts AS (
    SELECT language, recommended, term, count(*) AS reviews_cnt
    FROM (
        SELECT language, recommended, unnest(list_distinct(list_transform(
            regexp_extract_all(review, '\pL+'), lambda word: lower(word)))) AS term
        FROM ({SILVER_REVIEWS_L}))
    GROUP BY ALL),
scored AS (
    SELECT *,
        (sum(reviews_cnt) OVER (PARTITION BY language, term) - reviews_cnt)::BIGINT AS other_cnt,
        reviews_cnt / (other_cnt + 1) AS score
    FROM counts)
SELECT *, row_number() OVER (
    PARTITION BY language, recommended ORDER BY score DESC, term)::INTEGER AS term_rank
FROM scored WHERE reviews_cnt >= 5 QUALIFY term_rank <= 20"""

STUDIO_GROUPS = f"""
WITH RECURSIVE credits AS (
    SELECT gameid, item AS studio FROM ({GAME_ATTRIBUTE_BRIDGE})
    WHERE attribute IN ('developers', 'publishers')),
links AS (SELECT DISTINCT a.studio, b.studio AS other FROM credits a JOIN credits b USING (gameid)),
reached AS (
    SELECT studio, studio AS origin FROM links GROUP BY studio HAVING min(other) = studio
    UNION
    SELECT other, origin FROM reached JOIN links USING (studio) WHERE origin < other),
members AS (SELECT studio, min(origin) AS group_name FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_name, count(DISTINCT studio) AS group_studios_cnt,
        count(DISTINCT gameid) AS group_games_cnt
    FROM members JOIN credits USING (studio) GROUP BY ALL)
SELECT * FROM members JOIN sizes USING (group_name)"""

REPEAT_REVIEW_BOMBERS = f"""
SELECT playerid, count(DISTINCT (gameid, posted_date)) AS bombs_cnt,
    count(DISTINCT gameid) AS games_cnt, min(posted_date) AS first_date,
    max(posted_date) AS last_date
FROM ({SILVER_REVIEWS_L}) JOIN ({REVIEW_BOMB_DAYS}) USING (gameid, posted_date)
WHERE NOT recommended GROUP BY playerid HAVING bombs_cnt >= 2"""

SALE_CALENDAR = f"""
WITH crawls AS (
    SELECT *, 0.9::DOUBLE * lag(usd) OVER (PARTITION BY gameid ORDER BY price_date) AS bar
    FROM ({DAILY_PRICES})),
cuts AS (
    SELECT gameid, c.price_date AS began,
        min(later.price_date) FILTER (later.usd >= c.bar) AS recovered
    FROM crawls c JOIN crawls later USING (gameid)
    WHERE c.bar > 0 AND c.usd < c.bar AND later.price_date >= c.price_date GROUP BY ALL),
short_cuts AS (
    SELECT gameid, began, least(coalesce(recovered, max(price_date)), began + 30) AS ended
    FROM cuts JOIN crawls USING (gameid) WHERE coalesce(price_date < recovered, true)
    GROUP BY gameid, began, recovered HAVING max(price_date) - began <= 30),
sales AS (
    FROM short_cuts s WHERE NOT EXISTS (
        FROM short_cuts o WHERE o.gameid = s.gameid AND o.began < s.began AND s.began <= o.ended))
SELECT price_date, count(gameid) AS crawled_cnt,
    (SELECT count(*) FROM sales WHERE began = price_date) AS started_cnt,
    (SELECT count(*) FROM sales WHERE ended = price_date) AS ended_cnt,
    (SELECT count(*) FROM sales WHERE began <= price_date AND price_date < ended) AS on_sale_cnt
FROM (FROM crawls UNION ALL BY NAME SELECT ended AS price_date FROM sales) GROUP BY price_date"""

PRICE_CRAWL_GAPS = f"""
SELECT gameid, count(*) AS crawl_days, max(gap) AS longest_gap_days, max(price_date) AS last_date,
    max(max(price_date)) OVER () - max(price_date) AS age_days
FROM (
    SELECT *, lead(price_date) OVER (PARTITION BY gameid ORDER BY price_date) - price_date AS gap
    FROM ({DAILY_PRICES}))
GROUP BY gameid"""

LAUNCH_CURVE = f"""
WITH releases AS (
    SELECT gameid, min(release_date) AS released FROM ({SILVER_GAMES_LIST}) GROUP BY gameid),
months AS (
    SELECT genre, date_diff('month', released, posted_date) AS months_since,
        count(DISTINCT gameid) AS games_cnt, count(*) AS reviews_cnt,
        avg(recommended::INTEGER) AS recommendation_rate
    FROM ({SILVER_REVIEWS_L}) JOIN releases USING (gameid) JOIN ({GAME_GENRES}) USING (gameid)
    WHERE released IS NOT NULL GROUP BY ALL)
SELECT *, sum(reviews_cnt) OVER (PARTITION BY genre ORDER BY months_since)
    / sum(reviews_cnt) OVER (PARTITION BY genre) AS share_so_far
FROM months"""

EARLY_ACCESS_SHIFT = f"""
SELECT gameid, count(*) FILTER (early) AS early_cnt, avg(liked) FILTER (early) AS early_rate,
    count(*) FILTER (NOT early) AS released_cnt, avg(liked) FILTER (NOT early) AS released_rate,
    (released_rate - early_rate)
        / nullif(sqrt(var_pop(liked) * (1 / early_cnt + 1 / released_cnt)), 0) AS z_score
FROM (
    SELECT gameid, written_during_early_access AS early, recommended::INTEGER AS liked
    FROM ({SILVER_REVIEWS_L}))
GROUP BY gameid HAVING early_cnt >= 5 AND released_cnt >= 5"""

SYSTEM_REQUIREMENTS_TREND = f"""
WITH lists AS (
    SELECT year({parse_store_date("release_date")}) AS release_year,
        unnest(['minimum', 'recommended']) AS level,
        unnest([minimum_system_requirement, recommend_system_requirement]) AS text
    FROM games_description),
sizes AS (
    SELECT release_year, level, regexp_extract(
        lower(unnest({parse_json_or_single_quoted_list("text")})),
        '^[[:space:]]*([a-z]+):[[:space:]]*([0-9]{{1,9}}(?:[.][0-9]+)?)[[:space:]]*(mb|gb)',
        ['resource', 'size', 'unit']) AS part
    FROM lists WHERE release_year IS NOT NULL)
SELECT release_year, level, resource, count(*) AS stated_cnt, quantile_disc(gb, 0.5) AS median_gb,
    quantile_disc(gb, 0.9) AS p90_gb
FROM (
    SELECT *, part.resource, part.size::DOUBLE / if(part.unit = 'mb', 1024, 1) AS gb
    FROM sizes WHERE part.resource <> '')
GROUP BY ALL"""
