"""DuckDB reference queries that tests use to verify the checks and audits."""

from ludolake.analytics.duckdb_sql import ID_KEYED_REVIEWS
from ludolake.cleaning.duckdb_sql import (
    DROP_REASONS,
    SILVER_GAME_PRICES,
    SILVER_GAMES_LIST,
    SILVER_PURCHASED_GAMES,
    SILVER_REVIEWS_L,
    STRICT_VALUES,
    is_dropped,
    is_unreadable,
)
from ludolake.functions.duckdb_sql import (
    amount,
    boolean,
    epoch,
    integer,
    iso_date,
    month_start,
    number,
    trim,
    epoch_to_utc_date,
)
from ludolake.plans.duckdb_sql import (
    CSV_DELIVERY_LOAD,
    NAMED_LISTINGS,
    NAMED_PAGES,
    NAMED_REVIEWS,
    PARSED_FILES,
    delivered,
)
from ludolake.quality.bronze_audits import NATURAL_KEYS, REFERENCES
from ludolake.quality.checks import standard_checks
from ludolake.schemas import RAW_COLUMNS

BRONZE_DUPLICATE_CHECK = """
SELECT 'games_list' AS table_name, 'gameid' AS column_name, count(gameid) AS duplicate_count,
    count(gameid) = 0 AS passed
FROM (SELECT gameid FROM games_list GROUP BY gameid HAVING count(*) > 1)"""


def _key_audit_sql(table: str, key: tuple[str, ...]) -> str:
    data_columns = ", ".join(
        f'"{column}"' for column in RAW_COLUMNS[table] if column != "row_id"
    )
    return f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_cnt,
        coalesce(sum(n) FILTER (NOT keyed), 0)::BIGINT AS null_key_rows,
        count(*) FILTER (keyed AND n > 1) AS duplicate_keys,
        coalesce(sum(n - 1) FILTER (keyed), 0)::BIGINT AS surplus_rows,
        count(*) FILTER (keyed AND variants > 1) AS conflicting_keys
    FROM (
        SELECT ({" || ".join(key)}) IS NOT NULL AS keyed, count(*) AS n,
            count(DISTINCT [{data_columns}]) AS variants
        FROM {table} GROUP BY {", ".join(key)})"""


KEY_DUPLICATE_AUDIT = " UNION ALL ".join(
    _key_audit_sql(*entry) for entry in NATURAL_KEYS.items()
)


def _orphan_audit_sql(table: str, column: str, parent: str) -> str:
    ids_sql = f"SELECT {column} AS id FROM {table}"
    if column == "library":
        ids_sql = f"SELECT unnest(library) AS id FROM ({SILVER_PURCHASED_GAMES})"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(id) AS reference_cnt,
        count(id) FILTER (orphan) AS orphan_cnt, count(DISTINCT id) FILTER (orphan) AS orphan_ids
    FROM (
        SELECT id, NOT EXISTS (FROM {parent} WHERE {NATURAL_KEYS[parent][0]} = id) AS orphan
        FROM ({ids_sql}))"""


ORPHAN_REFERENCE_AUDIT = " UNION ALL ".join(
    _orphan_audit_sql(*entry) for entry in REFERENCES
)

BRONZE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        coalesce(sum(n), 0)::BIGINT AS row_cnt,
        coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_cnt, count(v) AS distinct_cnt,
        max(length(v))::INTEGER AS max_length,
        first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
        coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_cnt
    FROM (SELECT "{column}" AS v, count(*) AS n FROM {table} GROUP BY ALL)"""
    for table, columns in RAW_COLUMNS.items()
    for column in columns
)

LATE_REVIEW_AUDIT = f"""
SELECT {month_start(epoch_to_utc_date("updated"))} AS month_start, count(*) AS row_cnt,
    count(*) FILTER (delay > 86400) AS over_day_cnt,
    count(*) FILTER (delay > 604800) AS over_week_cnt, max(delay) AS max_delay_seconds
FROM (
    SELECT updated, max(updated) OVER (ORDER BY length(row_id), row_id) - updated AS delay
    FROM (SELECT row_id, {epoch("text_updated")} AS updated FROM reviews_l)
    WHERE updated IS NOT NULL)
GROUP BY ALL"""


def _outcome_counts_sql(table: str) -> str:
    reasons = dict(DROP_REASONS[table])
    if table == "game_prices":
        price_date = iso_date("date_acquired")
        reasons["not_latest"] = (
            f"{price_date} < max({price_date}) FILTER (usd IS NOT NULL) OVER (PARTITION BY gameid)"
        )
    reasons["unreadable"] = is_unreadable(table)
    cases = " ".join(
        f"WHEN {condition} THEN '{outcome}'" for outcome, condition in reasons.items()
    )
    return f"""
    SELECT '{table}' AS table_name, outcome, count(*) AS row_cnt
    FROM (SELECT CASE {cases} ELSE 'passed' END AS outcome FROM {table}) GROUP BY outcome"""


SILVER_REJECT_REASONS = " UNION ALL ".join(
    _outcome_counts_sql(table) for table in RAW_COLUMNS
)

CSV_FILE_VALIDATION = f"""
SELECT file_id, target_table,
    CASE WHEN width IS NULL THEN 'unknown_target' WHEN NOT quotes_close THEN 'unclosed_quote'
        WHEN misfit IS NOT NULL THEN 'wrong_field_count' WHEN len(records) = 0 THEN 'no_records'
        ELSE 'ok' END AS status,
    CASE WHEN width IS NOT NULL AND quotes_close THEN len(records)::INTEGER END AS record_cnt,
    CASE WHEN status = 'wrong_field_count' THEN misfit END AS first_bad_record
FROM (
    SELECT *, list_position(list_transform(records, lambda r: len(r) <> width), true) AS misfit
    FROM ({PARSED_FILES}))"""


def _load_blockers_sql(table: str, values: dict[str, str]) -> str:
    column_checks = ", ".join(
        f"{{'column_name': '{column}', 'raw_value': {column}, 'fails': {value} IS NULL}}"
        for column, value in values.items()
    )
    return f"""
    SELECT file_id, record_no, '{table}' AS target_table, column_name, raw_value
    FROM (
        SELECT file_id, record_no, unnest([{column_checks}], recursive := true)
        FROM {delivered(table)} WHERE NOT {is_dropped(table)})
    WHERE fails"""


DELIVERY_LOAD_BLOCKERS = " UNION ALL ".join(
    _load_blockers_sql(*entry) for entry in STRICT_VALUES.items()
)

NAME_MATCH_AUDIT = f"""
SELECT source, used.game_name, row_cnt,
    count(DISTINCT gameid) FILTER (used.game_name = listed.game_name) AS exact_games,
    count(DISTINCT gameid) FILTER (
        lower({trim("used.game_name")}) = lower({trim("listed.game_name")})) AS trimmed_games,
    count(DISTINCT gameid) AS collapsed_games,
    CASE count(DISTINCT gameid) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END
        AS status
FROM (
    SELECT 'reviews_m' AS source, game_name, name, count(*) AS row_cnt
    FROM ({NAMED_REVIEWS}) GROUP BY ALL
    UNION ALL
    SELECT 'games_description', game_name, name, count(*) FROM ({NAMED_PAGES}) GROUP BY ALL) used
LEFT JOIN ({NAMED_LISTINGS}) listed USING (name)
GROUP BY source, used.game_name, row_cnt"""

# DuckDB measures edit distance in bytes, so each pair is first mapped to single-byte characters.
FUZZY_TITLE_MATCH = f"""
WITH titles AS (SELECT name AS title, gameid FROM ({NAMED_LISTINGS})),
lost AS (
    SELECT name AS name_key, count(*) AS reviews_cnt FROM ({NAMED_REVIEWS})
    WHERE name NOT IN (SELECT title FROM titles) GROUP BY ALL),
pairs AS (
    SELECT name_key, title, gameid,
        array_to_string(list_sort(list_distinct(string_split(name_key || title, ''))), '')
            AS letters,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes
    FROM lost JOIN titles ON abs(length(name_key) - length(title)) <= 2),
nearest AS (
    SELECT name_key, gameid,
        levenshtein(translate(name_key, letters, bytes), translate(title, letters, bytes))::INTEGER
            AS edit_distance
    FROM pairs WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY edit_distance, gameid) = 1)
SELECT * FROM lost LEFT JOIN nearest USING (name_key)"""

OVERVIEW_COVERAGE_FUNNEL = f"""
SELECT gameid, reviews_cnt,
    CASE WHEN listed IS NULL THEN 'unlisted' WHEN dated IS NULL THEN 'rejected_listing'
        WHEN dated = 0 THEN 'no_release_date' WHEN usd IS NULL THEN 'no_price'
        ELSE 'included' END AS status,
    CASE WHEN status = 'included' THEN dated * dated ELSE 0 END AS times_counted
FROM (SELECT gameid, count(*) AS reviews_cnt FROM ({SILVER_REVIEWS_L}) GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT gameid, true AS listed FROM games_list) USING (gameid)
LEFT JOIN (SELECT gameid, count(release_date) AS dated FROM ({SILVER_GAMES_LIST}) GROUP BY ALL)
    USING (gameid)
LEFT JOIN ({SILVER_GAME_PRICES}) USING (gameid)"""

CROSS_SOURCE_REVIEW_OVERLAP = f"""
WITH firsts AS (
    SELECT source, playerid, gameid, min(posted_date) AS day FROM ({ID_KEYED_REVIEWS}) GROUP BY ALL)
SELECT gameid, count(*) FILTER (s.day IS NULL) AS only_large_cnt,
    count(*) FILTER (l.day IS NULL) AS only_small_cnt, count(l.day - s.day) AS both_cnt,
    count(*) FILTER (l.day = s.day) AS same_date_cnt
FROM (FROM firsts WHERE source = 'reviews_l') l
FULL JOIN (FROM firsts WHERE source = 'reviews_s') s USING (playerid, gameid)
GROUP BY ALL"""

_SQL_PARSERS = {
    "text": str,
    "integer": integer,
    "number": number,
    "amount": amount,
    "boolean": boolean,
    "verdict": lambda text: f"if(lower({trim(text)}) SIMILAR TO '(not )?recommended', 1, NULL)",
    "epoch": epoch,
    "date": iso_date,
    "id_list": lambda column: STRICT_VALUES["purchased_games"][column],
}

BRONZE_VALUE_CHECKS = " UNION ALL ".join(
    f"""SELECT '{check.table}' AS table_name, '{check.column}' AS column_name,
        '{check.expect}' AS expected, count(*) AS row_cnt,
        count(*) - count({_SQL_PARSERS[check.expect](check.column)}) AS failing_cnt,
        100 * failing_cnt <= {check.max_percent} * row_cnt AS passed
    FROM {check.table}""" for check in standard_checks().values
)

_STORED_RECORDS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, list_value(*COLUMNS(*)) AS fields FROM {table}"
    for table in RAW_COLUMNS
)
_COLUMN_NAMES = " ".join(
    f"WHEN '{t}' THEN {list(columns)}" for t, columns in RAW_COLUMNS.items()
)

DELIVERY_DRIFT_AUDIT = f"""
WITH cells AS (
    SELECT table_name, unnest(CASE table_name {_COLUMN_NAMES} END) AS column_name,
        unnest(fields) AS cell, is_new
    FROM (
        SELECT *, false AS is_new FROM ({_STORED_RECORDS})
        UNION ALL SELECT target_table, fields, true FROM ({CSV_DELIVERY_LOAD}))),
shapes AS (
    SELECT table_name, column_name,
        CASE WHEN cell IS NULL THEN 'null' WHEN cell = '' THEN 'empty'
            WHEN cell SIMILAR TO '[+-]?[0-9]{{1,8}}' THEN 'integer'
            WHEN cell SIMILAR TO '[+-]?[0-9]{{9,13}}' THEN 'long integer'
            WHEN cell SIMILAR TO '[+-]?[0-9]+' THEN 'very long integer'
            WHEN cell SIMILAR TO '[+-]?[0-9,]*[.]?[0-9]*' THEN 'decimal'
            WHEN regexp_matches(cell, '^[0-9]{{4}}-[0-9][0-9]?-[0-9]') THEN 'date'
            WHEN starts_with(cell, '[') THEN 'list'
            WHEN length(cell) <= 40 AND NOT contains(cell, ' ') THEN 'word'
            WHEN length(cell) <= 60 THEN 'phrase' ELSE 'text' END AS shape,
        count(*) FILTER (NOT is_new) AS old_cnt, count(*) FILTER (is_new) AS new_cnt
    FROM cells GROUP BY ALL),
shares AS (
    SELECT *, (2 * old_cnt + 1) / sum(2 * old_cnt + 1) OVER col AS p,
        (2 * new_cnt + 1) / sum(2 * new_cnt + 1) OVER col AS q
    FROM shapes WINDOW col AS (PARTITION BY table_name, column_name))
SELECT table_name, column_name, sum(old_cnt)::BIGINT AS stored_cnt,
    sum(new_cnt)::BIGINT AS delivered_cnt, last(shape ORDER BY q - p, shape) AS grown_shape,
    sum((q - p) * ln(q / p)) AS stability_index, stability_index > 0.25 AS drifted
FROM shares GROUP BY table_name, column_name HAVING stored_cnt > 0 AND delivered_cnt > 0"""
