"""Tests for the silver and gold builds against hand-computed expected results."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ludolake.cleaning import SILVER_RULES
from ludolake.concurrency import PARALLEL_LOADS_SETTING
from ludolake.plans import medallion, silver
from ludolake.plans.duckdb_sql import GOLD_TABLES, SILVER_TABLES
from ludolake.quality.checks import (
    bronze_duplicate_check,
    bronze_value_checks,
    parse_checks,
)
from ludolake.quality.drift import delivery_drift_audit
from ludolake.schemas import RAW_TABLES
from ludolake.sources.csv_exports import write_export
from ludolake.sources.datasets import ParquetExports
from tests.samples import delivery, listing, price, review, short_review
from tests.support import (
    assert_same_rows,
    make_raw_df,
    collect_records,
    run_sql,
    collect_sorted_tuples,
    write_exports,
)

NAMED_REVIEW = {
    "hours_played": "1,200",
    "helpful": "0",
    "funny": "0",
    "recommendation": "Not Recommended",
    "game_name": " MOSS GARDEN",
}

# Each case: table name, a valid row, an override that makes it unparseable, and a required column.
UNREADABLE = [
    ("game_prices", price("5"), {"usd": "Free"}, "date_acquired"),
    (
        "purchased_games",
        {"playerid": "7", "library": "[1]"},
        {"library": "[1, 2"},
        "playerid",
    ),
    ("reviews_s", short_review(), {"helpful": "2147483648"}, "posted"),
    ("reviews_m", NAMED_REVIEW, {"funny": "-2147483649"}, "recommendation"),
    ("reviews_l", review(), {"received_for_free": "yes"}, "votes_funny"),
]


@pytest.fixture
def store(spark, tmp_path):
    folders = (tmp_path / f"store{i}" for i in range(9))
    return lambda **tables: ParquetExports(
        spark, write_exports(next(folders), **tables)
    )


@pytest.mark.parametrize(("table", "clean", "damage", "needed"), UNREADABLE)
def test_unparseable_value_fails_load_unless_row_is_dropped(
    lake, store, table, clean, damage, needed
):
    source_with_null = store(**{table: [clean, {**clean, **damage, needed: None}]})
    loaded_rows = collect_records(
        silver.load_table(source_with_null, lake.silver, table).read()
    )
    assert len(loaded_rows) == 1
    with pytest.raises(Exception, match=f"Unreadable {table}.{next(iter(damage))}"):
        silver.load_table(
            store(**{table: [clean, clean, {**clean, **damage}]}), lake.silver, table
        )
    assert_same_rows(lake.cleaned(table), loaded_rows)


def test_latest_price_is_max_on_latest_date_with_a_price(spark):
    price_rows = [
        price("Free", "2024-1-1"),
        price("9", "2024-01-02"),
        price("1,000", " 2024-1-2"),
        price(None, "2024-01-03"),
        price("5", "2024-01-04 08:30:00"),
    ]
    cleaned_df = SILVER_RULES["game_prices"].clean(
        make_raw_df(spark, "game_prices", price_rows)
    )
    assert collect_sorted_tuples(cleaned_df) == [("1", 1000.0)]


def test_failed_load_aborts_layer_and_keeps_completed_tables(lake, store, configure):
    configure({PARALLEL_LOADS_SETTING: "1"})
    with pytest.raises(Exception, match="Unreadable game_prices"):
        silver.build_silver(
            store(games_list=[listing()], game_prices=[price("Free")]), lake.silver
        )
    (game,) = collect_sorted_tuples(lake.cleaned("games_list"))
    assert game == ("1", "Moss Garden", ["Puzzle"], date(2020, 1, 2))
    assert not lake.silver.table("purchased_games").exists()


def test_duplicate_check_uses_configured_threshold(spark, store):
    source = store(
        players=[
            {"playerid": player_id} for player_id in ("1", "1", "1", "01", None, None)
        ]
    )
    template = (
        '[[duplicates]]\ntable = "players"\ncolumn = "playerid"\nmax_duplicates = {}\n'
    )
    result_df = bronze_duplicate_check(
        spark, source, parse_checks(template.format(0) + template.format(1))
    )
    assert collect_sorted_tuples(result_df) == [
        ("players", "playerid", 1, False),
        ("players", "playerid", 1, True),
    ]


def test_value_check_passes_up_to_max_percent(spark, store):
    source = store(game_prices=[price(usd) for usd in ("1,199.00", "5", "Free", None)])
    template = '[[values]]\ntable = "game_prices"\ncolumn = "usd"\nexpect = "{}"\nmax_percent = 50\n'
    checks = parse_checks(template.format("amount") + template.format("number"))
    assert [
        row[2:]
        for row in collect_sorted_tuples(bronze_value_checks(spark, source, checks))
    ] == [
        ("amount", 4, 2, True),
        ("number", 4, 3, False),
    ]
    with pytest.raises(ValueError, match="money"):
        parse_checks(template.format("money"))


def test_drift_audit_detects_swapped_columns(spark, store):
    baseline_rows = [price(f"{dollars}.99") for dollars in range(40)]
    swapped_rows = [
        {**row, "usd": row["date_acquired"], "date_acquired": row["usd"]}
        for row in baseline_rows
    ]
    source = store(
        game_prices=baseline_rows, csv_files=[delivery(1, "game_prices", swapped_rows)]
    )
    drifted_df = delivery_drift_audit(spark, source).filter("drifted")
    assert collect_sorted_tuples(drifted_df.select("column_name", "grown_shape")) == [
        ("date_acquired", "decimal"),
        ("usd", "date"),
    ]


def test_drift_audit_detects_swapped_ids(spark, store):
    baseline_rows = [
        short_review(playerid=f"{83 * 10**15 + n}", gameid=f"{n}") for n in range(40)
    ]
    swapped_rows = [
        {**row, "playerid": row["gameid"], "gameid": row["playerid"]}
        for row in baseline_rows
    ]
    source = store(
        reviews_s=baseline_rows, csv_files=[delivery(1, "reviews_s", swapped_rows)]
    )
    drifted_df = delivery_drift_audit(spark, source).filter("drifted")
    assert collect_sorted_tuples(drifted_df.select("column_name")) == [
        ("gameid",),
        ("playerid",),
    ]


def assert_silver_and_gold_match_sql(lake, folder):
    for namespace, tables in ((lake.silver, SILVER_TABLES), (lake.gold, GOLD_TABLES)):
        for table, sql in tables.items():
            assert_same_rows(namespace.table(table).read(), run_sql(sql, folder))


def test_missing_export_fails_run_before_any_load(lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        medallion.run_from_csv(lake, str(tmp_path))
    assert not any(Path(lake.location).rglob("*.parquet"))


def test_failed_run_resumes_after_restart(spark, reopen_lake, store, tiny_store):
    exports = ParquetExports(spark, tiny_store)
    tables = {table: collect_records(exports.raw(table)) for table in RAW_TABLES}
    tables["reviews_l"].append(review(recommended="yes"))
    lake = reopen_lake()
    with pytest.raises(Exception, match="Unreadable reviews_l"):
        medallion.build_silver_and_gold(lake, lake.journal("night"), store(**tables))
    assert lake.cleaned("reviews_l").isEmpty()
    assert not any(step.startswith("gold") for step in lake.journal("night").steps())

    lake = reopen_lake()
    medallion.build_silver_and_gold(lake, lake.journal("night"), exports)
    assert_silver_and_gold_match_sql(lake, tiny_store)
    report = collect_records(medallion.run_report(lake, lake.journal("night")))
    assert {row["table_name"]: row["attempts"] for row in report} == {
        **dict.fromkeys([*SILVER_TABLES, *GOLD_TABLES], 1),
        "reviews_l": 2,
    }
