"""CLI tests. Each command starts with an empty catalog to simulate a new process."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from ludolake.cli import main
from ludolake.schemas import RAW_TABLES
from ludolake.sources.jdbc import Database
from tests.samples import csv_text, delivery, listing, price, review, to_epoch_seconds
from tests.support import (
    assert_same_rows,
    make_raw_df,
    collect_sorted_tuples,
    write_exports,
)

TABLES = {
    "games_list": [listing(), listing()],
    "players": [{"playerid": "7", "country": "Ardovia"}],
    "game_prices": [price("10")],
    "reviews_l": [review(), review(recommended=False)],
}


@pytest.fixture
def run(reopen_lake):
    return lambda *args: main(["--warehouse", reopen_lake().location, *map(str, args)])


def test_nightly_run_from_csv_to_the_serving_database(
    spark, run, reopen_lake, tmp_path, capsys
):
    for table in RAW_TABLES:
        (tmp_path / f"{table}.csv").write_text(csv_text(table, TABLES.get(table, [])))
    (tmp_path / "games_list.csv").rename(tmp_path / "all games.csv")
    assert run("run", tmp_path, "--file", "games_list=all games.csv") == 0
    assert "dm_price_vs_feedback" in capsys.readouterr().out
    assert run("check") == 1
    assert "FAILED: games_list.gameid" in capsys.readouterr().out

    run("build-gold", "--dedupe-games")
    assert (
        reopen_lake()
        .gold.table("dm_price_vs_feedback")
        .read()
        .first()
        .reviews_total_cnt
        == 2
    )

    run("report", "overview_corrected", "--save")
    report_df = reopen_lake().gold.table("overview_corrected").read()
    assert collect_sorted_tuples(report_df) == [
        ("1", "Moss Garden", 10.0, 2, 0.5, 2.0, 1)
    ]

    database = Database.in_process(spark)
    database.register_catalog(spark, "serving")
    run("publish", "dm_player_engagement")
    run("copy-table", database.url, "dm_player_engagement", "echo", "--drop-first")
    lake = reopen_lake()
    assert_same_rows(lake.raw("echo"), lake.gold.table("dm_player_engagement").read())


def test_staging_tables_persist_across_commands(run, reopen_lake, tmp_path):
    (tmp_path / "players.csv").write_text(csv_text("players", TABLES["players"]))
    run("init-staging")
    run("load-csv", "players", tmp_path / "players.csv")
    assert collect_sorted_tuples(reopen_lake().staging.table("players").read()) == [
        ("7", "Ardovia", None)
    ]


def test_full_and_sliced_loads_can_be_interleaved(run, reopen_lake, tmp_path):
    export_args = ("--exports", write_exports(tmp_path / "exports", **TABLES))
    full_load_args = ("build-silver", "--tables", "reviews_l")
    steps = [
        (full_load_args, 2),
        (("load-slices", "monday"), 2),
        ((*full_load_args, "--append"), 4),
        (("load-slices", "tuesday"), 2),
        (full_load_args, 2),
    ]
    for args, expected_count in steps:
        run(*args, *export_args)
        assert reopen_lake().cleaned("reviews_l").count() == expected_count


def test_merges_and_streams_expose_current_rows_by_table_name(
    spark, run, reopen_lake, tmp_path
):
    files = [delivery(2, "reviews_l", [review()])]
    export_dir = write_exports(tmp_path / "exports", **TABLES, csv_files=files)
    reopen_lake().bronze.table("reviews_l").replace(
        make_raw_df(spark, "reviews_l", [review()])
    )
    run("merge-reviews", export_dir)
    run("merge-prices", export_dir)
    for usd in ("3", "4"):
        make_raw_df(spark, "game_prices", [price(usd)]).write.parquet(
            f"{tmp_path}/crawls", "append"
        )
        run("stream", "latest_prices", tmp_path / "crawls")

    lake = reopen_lake()
    expected_counts = {"current_reviews": 2, "price_history": 1, "latest_prices": 1}
    assert {
        table: lake.cleaned(table).count() for table in expected_counts
    } == expected_counts


def test_every_incremental_load_propagates_to_marts(spark, run, reopen_lake, tmp_path):
    files = [delivery(n, table, rows) for n, (table, rows) in enumerate(TABLES.items())]
    new_rows = [review(text_created=to_epoch_seconds("2022-03-01"))] * 3
    export_dir = write_exports(
        tmp_path / "exports", reviews_l=new_rows, csv_files=files
    )
    make_raw_df(spark, "reviews_l", [review()]).write.parquet(f"{tmp_path}/arriving")
    database = Database.in_process(spark)
    database.register_catalog(spark, "serving")

    def publish_and_get_review_count() -> int:
        run("publish", "dm_player_engagement")
        return database.read(spark, "dm_player_engagement").first().reviews_total_cnt

    run("append-deliveries", export_dir, "--refresh-marts")
    assert publish_and_get_review_count() == 2
    run("backfill", "2022-01", "2022-12", "--exports", export_dir)
    run("stream", "streamed_reviews", tmp_path / "arriving")
    run("build-gold")
    assert publish_and_get_review_count() == 6
    for _ in range(2):
        run("refresh-engagement", export_dir, 0)
        assert publish_and_get_review_count() == 9
    run("build-gold")
    run("refresh-engagement", export_dir, 1)
    assert publish_and_get_review_count() == 12


def test_superseded_versions_are_listed_but_not_deleted(
    run, reopen_lake, tmp_path, capsys
):
    export_dir = write_exports(tmp_path / "exports", **TABLES)
    files = []
    for _ in range(2):
        run("build-silver", "--tables", "players", "--exports", export_dir)
        (file,) = reopen_lake().cleaned("players").inputFiles()
        files.append(Path(urlparse(file).path))
    run("list-superseded")
    output_lines = capsys.readouterr().out.splitlines()
    assert [(str(file.parent) in output_lines, file.exists()) for file in files] == [
        (True, True),
        (False, True),
    ]


def test_missing_input_reports_table_name_and_distinct_exit_code(run, capsys):
    assert run("check") == 2
    assert "games_list" in capsys.readouterr().err
