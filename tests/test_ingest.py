"""Tests for ingesting raw data into staging and bronze and publishing marts to a database."""

import zlib
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from ludolake.operators.rows import literal_rows
from ludolake.plans import catalog, staging
from ludolake.sources.adopted import ExternalTable
from ludolake.sources.jdbc import UPLOAD_ATTEMPTS, Database
from ludolake.sources.tables import run_script
from tests.samples import csv_text
from tests.support import (
    assert_same_rows,
    snapshot_parquet_files,
    make_raw_df,
    collect_sorted_tuples,
)

PLAYERS = [
    {"playerid": "1", "country": "Côte d'Ambrel", "created": ""},
    {"playerid": "1", "country": "Côte d'Ambrel", "created": ""},
    {"playerid": "1", "country": " padded\r\n", "created": "🙂" * 40_000},
    {"playerid": "2", "country": None, "created": 'say "hi", \\'},
    {"playerid": None, "country": None, "created": None},
]


@pytest.fixture
def players(spark):
    return make_raw_df(spark, "players", PLAYERS)


@pytest.fixture
def database(spark, players):
    database = Database.in_process(spark)
    database.replace_rows(players, "players")
    return database


def test_refresh_validates_table_and_file_and_replaces_rows(lake, tmp_path):
    path = tmp_path / "players.csv"
    table = lake.staging.table("players")
    with pytest.raises(LookupError, match="players"):
        staging.refresh_table(table, str(path))
    staging.create_staging(lake.staging)
    with pytest.raises(FileNotFoundError):
        staging.refresh_table(table, str(path))

    path.write_bytes(csv_text("players", PLAYERS).encode())
    for _ in range(2):
        staging.refresh_table(table, str(path))
    path.write_text("playerid,country,created\none field\n")
    with pytest.raises(Exception, match="players.csv"):
        staging.refresh_table(table, str(path))
    staging.create_staging(lake.staging)
    assert_same_rows(table.read(), PLAYERS)


def test_failed_refresh_is_retried(lake, tmp_path, monkeypatch):
    path = tmp_path / "players.csv"
    original_read = staging.read_export
    path.write_bytes(csv_text("players", PLAYERS).encode())

    def fail_once(*args):
        monkeypatch.setattr(staging, "read_export", original_read)
        raise ConnectionError

    monkeypatch.setattr(staging, "read_export", fail_once)
    staging.create_staging(lake.staging)
    staging.refresh_table(lake.staging.table("players"), str(path))
    assert_same_rows(lake.staging.table("players").read(), PLAYERS)


@pytest.mark.parametrize(
    ("kind", "row_hash"),
    [
        (
            "postgresql",
            """ABS(CAST(hashtext(concat_ws(',', "a", "b""c")) AS BIGINT))""",
        ),
        ("mysql", """CRC32(CONCAT_WS(',', `a`, `b"c`))"""),
        ("clickhouse", """cityHash64(toString(tuple("a", "b""c")))"""),
    ],
)
def test_hash_predicates_use_database_dialect(kind, row_hash):
    predicates = Database(f"jdbc:{kind}://db.invalid/store").hash_predicates(
        ["a", 'b"c'], 2
    )
    assert predicates == [f"MOD({row_hash}, 2) = 0", f"MOD({row_hash}, 2) = 1"]


def test_script_stores_typed_literals_as_strings(spark, lake):
    staging.create_staging(lake.staging)
    table = lake.staging.table("players")
    script = """
        INSERT INTO IDENTIFIER(:t)
        VALUES (83199999999999901, 'semi;colon', TIMESTAMP '2020-02-29 07:05:00');
        INSERT INTO IDENTIFIER(:t) SELECT count(*), NULL, DATE '2021-03-04' FROM IDENTIFIER(:t);
    """
    run_script(spark, script, t=table.identifier)
    assert collect_sorted_tuples(table.read()) == [
        ("1", None, "2021-03-04"),
        ("83199999999999901", "semi;colon", "2020-02-29 07:05:00"),
    ]


def test_database_is_resolved_and_queried_via_catalog(spark, database):
    database.register_catalog(spark, "shop")
    assert Database.from_catalog(spark, "shop").url == database.url
    assert spark.sql("SELECT * FROM shop.APP.PLAYERS").count() == len(PLAYERS)
    with pytest.raises(LookupError, match="elsewhere"):
        Database.from_catalog(spark, "elsewhere")


def test_repr_hides_password():
    # The URL and credentials are dummy values.
    assert "secret" not in repr(
        Database("jdbc:postgresql://db.invalid/shop", "etl", "secret")
    )


@pytest.mark.parametrize("doubled_uploads", [1, UPLOAD_ATTEMPTS])
def test_duplicate_uploads_are_never_published(
    spark, database, monkeypatch, doubled_uploads
):
    original_append = Database.append_rows
    pending_faults = [True] * doubled_uploads

    def append_with_simulated_retry(self, df, table, **options):
        original_append(self, df, table, **options)
        if not df.isEmpty() and pending_faults and pending_faults.pop():
            original_append(self, df, table, **options)

    monkeypatch.setattr(Database, "append_rows", append_with_simulated_retry)
    should_fail = doubled_uploads == UPLOAD_ATTEMPTS
    with (
        pytest.raises(RuntimeError, match="unchanged") if should_fail else nullcontext()
    ):
        database.replace_rows(make_raw_df(spark, "players", PLAYERS[:1]), "players")
    assert_same_rows(
        database.read(spark, "players"), PLAYERS if should_fail else PLAYERS[:1]
    )
    tables_query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
    assert collect_sorted_tuples(database.read(spark, tables_query)) == [("PLAYERS",)]


def test_failed_replace_preserves_published_rows(spark, database):
    database.replace_rows(spark.range(2), "never_null")
    with pytest.raises(Exception, match="cannot accept a NULL"):
        database.replace_rows(
            literal_rows(spark, [(5,), (None,)], "id bigint"), "never_null"
        )
    assert collect_sorted_tuples(database.read(spark, "never_null")) == [(0,), (1,)]


def test_external_table_reads_folders_in_place(
    spark, lake, reopen_lake, tmp_path, players
):
    old_dir, new_dir, mismatched_dir = (
        str(tmp_path / "files" / name) for name in ("old", "it's new", "other")
    )
    players.write.parquet(old_dir)
    players.write.parquet(new_dir)
    spark.range(1).write.parquet(mismatched_dir)
    files_before = snapshot_parquet_files(tmp_path)
    table = ExternalTable(lake.bronze, "adopted")

    table.add_folder(old_dir)
    assert_same_rows(table.read(), PLAYERS)
    for _ in range(2):
        table.add_folder(new_dir)
    with pytest.raises(ValueError, match="columns"):
        table.add_folder(mismatched_dir)
    with pytest.raises(NotADirectoryError):
        table.add_folder(str(next(Path(old_dir).glob("*.parquet"))))
    assert_same_rows(table.read(), PLAYERS * 2)
    assert_same_rows(reopen_lake().raw("adopted"), PLAYERS * 2)
    assert snapshot_parquet_files(tmp_path) == files_before


def test_lookup_prevents_sql_injection(spark, lake, players):
    lake.bronze.table("players").replace(players)
    schema = lake.bronze.name
    assert (
        catalog.lookup_by_country(spark, schema, "players", "Côte d'Ambrel").count()
        == 2
    )
    assert catalog.lookup_by_country(spark, schema, "players", "x' OR '1'='1").isEmpty()
    assert catalog.lookup_by_country(
        spark, schema, "players", "x\\' OR true --"
    ).isEmpty()
    for table_name in ("absent", "players` --", "players') --"):
        with pytest.raises(AnalysisException):
            catalog.lookup_by_country(spark, schema, table_name, "Ardovia")
