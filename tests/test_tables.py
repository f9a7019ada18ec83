"""Test that tables stay consistent across failed writes, retries and restarts."""

import tempfile
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludolake.concurrency import PARALLEL_LOADS_SETTING, run_in_parallel
from ludolake.operators.lineage import materialize, materialize_steps
from ludolake.operators.rows import literal_rows, repartition_if_small
from ludolake.sources.batch_tables import BatchTable, KeyedTable
from ludolake.sources.jdbc import Database
from ludolake.sources.storage import CHECKPOINT_SETTING, StoragePath
from ludolake.sources.tables import Namespace
from tests.support import snapshot_parquet_files, collect_sorted_tuples

SCHEMA = "name string, size int"


@pytest.fixture
def rows(spark):
    return lambda *values: literal_rows(spark, values, SCHEMA)


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises on its last row to simulate a partial write."""
    name_col = F.when(F.col("id") < 999, "new").otherwise(F.raise_error("broke off"))
    return spark.range(1_000, numPartitions=4).select(
        name_col.alias("name"), F.lit(1).alias("size")
    )


def test_load_overwrites_unless_append_is_set(lake, rows):
    table = lake.silver.table("things")
    schema = StructType.fromDDL(SCHEMA)
    table.load(rows(("a", 1)), schema)
    table.load(rows(("b", 2)), schema)
    table.load(rows(("c", 3)).select("size", "name"), schema, append=True)
    assert collect_sorted_tuples(table.read()) == [("b", 2), ("c", 3)]


def test_jdbc_tables_are_written_through_their_catalog(spark, tmp_path, rows):
    Database.in_process(spark).register_catalog(spark, "outside")
    table = Namespace(spark, "APP", str(tmp_path), "outside").table("THINGS")
    schema = StructType.fromDDL(SCHEMA)
    table.load(rows(("a", 1)), schema)
    table.load(rows(("b", 2)), schema)
    table.load(rows(("c", 3)), schema, append=True)
    assert collect_sorted_tuples(table.read()) == [("b", 2), ("c", 3)]
    table.replace(spark.range(1))
    assert collect_sorted_tuples(spark.table("outside.APP.THINGS")) == [(0,)]
    assert not any(tmp_path.iterdir())
    for _ in range(2):
        table.append_once(spark.range(1, 2), "monday")
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_only_small_inputs_are_repartitioned(spark, tmp_path, monkeypatch):
    input_path = str(tmp_path / "100% odd name")
    spark.range(100, numPartitions=1).write.parquet(input_path)
    input_df = spark.read.parquet(input_path)
    assert (
        repartition_if_small(input_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr("ludolake.operators.rows._ROW_GROUP_BYTES", 1)
    assert repartition_if_small(input_df) is input_df


@pytest.mark.parametrize("partition_by", [None, "size"])
@pytest.mark.parametrize("write", ["overwrite", "append", "replace"])
def test_failed_write_leaves_table_unchanged(
    lake, reopen_lake, rows, failing, write, partition_by
):
    table = lake.silver.table("things", partition_by)
    table.replace(rows(("old", 1)))
    with pytest.raises(Exception, match="broke off"):
        getattr(table, write)(failing)
    assert collect_sorted_tuples(table.read()) == [("old", 1)]
    assert collect_sorted_tuples(reopen_lake().cleaned("things")) == [("old", 1)]


def test_self_overwrite_preserves_snapshot_for_existing_readers(lake, rows):
    table = lake.silver.table("things")
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("size", F.col("size") + 1))
    assert collect_sorted_tuples(table.read()) == [("a", 2)]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1)]
    (superseded_dir,) = table.superseded_folders()
    assert all(superseded_dir in file for file in snapshot_df.inputFiles())


def test_replace_partitions_clears_targets_without_new_rows_and_preserves_others(
    lake, reopen_lake, rows
):
    table = lake.silver.table("things", partition_by="size")
    table.replace(rows(("a", 1), ("b", 2), ("c", 3)))
    files_before = {
        path: state
        for path, state in snapshot_parquet_files(lake.location).items()
        if "=3" in str(path)
    }
    table.replace_partitions(rows(("new", 1), ("not asked for", 3)), [1, 2])
    assert collect_sorted_tuples(table.read()) == [("c", 3), ("new", 1)]
    assert collect_sorted_tuples(reopen_lake().cleaned("things")) == [
        ("c", 3),
        ("new", 1),
    ]
    assert (
        files_before
        and files_before.items() <= snapshot_parquet_files(lake.location).items()
    )


def test_only_latest_batch_can_be_replayed(lake, rows, failing):
    table = BatchTable(lake.silver, "things", SCHEMA)
    table.write(0, rows(("a", 1)))
    table.write(1, rows(("b", 2)))
    table.write(1, rows(("c", 3)))
    with pytest.raises(Exception, match="broke off"):
        table.write(1, failing)
    with pytest.raises(ValueError, match="past batch 0"):
        table.write(0, rows())
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("c", 3)]
    assert collect_sorted_tuples(table.read(before=1)) == [("a", 1)]


def test_keyed_table_applies_upserts_and_deletes_across_replays_and_compaction(
    lake, reopen_lake, rows
):
    table = KeyedTable(lake.silver, "things", SCHEMA, ["name"], max_batches=3)
    expected = {}
    changes = [
        {"a": 1, "b": 1},
        {"b": None},
        {"c": 2, "a": 1},
        {"b": 3, "a": None},
        {},
        {"c": 4},
    ]
    for batch_id, change in enumerate(changes):
        upserts_df = rows(*((name, size) for name, size in change.items() if size))
        for _ in range(2):
            table.replace_groups(
                batch_id, upserts_df, rows(*change.items()).select("name")
            )
        expected = {name: size for name, size in {**expected, **change}.items() if size}
        assert (
            collect_sorted_tuples(table.read())
            == collect_sorted_tuples(lake.cleaned("things"))
            == sorted(expected.items())
        )
    assert len(table.batches()) <= 3
    assert collect_sorted_tuples(reopen_lake().cleaned("things")) == sorted(
        expected.items()
    )
    reopened_table = KeyedTable(reopen_lake().silver, "things", SCHEMA, ["name"])
    assert collect_sorted_tuples(reopened_table.read()) == sorted(expected.items())


def test_journal_skips_finished_steps_and_counts_attempts(lake):
    completed_runs = []
    with pytest.raises(ZeroDivisionError):
        lake.journal("night").run_once("step", lambda: 1 / 0)
    for _ in range(2):
        lake.journal("night").run_once("step", lambda: completed_runs.append("night"))
    lake.journal("day").run_once("step", lambda: completed_runs.append("day"))
    assert completed_runs == ["night", "day"]
    assert lake.journal("night").attempts("step") == 2


def test_no_job_starts_after_a_failure(spark, configure):
    configure({PARALLEL_LOADS_SETTING: "1"})
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda divisor: results.append(6 // divisor), [3, 0, 2])
    assert results == [2]


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    materialized_df = materialize(rows(("a", 1)))
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or tempfile.gettempdir()
    files = [Path(urlparse(file).path) for file in materialized_df.inputFiles()]
    assert files and all(
        file.is_relative_to(urlparse(checkpoint_dir).path) for file in files
    )


def test_materialize_steps_keeps_only_input_and_final_result(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_files = []

    def double_ids(df):
        input_files.append(StoragePath(spark, df.inputFiles()[0]))
        return df.select((df.id * 2).alias("id"))

    result_df = materialize_steps(
        spark.read.parquet(str(tmp_path / "input")), [double_ids] * 3
    )
    assert collect_sorted_tuples(result_df) == [(0,), (8,), (16,)]
    assert [file.exists() for file in input_files] == [True, False, False]


def test_dropped_table_stays_dropped_until_recreated(lake, reopen_lake, rows):
    lake.silver.table("things").replace(rows(("old", 1)))
    lake.silver.table("things").drop()
    table = reopen_lake().silver.table("things")
    assert not table.exists()
    table.create(StructType.fromDDL(SCHEMA))
    assert collect_sorted_tuples(reopen_lake().cleaned("things")) == []


def test_file_catalog_ddl_specifies_parquet_format_and_location(spark, tmp_path):
    table = Namespace(spark, "gold", str(tmp_path), "lake_catalog").table("things")
    ddl = table.prepare(StructType.fromDDL(SCHEMA))
    assert f"USING parquet LOCATION 'file:{tmp_path}/things'" in ddl


@pytest.mark.parametrize("partition_by", [None, "size"])
def test_append_once_is_idempotent_after_partial_failures(
    lake, reopen_lake, rows, failing, monkeypatch, partition_by
):
    table = lake.silver.table("things", partition_by)
    original_move_to = StoragePath.move_to
    table.replace(rows(("old", 1)))
    files_before = snapshot_parquet_files(lake.location)
    new_rows_df = rows(("a", 1), ("b", 2)).repartition(2, "size")
    with pytest.raises(Exception, match="broke off"):
        table.append_once(failing, "monday")

    def move_and_crash(self, target):
        original_move_to(self, target)
        if target.uri.endswith(".parquet"):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "move_to", move_and_crash)
        table.append_once(new_rows_df, "monday")
    for _ in range(2):
        table = reopen_lake().silver.table("things")
        table.append_once(new_rows_df, "monday")
        assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2), ("old", 1)]
    assert files_before.items() <= snapshot_parquet_files(lake.location).items()
