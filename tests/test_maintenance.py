"""Tests for lakehouse delivery loads, erasure and repair. All accounts and files are synthetic."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ludolake.incremental.delivery_run import DeliveryLoader
from ludolake.incremental.engagement import refresh_engagement
from ludolake.incremental.erasure import erase_players
from ludolake.plans import marts
from ludolake.plans.silver import build_silver
from ludolake.quality.repair import repair_silver
from ludolake.schemas import DELIVERIES
from ludolake.sources.tables import ParquetTable
from tests.samples import delivery, short_review
from tests.support import snapshot_parquet_files, make_raw_df, collect_sorted_tuples

ERASED = "83100000000000007"
NEIGHBOUR = "83100000000000008"


def find_files_containing_player(player_id: str, folder: str) -> list[Path]:
    return [
        file
        for file in snapshot_parquet_files(folder)
        if player_id in str(pq.read_table(file).to_pylist())
    ]


@pytest.fixture
def stop_after(monkeypatch):
    """Return a helper that makes a table's write method raise after its next N completed writes."""

    def inject_failures(method_name: str, table, num_failures: int) -> None:
        original_write = getattr(ParquetTable, method_name)
        remaining_failures = iter(range(num_failures, 0, -1))

        def write_then_fail(self, *args) -> None:
            original_write(self, *args)
            if self.identifier == table.identifier and next(remaining_failures, 0):
                raise InterruptedError

        monkeypatch.setattr(ParquetTable, method_name, write_then_fail)

    return inject_failures


def test_files_are_appended_exactly_once_after_interruption(
    spark, lake, reopen_lake, stop_after
):
    def load_files(lake, files: list[dict]) -> int:
        loader = DeliveryLoader(lake, ["reviews_s"], refresh_marts=False)
        return loader.offer(make_raw_df(spark, DELIVERIES, files))

    rows = [short_review(), short_review(), short_review(helpful="many")]
    first_batch = [delivery(1, "reviews_s", rows, "a.csv")]
    second_batch = [
        delivery(2, "reviews_s", rows, "a.csv"),
        delivery(3, "reviews_s", rows, "b.csv"),
    ]
    stop_after("append_once", lake.bronze.table("reviews_s"), 1)
    assert load_files(lake, first_batch) == 1
    stop_after("append_once", lake.bronze.table("reviews_s"), 2)
    with pytest.raises(InterruptedError):
        load_files(lake, second_batch)

    lake = reopen_lake()
    with pytest.raises(LookupError, match="b.csv"):
        load_files(lake, first_batch)
    assert (
        load_files(
            lake, [*first_batch, *second_batch, delivery(4, "reviews_s", rows[:1])]
        )
        == 1
    )
    assert lake.raw("reviews_s").count() == lake.cleaned("reviews_s").count() == 5
    quarantined_df = lake.cleaned("reviews_s_unreadable").select(
        "file_id", "record_no", "helpful"
    )
    assert collect_sorted_tuples(quarantined_df) == [(1, 3, "many"), (3, 3, "many")]
