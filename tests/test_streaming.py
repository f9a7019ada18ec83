"""Test streaming jobs with late data and restarts. Each job's last batch is written, then replayed."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ludolake.cleaning.tables import REVIEWS_L
from ludolake.sources.batch_tables import BatchTable, KeyedTable
from ludolake.sources.datasets import ParquetExports
from ludolake.streaming.aggregates import LatestPrices, LiveOverview, TrendingWindows
from ludolake.streaming.alerts import BurstAlerts
from ludolake.streaming.histories import ReviewSprees, ReviewVersions
from ludolake.streaming.silver_reviews import SilverReviews
from tests.samples import SECONDS_PER_DAY, listing, price, review, to_epoch_seconds
from tests.support import (
    arrow_table,
    assert_same_rows,
    snapshot_parquet_files,
    make_raw_df,
    collect_sorted_tuples,
    write_exports,
)


@pytest.fixture
def run_stream(reopen_lake, tmp_path):
    """Return a runner that writes each batch to a file and processes it with a new job instance.

    For keyed tables, also check that a reopened lake exposes the current rows under the job's name.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def crash_before_commit(job):
        original_write_batch = job.write_batch

        def write_and_crash(batch_df, batch_id):
            original_write_batch(batch_df, batch_id)
            raise InterruptedError("stopped before saving progress")

        job.write_batch = write_and_crash
        with pytest.raises(Exception, match="stopped before saving progress"):
            job.catch_up(str(landing_dir))

    def run(job_factory, *batches):
        for batch_number, rows in enumerate(batches, start=1):
            job = job_factory(reopen_lake().gold)
            pq.write_table(
                arrow_table(job.raw_table, rows),
                landing_dir / f"{batch_number}.parquet",
            )
            if batch_number == len(batches):
                crash_before_commit(job)
                job = job_factory(reopen_lake().gold)
            job.catch_up(str(landing_dir), files_per_batch=1)
        if isinstance(getattr(job, "table", None), KeyedTable):
            assert_same_rows(reopen_lake().gold.table(job.name).read(), job.read())
        return job

    return run


def test_reviews_are_cleaned_exactly_once_and_invalid_rows_quarantined(run_stream):
    job = run_stream(
        SilverReviews,
        [review(row_id=1), review(row_id=2, review=None, recommended="yes")],
        [review(row_id=3, app_id=3), review(row_id=4, recommended="yes")],
    )
    assert job.read().columns == REVIEWS_L.schema.names
    assert collect_sorted_tuples(job.read().select("gameid", "recommended")) == [
        ("1", True),
        ("3", True),
    ]
    assert collect_sorted_tuples(
        job.quarantine.read().select("row_id", "recommended")
    ) == [("4", "yes")]


def test_late_crawl_updates_lowest_price_but_not_latest_price(run_stream):
    job = run_stream(
        LatestPrices,
        [
            price("20", "2024-03-01"),
            price("Free", "2024-04-01"),
            price("7", gameid="2"),
        ],
        [price("-1", "2024-01-01"), price("25", "2024-3-1")],
    )
    assert collect_sorted_tuples(job.read()) == [
        ("1", date(2024, 3, 1), 25.0, -1.0),
        ("2", date(2024, 1, 1), 7.0, 7.0),
    ]


@pytest.mark.parametrize("prices", [[price("10")], []])
def test_overview_aggregates_reviews_for_listed_games_with_prices(
    spark, run_stream, tmp_path, prices
):
    games = [listing(title="B"), listing(title="A"), listing("2")]
    game_catalog = ParquetExports(
        spark, write_exports(tmp_path, games_list=games, game_prices=prices)
    )
    job = run_stream(
        lambda gold: LiveOverview(gold, game_catalog),
        [review(), review(app_id=2), review(recommended="yes")],
        [review(recommended=False, text_created=0, author_playtime_at_review=240)],
    )
    expected = [("1", "A", 10.0, 2, 1, 0.5, 3.0, date(2023, 5, 1))]
    assert collect_sorted_tuples(job.read()) == (expected if prices else [])


def test_window_is_emitted_when_late_rows_reach_threshold(run_stream):
    job = run_stream(
        TrendingWindows,
        [
            review(text_created=timestamp)
            for timestamp in (
                -1,
                -1,
                14 * SECONDS_PER_DAY,
                21 * SECONDS_PER_DAY,
                900 * SECONDS_PER_DAY,
            )
        ],
        [review(text_created=0, recommended=False) for _ in range(2)],
    )
    assert collect_sorted_tuples(job.read()) == [("1", date(1969, 12, 25), 5, 3)]


def test_out_of_order_version_increases_recommendation_change_count(run_stream):
    def make_version(row_id, updated_at, recommended):
        return review(
            review_id="a",
            row_id=row_id,
            text_updated=updated_at,
            recommended=recommended,
        )

    job = run_stream(
        ReviewVersions,
        [
            make_version(1, 0, True),
            make_version(10, 900 * SECONDS_PER_DAY, True),
            review(review_id="b", text_updated=1),
        ],
        [
            make_version(9, 900 * SECONDS_PER_DAY, False),
            make_version(11, 5, False),
            make_version(12, 30 * SECONDS_PER_DAY, False),
        ],
    )
    assert collect_sorted_tuples(job.read()) == [
        ("a", 5, 4, 900 * SECONDS_PER_DAY, True, 2),
        ("b", 1, 1, 1, True, 0),
    ]


def test_late_review_merges_two_sessions(run_stream):
    def make_reviews(*timestamps):
        return [
            review(text_created=timestamp, app_id=timestamp % 3)
            for timestamp in timestamps
        ]

    job = run_stream(
        ReviewSprees,
        make_reviews(0, 1, 7_000, 7_001, 10_601, 10_601),
        make_reviews(3_500),
    )
    assert collect_sorted_tuples(job.read()) == [("7", 0, 7_001, 5, 3)]


def test_alerts_are_final_and_rows_behind_watermark_are_diverted(run_stream):
    def make_reviews(day, count, recommended=False):
        return [
            review(text_created=to_epoch_seconds(day), recommended=recommended)
            for _ in range(count)
        ]

    job = run_stream(
        lambda gold: BurstAlerts(gold, delay_days=1, quorum=2),
        make_reviews("2024-01-01", 3)
        + make_reviews("2024-01-02", 9)
        + make_reviews("9999-01-01", 1),
        make_reviews("2024-01-01", 2) + make_reviews("2024-01-03", 2),
        make_reviews("2024-01-01", 4)
        + make_reviews("2024-01-02", 9, True)
        + make_reviews("2024-01-04", 6),
    )
    assert collect_sorted_tuples(job.read()) == [
        ("alert", "1", date(2024, 1, 1), 5, 5),
        ("future", "1", date(9999, 1, 1), 1, 1),
        ("late", "1", date(2024, 1, 1), 4, 4),
    ]
    assert collect_sorted_tuples(job.open_days.read().select(F.day("day"))) == [
        (3,),
        (4,),
    ]


def test_late_rows_are_diverted_for_days_without_prior_reviews(run_stream):
    def make_reviews(*days):
        return [review(row_id=day, text_created=to_epoch_seconds(day)) for day in days]

    job = run_stream(
        lambda gold: BurstAlerts(gold, delay_days=1, quorum=1),
        make_reviews("1969-12-31", "2024-01-10"),
        make_reviews("2024-01-08 23:59:59", "2024-01-09"),
    )
    assert collect_sorted_tuples(job.diverted().select("row_id")) == [
        ("2024-01-08 23:59:59",)
    ]


@pytest.mark.parametrize("misdated", ["2023-03-20", "2026-01-01"])
def test_misdated_review_does_not_advance_watermark_and_invalid_rows_are_diverted(
    run_stream, misdated
):
    def make_reviews(day, count, recommended=True):
        return [
            review(text_created=to_epoch_seconds(day), recommended=recommended)
            for _ in range(count)
        ]

    job = run_stream(
        BurstAlerts,
        [*make_reviews("2023-03-01", 6), review(row_id="odd", recommended="yes")],
        make_reviews(misdated, 1),
        make_reviews("2023-03-02", 8, recommended=False)
        + make_reviews("2023-03-05", 5),
    )
    assert collect_sorted_tuples(job.alerts()) == [
        ("alert", "1", date(2023, 3, 2), 8, 8)
    ]
    kinds = [kind for (kind,) in collect_sorted_tuples(job.diverted().select("kind"))]
    assert kinds == ["future"] * (misdated > "2024") + ["unreadable"]


def test_multi_day_session_is_merged_in_both_directions(run_stream):
    def make_reviews(*timestamps):
        return [
            review(text_created=timestamp, app_id=timestamp % 7)
            for timestamp in timestamps
        ]

    timestamps = [
        timestamp
        for timestamp in range(0, 25 * SECONDS_PER_DAY, 3_000)
        if timestamp != 900_000
    ]
    job = run_stream(ReviewSprees, make_reviews(*timestamps), make_reviews(900_000))
    assert collect_sorted_tuples(job.table.current.read()) == [
        ("7", 0, timestamps[-1], len(timestamps) + 1, 7)
    ]


def test_multi_day_session_expands_scan_range_only_for_affected_player(
    spark, lake, monkeypatch
):
    def make_batch_df(timestamps_by_player):
        rows = (
            review(
                author_steamid=player_id, text_created=timestamp, app_id=timestamp % 7
            )
            for player_id, timestamps in timestamps_by_player.items()
            for timestamp in timestamps
        )
        return job.transform(make_raw_df(spark, job.raw_table, rows))

    def record_scanned_players(*args):
        events_df = original_events_around(*args)
        scanned_players.append(
            [
                player_id
                for (player_id,) in collect_sorted_tuples(
                    events_df.select("playerid").distinct()
                )
            ]
        )
        return events_df

    job, scanned_players = ReviewSprees(lake.gold), []
    original_events_around = job._events_around
    job.write_batch(
        make_batch_df(
            {7: range(0, 3 * SECONDS_PER_DAY, 3_000), 8: [10, 11, 5 * SECONDS_PER_DAY]}
        ),
        0,
    )
    monkeypatch.setattr(job, "_events_around", record_scanned_players)
    job.write_batch(make_batch_df({7: [-1], 8: [9]}), 1)
    assert collect_sorted_tuples(job.read()) == [
        ("7", -1, 258_000, 88, 7),
        ("8", 9, 11, 3, 3),
    ]
    assert scanned_players == [["7", "8"], ["7"]]


@pytest.mark.parametrize("kind", [ReviewSprees, ReviewVersions])
def test_small_batch_avoids_full_history_scan(spark, lake, configure, kind):
    def get_bytes_read() -> int:
        fs_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_statistics)

    def make_batch_df(start: int, end: int):
        id_col = F.col("id")
        hash_col = F.sha2(F.col("id").cast("string"), 256)
        columns = dict.fromkeys(["row_id", "app_id"], hash_col) | {
            "review_id": id_col,
            "author_steamid": id_col % 1_000,
            "text_created": id_col * 600,
            "text_updated": id_col * 600,
            "recommended": F.lit(True),
        }
        raw_cols = [
            column.cast("string").alias(name) for name, column in columns.items()
        ]
        return job.transform(spark.range(start, end).select(raw_cols))

    configure({"parquet.block.size": "200000"})
    job = kind(lake.gold)
    job.write_batch(make_batch_df(0, 150_000), 0)
    stored_bytes = sum(
        len(content) for _, content in snapshot_parquet_files(lake.location).values()
    )
    bytes_read_before = get_bytes_read()
    job.write_batch(make_batch_df(70_000, 70_050), 1)
    assert get_bytes_read() - bytes_read_before < stored_bytes / 4


@pytest.mark.parametrize("kind", [TrendingWindows, ReviewVersions, BurstAlerts])
def test_compaction_during_streaming_preserves_results(lake, tmp_path, kind):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for week in range(4):
        timestamps = [7 * week * SECONDS_PER_DAY] * 5 + [0]
        rows = [
            review(
                review_id=n,
                text_created=timestamp,
                text_updated=timestamp,
                recommended=False,
            )
            for n, timestamp in enumerate(timestamps)
        ]
        pq.write_table(arrow_table("reviews_l", rows), landing_dir / f"{week}.parquet")
        os.utime(landing_dir / f"{week}.parquet", (week + 1, week + 1))

    baseline_job = kind(lake.silver)
    compacting_job = kind(lake.gold)
    tables = [
        table
        for table in vars(compacting_job).values()
        if isinstance(table, BatchTable)
    ]
    for table in tables:
        table.max_batches = 2
    for query in [
        job.start(str(landing_dir), files_per_batch=1)
        for job in (baseline_job, compacting_job)
    ]:
        query.awaitTermination()
    assert all(len(table.batches()) == 2 for table in tables)
    assert (
        collect_sorted_tuples(compacting_job.read())
        == collect_sorted_tuples(baseline_job.read())
        != []
    )
