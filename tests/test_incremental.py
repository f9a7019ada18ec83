"""Test incremental loads with reruns, late-arriving data and failures between writes."""

from datetime import date

import pytest

from ludolake.cleaning.tables import REVIEWS_L
from ludolake.incremental.delivered_changes import CurrentReviews
from ludolake.incremental.price_history import PriceHistory
from ludolake.incremental.review_partitions import (
    SlicedReviews,
    backfill_reviews,
    months_between,
)
from ludolake.schemas import DELIVERIES
from ludolake.sources.monthly import MonthlyTable
from tests.samples import delivery, price, review, to_epoch_seconds
from tests.support import (
    assert_same_rows,
    snapshot_parquet_files,
    make_raw_df,
    stop_before_writing,
    collect_sorted_tuples,
)


def test_sliced_load_resumes_without_rewriting_completed_slices(
    spark, lake, reopen_lake
):
    raw_df = make_raw_df(
        spark, "reviews_l", [review(text_created=second) for second in range(40)]
    )
    SlicedReviews(lake.silver, lake.journal("night"), 3).load_slice(raw_df, 0)
    files_before = snapshot_parquet_files(lake.location)

    lake = reopen_lake()
    with pytest.raises(ValueError, match="another slice count"):
        SlicedReviews(lake.silver, lake.journal("night"), 4).load_missing(raw_df)
    resumed_load = SlicedReviews(lake.silver, lake.journal("night"), 3)
    resumed_load.load_missing(raw_df)
    resumed_load.load_slice(raw_df, 2)
    assert (
        files_before
        and files_before.items() <= snapshot_parquet_files(lake.location).items()
    )
    assert_same_rows(reopen_lake().cleaned("reviews_l"), REVIEWS_L.clean(raw_df))

    SlicedReviews(lake.silver, lake.journal("next night"), 2).load_missing(raw_df)
    assert_same_rows(reopen_lake().cleaned("reviews_l"), REVIEWS_L.clean(raw_df))


def test_backfill_overwrites_only_requested_months(spark, lake):
    def make_reviews_df(text, *days):
        rows = [review(text_created=to_epoch_seconds(day), review=text) for day in days]
        return make_raw_df(spark, "reviews_l", rows)

    reviews = MonthlyTable(lake.silver, "reviews_l")
    reviews.replace(REVIEWS_L.clean(make_reviews_df("old", "2022-12-31", "2023-01-01")))
    reviews.append_once(
        REVIEWS_L.clean(make_reviews_df("old", "2023-02-15", "2023-04-01")), "stream-0"
    )
    out_of_range_files = {
        p: s
        for p, s in snapshot_parquet_files(lake.location).items()
        if "=2022-12" in str(p)
    }
    backfill_df = make_reviews_df(
        "new", "2022-12-31", "2023-01-01", "2023-03-31", "2023-04-01"
    )
    for _ in range(2):
        backfill_reviews(lake.silver, backfill_df, date(2023, 1, 20), date(2023, 3, 1))
    reviews.append_once(
        REVIEWS_L.clean(make_reviews_df("old", "2023-02-15", "2023-04-01")), "stream-0"
    )
    assert lake.cleaned("reviews_l").columns == REVIEWS_L.schema.names
    assert collect_sorted_tuples(
        lake.cleaned("reviews_l").select("posted_date", "review")
    ) == [
        (date(2022, 12, 31), "old"),
        (date(2023, 1, 1), "new"),
        (date(2023, 3, 31), "new"),
        (date(2023, 4, 1), "old"),
    ]
    assert (
        out_of_range_files
        and out_of_range_files.items() <= snapshot_parquet_files(lake.location).items()
    )


def test_months_between_rejects_end_before_start():
    with pytest.raises(ValueError):
        months_between(date(2023, 2, 1), date(2023, 1, 31))


def test_merge_upserts_only_strictly_newer_reviews(spark, lake):
    def make_version(review_id, updated_at, text, **overrides):
        return review(
            review_id=review_id, text_updated=updated_at, review=text, **overrides
        )

    existing_rows = [
        make_version("a", 5, "lost", row_id=9),
        make_version("a", 5, "kept", row_id=10),
    ]
    changes = [
        make_version("a", 5, "tie"),
        make_version("b", 6, "first"),
        make_version("b", 6, "second"),
    ]
    files = [
        delivery(
            1,
            "reviews_l",
            [*changes, make_version("c", 1, None), make_version("d", "x", "odd")],
        )
    ]
    reviews = CurrentReviews(lake.silver)
    reviews.start_from(
        make_raw_df(spark, "reviews_l", [*existing_rows, make_version("b", 5, "old")])
    )
    for _ in range(2):
        reviews.merge(make_raw_df(spark, DELIVERIES, files))
        assert collect_sorted_tuples(
            lake.cleaned("current_reviews").select("review_id", "review", "outcome")
        ) == [
            ("a", "kept", "unchanged"),
            ("b", "second", "updated"),
            ("c", None, "inserted"),
        ]


def test_late_prices_split_and_merge_intervals_even_after_failure(spark, lake):
    history = PriceHistory(lake.silver)

    def merge_prices(game_id, prices_by_day):
        rows = [
            price(usd, f"2024-01-{day}", game_id) for day, usd in prices_by_day.items()
        ]
        history.merge(make_raw_df(spark, "game_prices", rows))

    def collect_intervals():
        rows = collect_sorted_tuples(
            lake.cleaned("price_history").filter("gameid = '1'")
        )
        return [
            (start.day, end and end.day, usd, days) for _, start, end, usd, days in rows
        ]

    merge_prices("1", {1: "10", 9: "10", 20: "10"})
    merge_prices("1", {5: "4"})
    assert collect_intervals() == [(1, 5, 10.0, 1), (5, 9, 4.0, 1), (9, None, 10.0, 2)]
    with stop_before_writing("price_history_changes"):
        merge_prices("1", {5: "10"})
    merge_prices("2", {1: "3"})
    assert collect_intervals() == [(1, None, 10.0, 4)]
