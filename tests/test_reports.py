"""Test reports on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from ludolake.reports import REPORTS
from tests.samples import (
    delivery,
    listing,
    price,
    review,
    to_epoch_seconds,
    short_review,
)
from tests.support import collect_sorted_tuples, write_exports


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: collect_sorted_tuples(
        REPORTS[name](spark, write_exports(tmp_path, **tables))
    )


def price_history(game_id: str, prices_by_day: dict[str, int]) -> list[dict]:
    return [
        price(str(usd), f"2022-{day}", game_id) for day, usd in prices_by_day.items()
    ]


def store_page(name: str, **overrides: str) -> dict:
    empty_fields = dict.fromkeys(
        ["short_description", "long_description", "overall_player_rating"], ""
    )
    return {
        **empty_fields,
        "name": name,
        "genres": "[]",
        "release_date": "7 Mar, 2021",
        **overrides,
    }


def test_sale_calendar_excludes_permanent_price_cuts_and_ends_sales_at_last_crawl(
    report,
):
    permanent_cut = price_history(
        "cut", {"01-01": 20, "01-08": 10, "02-01": 10, "06-01": 10}
    )
    two_step_sale = price_history(
        "sale", {"01-01": 20, "01-08": 15, "01-15": 9, "02-01": 20}
    )
    truncated_sale = price_history("gone", {"01-01": 20, "01-08": 5, "01-15": 5})
    assert report(
        "sale_calendar", game_prices=permanent_cut + two_step_sale + truncated_sale
    ) == [
        (date(2022, 1, 1), 3, 0, 0, 0),
        (date(2022, 1, 8), 3, 2, 0, 2),
        (date(2022, 1, 15), 2, 0, 1, 1),
        (date(2022, 2, 1), 2, 0, 1, 0),
        (date(2022, 6, 1), 1, 0, 0, 0),
    ]


def test_sale_calendar_does_not_extend_sales_across_long_crawl_gaps(report):
    rows = price_history("rare", {"01-01": 20, "01-02": 5, "12-01": 20})
    calendar = report("sale_calendar", game_prices=rows)
    active_sales = [(day.month, on_sale) for day, *_, on_sale in calendar]
    assert active_sales == [(1, 0), (1, 1), (2, 0), (12, 0)]


def test_price_crawl_gaps_reports_longest_gap_and_latest_price_age(report):
    rows = (
        price_history("a", {"01-01": 5, "01-03": 5, "01-10": 5})
        + price_history("b", {"01-04": 5}) * 2
    )
    assert report("price_crawl_gaps", game_prices=rows) == [
        ("a", 3, 7, date(2022, 1, 10), 0),
        ("b", 1, None, date(2022, 1, 4), 6),
    ]


def test_delivery_impact_deduplicates_resent_files_and_ignores_invalid_prices(report):
    delivered_reviews = [review(recommended=False)]
    files = [delivery(n, "reviews_l", delivered_reviews, "same.csv") for n in (1, 2)]
    files.append(delivery(3, "game_prices", [price("$9.99", "2025-01-01")]))
    existing_tables = {
        "games_list": [listing()],
        "game_prices": [price("10")],
        "reviews_l": [review()],
    }
    assert report("overview_delivery_impact", **existing_tables, csv_files=files) == [
        ("1", "changed", 10.0, 10.0, 1, 2, 1.0, 0.5)
    ]


def test_country_history_orders_by_event_time_not_arrival_time(report):
    observations = [
        ("Brelland", 3, 1, 9),
        ("Ardovia", 3, 1, 17),
        ("Cormark", 2, 1, 9),
        (None, 4, 1, 9),
    ]
    updates = [
        {
            "update_id": n,
            "playerid": "7",
            "country": country,
            "observed_at": datetime(2025, *time_parts),
        }
        for n, (country, *time_parts) in enumerate(observations)
    ]
    assert report(
        "player_country_history",
        players=[{"playerid": "7", "country": "Ardovia"}],
        csv_files=[delivery(1, "players", [{"playerid": "7", "country": "Cormark"}])],
        player_updates=updates,
    ) == [
        ("7", None, date(2025, 1, 1), "Ardovia"),
        ("7", date(2025, 1, 1), date(2025, 3, 1), "Cormark"),
        ("7", date(2025, 3, 1), None, "Ardovia"),
    ]


def test_launch_curve_counts_calendar_months_since_release(report):
    recommended_by_day = {
        "2019-12-31": True,
        "2020-01-01": True,
        "2020-01-31": False,
        "2020-03-01": True,
    }
    reviews = [
        review(text_created=to_epoch_seconds(day), recommended=recommended_by_day[day])
        for day in recommended_by_day
    ]
    assert report("launch_curve", games_list=[listing()], reviews_l=reviews) == [
        ("Puzzle", -1, 1, 1, 1.0, 0.25),
        ("Puzzle", 0, 1, 2, 0.5, 0.75),
        ("Puzzle", 2, 1, 1, 1.0, 1.0),
    ]


def test_early_access_shift_measures_approval_rate_increase(report):
    reviews = [
        review(
            written_during_early_access=is_early_access,
            recommended=(n < 2) == is_early_access,
        )
        for is_early_access in (True, False)
        for n in range(8)
    ]
    assert report("early_access_shift", reviews_l=reviews) == [
        ("1", 8, 0.25, 8, 0.75, 2.0)
    ]


def test_system_requirements_are_normalized_to_gigabytes(report):
    requirements = ["RAM: 512 MB", "ram:2gb", "RAM: 8 GB", "RAM: some"]
    pages = [
        store_page(line, minimum_system_requirement=f"['{line}']")
        for line in requirements
    ]
    trend = report("system_requirements_trend", games_description=pages)
    assert trend == [(2021, "minimum", "ram", 3, 2.0, 8.0)]


def test_repeat_review_bombers_requires_at_least_two_review_bombs(report):
    review_bombs = {
        (1, "2023-01-10"): "7abcd",
        (2, "2023-06-10"): "7efgh",
        (3, "2023-08-10"): "a",
    }
    reviews = [
        review(
            app_id=game_id,
            text_created=to_epoch_seconds(day),
            author_steamid=player_id,
            recommended=False,
        )
        for (game_id, day), player_ids in review_bombs.items()
        for player_id in player_ids
    ]
    repeat_bombers = report("repeat_review_bombers", reviews_l=reviews)
    assert repeat_bombers == [("7", 2, 2, date(2023, 1, 10), date(2023, 6, 10))]


def test_game_dimension_includes_every_referenced_game_id(report):
    assert report(
        "game_dimension",
        games_list=[
            listing(),
            listing(title="Zed", genres="['RPG']"),
            listing("2", "Bare"),
        ],
        games_description=[
            store_page("bare"),
            store_page(" LOST  game", genres="['b', 'a', 'b']"),
        ],
        game_prices=[price("4")],
        reviews_l=[review(app_id=3, app_name="Lost Game")],
        reviews_s=[short_review(gameid="004")],
        purchased_games=[{"playerid": "7", "library": "[5, null]"}],
    ) == [
        ("1", True, "Moss Garden", date(2020, 1, 2), ["Puzzle", "RPG"], 4.0),
        ("2", True, "Bare", date(2020, 1, 2), [], None),
        ("3", False, "Lost Game", date(2021, 3, 7), ["a", "b"], None),
        ("4", False, None, None, [], None),
        ("5", False, None, None, [], None),
    ]
