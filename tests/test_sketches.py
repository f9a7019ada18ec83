"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from ludolake.analytics import sketches
from ludolake.analytics.duckdb_sql import GAME_GENRES, OWNERSHIP
from ludolake.cleaning.duckdb_sql import SILVER_PURCHASED_GAMES, SILVER_REVIEWS_L
from tests.samples import SECONDS_PER_DAY, listing, review
from tests.support import run_sql, collect_sorted_tuples, write_exports

REVIEWS_BY_GENRE = f"FROM ({SILVER_REVIEWS_L}) JOIN ({GAME_GENRES}) USING (gameid)"


@pytest.fixture(scope="module")
def crowded_store(tmp_path_factory):
    """Write exports with too many distinct players and games for any sketch to be exact."""
    reviews = [
        review(
            author_steamid=n % 41_000,
            app_id=n % 3,
            text_created=n % 40 * SECONDS_PER_DAY,
            author_playtime_at_review=n * n % 9_973,
        )
        for n in range(60_000)
    ]
    libraries = [
        {
            "playerid": str(n),
            "library": f"[{n % 3}, {10 + n % 150 * (n % 2)}, {1_000 + n}]",
        }
        for n in range(90_000)
    ]
    games = [listing(str(n), genres=f"['G{n}', 'G{(n + 1) % 3}']") for n in range(3)]
    export_dir = tmp_path_factory.mktemp("crowded")
    return write_exports(
        export_dir, reviews_l=reviews, purchased_games=libraries, games_list=games
    )


@pytest.fixture(params=["awkward_store", "crowded_store", "empty_store"])
def store(request):
    return request.getfixturevalue(request.param)


def collect_grouped_values(sql, export_dir, value_col, *group_cols):
    groups = defaultdict(list)
    for row in run_sql(
        f"SELECT {', '.join([value_col, *group_cols])} FROM ({sql})", export_dir
    ):
        groups[tuple(row[column] for column in group_cols)].append(row[value_col])
    return dict(groups)


def approx_distinct_count(values):
    return pytest.approx(len(set(values)), rel=0.08, abs=2)


def test_players_per_game(spark, store):
    players_by_game = collect_grouped_values(
        SILVER_REVIEWS_L, store, "playerid", "gameid"
    )
    expected = [
        (*key, len(ids), approx_distinct_count(ids))
        for key, ids in sorted(players_by_game.items())
    ]
    assert (
        collect_sorted_tuples(sketches.approx_players_per_game(spark, store))
        == expected
    )


def test_empty_id_counts_as_a_player(spark, tmp_path):
    export_dir = write_exports(tmp_path, reviews_l=[review(author_steamid="")])
    assert collect_sorted_tuples(
        sketches.approx_players_per_game(spark, export_dir)
    ) == [("1", 1, 1)]


def test_players_per_genre(spark, store):
    games = collect_grouped_values(REVIEWS_BY_GENRE, store, "gameid", "genre")
    players = collect_grouped_values(REVIEWS_BY_GENRE, store, "playerid", "genre")
    expected = [
        (*key, len(set(games[key])), approx_distinct_count(players[key]))
        for key in sorted(games)
    ]
    assert (
        collect_sorted_tuples(sketches.approx_players_per_genre(spark, store))
        == expected
    )


def test_rolling_reviewers(spark, store):
    daily_reviewers = collect_grouped_values(
        SILVER_REVIEWS_L, store, "playerid", "language", "posted_date"
    )

    def count_reviewers(language, end_date, window_days):
        window = (
            daily_reviewers.get((language, end_date - timedelta(offset)), [])
            for offset in range(window_days)
        )
        return approx_distinct_count(
            [player_id for player_ids in window for player_id in player_ids]
        )

    expected = [
        (
            *key,
            len(daily_reviewers[key]),
            count_reviewers(*key, 7),
            count_reviewers(*key, 30),
        )
        for key in sorted(daily_reviewers)
    ]
    assert (
        collect_sorted_tuples(sketches.approx_rolling_reviewers(spark, store))
        == expected
    )


def test_playtime_quantiles(spark, store):
    minutes_by_genre = collect_grouped_values(
        REVIEWS_BY_GENRE, store, "hours_played", "genre"
    )
    actual = collect_sorted_tuples(sketches.approx_playtime_quantiles(spark, store))
    assert [row[:2] for row in actual] == [
        (*key, len(minutes_by_genre[key])) for key in sorted(minutes_by_genre)
    ]
    for genre, review_count, *estimates in actual:
        hours = sorted(value / 60 for value in minutes_by_genre[genre,])
        tolerance = 0.002 * review_count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(hours, estimate) + 1
            max_rank = bisect_right(hours, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * review_count <= max_rank + tolerance
            )


def test_most_owned_games(spark, store):
    libraries = run_sql(SILVER_PURCHASED_GAMES, store)
    exact_counts = Counter(
        game_id
        for row in libraries
        for game_id in row["library"]
        if game_id is not None
    )
    total = exact_counts.total()
    actual = collect_sorted_tuples(sketches.approx_most_owned_games(spark, store))
    assert {game_id for game_id, n in exact_counts.items() if n > 0.005 * total} <= {
        row[0] for row in actual
    }
    for game_id, estimate, reported_total in actual:
        assert exact_counts[game_id] >= 0.004 * total
        assert abs(estimate - exact_counts[game_id]) <= 0.001 * total
        assert reported_total == total


def test_genre_audience_overlap(spark, store):
    sql = f"FROM ({OWNERSHIP}) JOIN ({GAME_GENRES}) USING (gameid)"
    audiences = {
        genre: set(ids)
        for (genre,), ids in collect_grouped_values(
            sql, store, "playerid", "genre"
        ).items()
    }
    actual = collect_sorted_tuples(sketches.approx_genre_audience_overlap(spark, store))
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for genre_a, genre_b, union_size, intersection_size in actual:
        tolerance = max(2, 0.05 * len(audiences[genre_a] | audiences[genre_b]))
        assert (
            abs(union_size - len(audiences[genre_a] | audiences[genre_b])) <= tolerance
        )
        assert (
            abs(intersection_size - len(audiences[genre_a] & audiences[genre_b]))
            <= tolerance
        )
        assert 0 <= intersection_size <= union_size
