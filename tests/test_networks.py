"""Tests for the iterative reports against pure-Python reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from ludolake.analytics import networks
from ludolake.analytics.duckdb_sql import GAMES_OWNED_TOGETHER
from ludolake.cleaning.duckdb_sql import SILVER_REVIEWS_L
from tests.samples import SECONDS_PER_DAY, review
from tests.support import assert_same_rows, run_sql, write_exports


@pytest.fixture
def dead_ends(tmp_path):
    """Write reviews whose journey graph has sink, source and isolated nodes."""
    events = [(1, 1, 0), (1, 2, 1), (1, 1, 2), (2, 10, 0), (2, 2, 0), (3, 7, 0)]
    rows = [
        review(author_steamid=p, app_id=g, text_created=day * SECONDS_PER_DAY)
        for p, g, day in events
    ]
    return write_exports(tmp_path, reviews_l=rows)


@pytest.mark.parametrize("store", ["awkward_store", "dead_ends"])
def test_journey_rank_matches_reference_pagerank(spark, request, store):
    folder = request.getfixturevalue(store)
    reviews = run_sql(f"{SILVER_REVIEWS_L} ORDER BY posted_date, gameid", folder)
    journeys = defaultdict(dict)
    for row in reviews:
        journeys[row["playerid"]].setdefault(row["gameid"])
    edges = [edge for journey in journeys.values() for edge in pairwise(journey)]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    games = {row["gameid"] for row in reviews}
    scores = dict.fromkeys(games, 1 / len(games))
    for _ in range(15):
        dangling_mass = sum(
            score for game, score in scores.items() if not out_degree[game]
        )
        contributions = dict.fromkeys(games, dangling_mass / len(games))
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            game: 0.15 / len(games) + 0.85 * contributions[game] for game in games
        }

    expected = [
        {"gameid": g, "incoming_weight": in_degree[g], "score": scores[g]}
        for g in games
    ]
    assert_same_rows(networks.game_journey_rank(spark, folder), expected)


@pytest.mark.usefixtures("as_if_large")
def test_bias_adjusted_scores_match_reference(spark, awkward_store):
    sql = f"SELECT playerid, gameid, avg(recommended::INT) FROM ({SILVER_REVIEWS_L}) GROUP BY ALL"
    ratings = [tuple(row.values()) for row in run_sql(sql, awkward_store)]
    global_mean = fmean(rating for _, _, rating in ratings)
    by_game = defaultdict(dict)
    by_player = defaultdict(dict)
    for player, game, rating in ratings:
        by_game[game][player] = by_player[player][game] = rating

    def estimate_biases(groups, fixed_biases, shrinkage):
        return {
            key: sum(
                r - global_mean - fixed_biases[other] for other, r in group.items()
            )
            / (len(group) + shrinkage)
            for key, group in groups.items()
        }

    player_biases = dict.fromkeys(by_player, 0.0)
    for _ in range(10):
        game_biases = estimate_biases(by_game, player_biases, 10)
        player_biases = estimate_biases(by_player, game_biases, 5)

    expected = [
        {
            "gameid": game,
            "reviewers_cnt": len(game_ratings),
            "raw_rate": fmean(game_ratings.values()),
            "adjusted_rate": global_mean + game_biases[game],
        }
        for game, game_ratings in by_game.items()
    ]
    assert_same_rows(networks.bias_adjusted_game_scores(spark, awkward_store), expected)


@pytest.mark.parametrize("store", ["awkward_store", "small_store"])
def test_communities_match_reference_label_propagation(spark, request, store):
    folder = request.getfixturevalue(store)
    adjacency = defaultdict(set)
    for row in run_sql(GAMES_OWNED_TOGETHER, folder):
        for game in (pair := (row["gameid"], row["other_gameid"])):
            adjacency[game].update(pair)
    labels = {game: game for game in adjacency}
    for _ in range(10):
        label_counts = {
            game: Counter(labels[node] for node in adjacency[game])
            for game in adjacency
        }
        labels = {
            game: min((-n, label) for label, n in label_counts[game].items())[1]
            for game in adjacency
        }

    community_sizes = Counter(labels.values())
    expected = [
        {"gameid": game, "community": label, "community_size": community_sizes[label]}
        for game, label in labels.items()
    ]
    assert_same_rows(networks.game_communities(spark, folder), expected)


@pytest.mark.parametrize(
    "report",
    [
        networks.game_journey_rank,
        networks.bias_adjusted_game_scores,
        networks.game_communities,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_store, report):
    assert report(spark, empty_store, iterations=2).collect() == []
