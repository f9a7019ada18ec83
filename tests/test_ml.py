"""Tests for model quality on held-out data and robustness to edge-case input."""

import json
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ludolake.analytics.duckdb_sql import LATEST_REVIEW_VERSIONS, OWNERSHIP
from ludolake.cleaning.duckdb_sql import SILVER_REVIEWS_L, SILVER_REVIEWS_S
from ludolake.functions.duckdb_sql import epoch, integer
from ludolake.ml import classifiers, topics
from ludolake.ml.recommender import library_recommender
from ludolake.ml.segments import player_segments
from ludolake.ml.topics import review_topics
from ludolake.ml.training import tokenize
from ludolake.operators.rows import literal_rows
from ludolake.plans.duckdb_sql import GOLD_PLAYER_ENGAGEMENT
from tests.samples import review, to_epoch_seconds, short_review
from tests.support import (
    assert_same_rows,
    collect_records,
    run_sql,
    collect_sorted_tuples,
    write_exports,
)

MODELS = [
    classifiers.review_verdict_classifier,
    classifiers.helpful_review_model,
    classifiers.genre_from_description,
    library_recommender,
    player_segments,
    review_topics,
]


def area_under_roc(scored_df, label_col):
    scored_pdf = pd.DataFrame(collect_records(scored_df.dropna(subset=[label_col])))
    num_pos = scored_pdf[label_col].sum()
    rank_sum = scored_pdf["probability"].rank()[scored_pdf[label_col]].sum()
    return (rank_sum - num_pos * (num_pos + 1) / 2) / (
        num_pos * (len(scored_pdf) - num_pos)
    )


def test_tokenize_splits_unspaced_scripts_into_bigrams(spark):
    df = literal_rows(spark, [("Très GOOD, 很好玩ok",)], "text string")
    assert df.select(tokenize("text")).first()[0] == [
        "très",
        "good",
        "很好",
        "好玩",
        "玩",
        "ok",
    ]


def test_verdict_classifier_auc_on_held_out_reviews(spark, small_store, tmp_path):
    model_path = str(tmp_path / "model")
    scored_df = classifiers.review_verdict_classifier(spark, small_store, model_path)
    assert area_under_roc(scored_df, "known_verdict") >= 0.78
    assert PipelineModel.load(model_path).stages


def test_verdict_classifier_scores_all_reviews_s_from_text_only(spark, awkward_store):
    scored_df = classifiers.review_verdict_classifier(spark, awkward_store)
    sql = f"""
        SELECT s.playerid, s.gameid, s.review, (
            SELECT min(recommended) FROM ({SILVER_REVIEWS_L}) l
            WHERE l.playerid = s.playerid::VARCHAR AND l.gameid = s.gameid::VARCHAR
            HAVING count(DISTINCT recommended) = 1) AS known_verdict
        FROM ({SILVER_REVIEWS_S}) s"""
    assert_same_rows(scored_df.drop("probability"), run_sql(sql, awkward_store))
    predictions = set(collect_sorted_tuples(scored_df.select("review", "probability")))
    assert len(predictions) == len(dict(predictions))
    assert all(0 <= probability <= 1 for _, probability in predictions)


def test_single_class_training_predicts_base_rate(spark, tmp_path):
    reviews = [
        review(author_steamid=player, recommended=player == 7) for player in (1, 2, 7)
    ]
    folder = write_exports(
        tmp_path, reviews_l=reviews, reviews_s=[short_review(review="")]
    )
    assert collect_sorted_tuples(
        classifiers.review_verdict_classifier(spark, folder)
    ) == [(7, 1, "", True, 0.25)]


def test_helpfulness_model_auc_on_temporal_holdout(spark, small_store):
    scored_df = classifiers.helpful_review_model(spark, small_store)
    assert area_under_roc(scored_df, "was_helpful") >= 0.62


def test_helpfulness_model_handles_unparseable_features(spark, awkward_store):
    scored_df = classifiers.helpful_review_model(spark, awkward_store)
    sql = f"""
        SELECT review_id, {integer("votes_helpful")} > 0 AS was_helpful FROM ({LATEST_REVIEW_VERSIONS})
        WHERE review IS NOT NULL AND was_helpful IS NOT NULL
            AND {epoch("text_created")} >= {to_epoch_seconds("2024-01-01")}"""
    assert_same_rows(scored_df.drop("probability"), run_sql(sql, awkward_store))
    assert all(0 <= row["probability"] <= 1 for row in collect_records(scored_df))


@pytest.mark.parametrize("store", ["small_store", "medium_store"])
def test_genre_classifier_accuracy_on_temporal_holdout(spark, request, store):
    predictions = collect_records(
        classifiers.genre_from_description(spark, request.getfixturevalue(store))
    )
    assert (
        np.mean([row["main_genre"] == row["predicted_genre"] for row in predictions])
        >= 0.7
    )


@pytest.mark.parametrize(
    ("years", "predicted"), [((2020, 2024), "G2020"), ((2024,), None)]
)
def test_genre_classifier_with_one_or_no_training_examples(
    spark, tmp_path, years, predicted
):
    empty_fields = dict.fromkeys(["name", "short_description", "long_description"], "")
    descriptions = [
        {
            **empty_fields,
            "genres": f"['G{y}']",
            "release_date": f"1 Jan, {y}",
            "overall_player_rating": "",
        }
        for y in years
    ]
    folder = write_exports(tmp_path, games_description=descriptions)
    result_df = classifiers.genre_from_description(spark, folder)
    assert collect_sorted_tuples(result_df.select("main_genre", "predicted_genre")) == [
        ("G2024", predicted)
    ]


def test_recommender_outperforms_popularity_baseline(spark, small_store):
    libraries = defaultdict(set)
    for row in run_sql(OWNERSHIP, small_store):
        libraries[row["playerid"]].add(row["gameid"])
    owner_counts = Counter(game for library in libraries.values() for game in library)
    games_by_popularity = sorted(
        owner_counts, key=lambda game: (-owner_counts[game], game)
    )
    reviewed = {
        (row["playerid"], row["gameid"])
        for row in run_sql(SILVER_REVIEWS_L, small_store)
    }
    baseline_hits = sum(
        (player, game) in reviewed
        for player, library in libraries.items()
        for game in [game for game in games_by_popularity if game not in library][:10]
    )

    recommendations = defaultdict(list)
    for player, rank, game, score, was_reviewed in collect_sorted_tuples(
        library_recommender(spark, small_store)
    ):
        assert game in owner_counts and game not in libraries[player]
        assert was_reviewed == ((player, game) in reviewed)
        assert rank == len(recommendations[player]) + 1 and all(
            score <= s for _, s in recommendations[player]
        )
        recommendations[player].append((game, score))
    assert {
        player: len(dict(recs)) for player, recs in recommendations.items()
    } == dict.fromkeys(libraries, 10)
    assert (
        sum(
            (p, game) in reviewed
            for p, recs in recommendations.items()
            for game, _ in recs
        )
        > baseline_hits
    )


def test_recommender_returns_all_unowned_games_for_small_catalog(spark, tmp_path):
    libraries = {"all": [1, 2, 3], "one": [3, 3, None], "none": []}
    rows = [
        {"playerid": player_id, "library": json.dumps(games)}
        for player_id, games in libraries.items()
    ]
    result_df = library_recommender(
        spark, write_exports(tmp_path, purchased_games=rows)
    )
    assert [row[:3] for row in collect_sorted_tuples(result_df)] == [
        ("one", 1, "1"),
        ("one", 2, "2"),
    ]


@pytest.mark.parametrize(("neighbours", "picks"), [(1, ["2", "9"]), (None, ["2", "3"])])
def test_recommender_neighbour_limit_is_configurable(
    spark, tmp_path, neighbours, picks
):
    libraries = [[1], *[[1, 2]] * 4, *[[1, 3]] * 3, *[[9]] * 9]
    rows = [
        {"playerid": str(n), "library": json.dumps(games)}
        for n, games in enumerate(libraries)
    ]
    result_df = library_recommender(
        spark, write_exports(tmp_path, purchased_games=rows), 2, neighbours
    )
    assert [
        row[2] for row in collect_sorted_tuples(result_df.where("playerid = '0'"))
    ] == picks


def test_game_outside_nearest_neighbours_can_rank_first(spark, tmp_path):
    # Games 1 and 2 each have 30 closer neighbours than game 7, but it is the only candidate they share.
    libraries = [
        [1, 2],
        *[[1, *range(100, 130)], [2, *range(200, 230)]] * 4,
        *[[1, 7], [2, 7]] * 3,
    ]
    rows = [
        {"playerid": str(n), "library": json.dumps(games)}
        for n, games in enumerate(libraries)
    ]
    result_df = library_recommender(
        spark, write_exports(tmp_path, purchased_games=rows), 1
    )
    assert [
        row[2] for row in collect_sorted_tuples(result_df.where("playerid = '0'"))
    ] == ["7"]


def test_segments_form_compact_clusters(spark, small_store):
    mart_pdf = pd.DataFrame(run_sql(GOLD_PLAYER_ENGAGEMENT, small_store))
    players_pdf = mart_pdf.merge(
        pd.DataFrame(collect_records(player_segments(spark, small_store)))
    )
    assert len(players_pdf) == len(mart_pdf) and set(players_pdf["segment"]) == set(
        range(5)
    )

    activity_pdf = players_pdf[
        ["games_reviewed_cnt", "avg_hours_per_game", "helpful_votes_total"]
    ]
    features = np.column_stack(
        [players_pdf["recommendation_rate"], np.log1p(activity_pdf.clip(lower=0))]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = players_pdf["segment"].to_numpy()
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), segments].sum()
        <= 0.5 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9


def test_identical_players_share_a_segment(spark, tmp_path):
    players = [{"playerid": player_id, "country": ""} for player_id in "123"]
    reviews = [
        review(author_steamid=player_id, votes_helpful=-5) for player_id in "123"
    ]
    result_df = player_segments(
        spark, write_exports(tmp_path, players=players, reviews_l=reviews)
    )
    assert collect_sorted_tuples(result_df) == [
        (player_id, "", 0) for player_id in "123"
    ]


def test_topic_model_recovers_synthetic_topics_across_languages(spark, tmp_path):
    rng = random.Random(3)

    def generate_text(liked, language):
        words = [
            ("joy" if liked else "bug") + language + a + b
            for a in "abcde"
            for b in "abcde"
        ]
        return " ".join([f"and{language}", *rng.sample(words, 4)])

    reviews = [
        review(
            app_id=n % 21,
            recommended=liked,
            language=language,
            review=generate_text(liked, language),
        )
        for n, language in enumerate(rng.choices(["english", "czech"], k=400))
        for liked in (True, False)
        if liked or n % 21
    ]
    reviews += [review(app_id=1, review=""), review(app_id=1, review="the 42 🙂")]
    topic_rows = collect_records(
        review_topics(spark, write_exports(tmp_path, reviews_l=reviews), count=2)
    )
    assert len(topic_rows) == 2 * 21
    assert sum(row["topic_share"] for row in topic_rows) == pytest.approx(21)
    for row in topic_rows:
        (stem,) = {term[:3] for term in row["topic_terms"]}
        assert row["praise_share"] == pytest.approx(float(stem == "joy"), abs=0.1)
        assert row["topic_approval"] == pytest.approx(float(stem == "joy"), abs=0.1)
        expected_share = (
            None
            if row["gameid"] == "0"
            else pytest.approx(float(stem == "bug"), abs=0.1)
        )
        assert row["complaint_share"] == expected_share


def test_rare_language_game_gets_topics_despite_large_vocabulary(spark, tmp_path):
    words = ["".join(letters) for letters in product("abcdefghijklm", repeat=4)]
    reviews = [
        review(app_id=n % 2, review=" ".join(words[n % 20 :: 20])) for n in range(40)
    ]
    reviews.append(review(app_id=2, language="czech", review="krásná klidná hra"))
    result_df = review_topics(
        spark, write_exports(tmp_path, reviews_l=reviews), count=2
    )
    shares = dict(collect_sorted_tuples(result_df.groupBy("gameid").sum("topic_share")))
    assert len(words) > 28_000
    assert shares == pytest.approx(dict.fromkeys("012", 1))


def test_term_count_partitions_have_bounded_size(spark, monkeypatch, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(topics, "TEXT_PER_TASK", 2_000, raising=False)
    # All synthetic reviews belong to one game; each has one shared term and one unique term.
    words = ["".join(letters) for letters in product("abcdefgh", repeat=4)][:4_000]
    reviews_df = literal_rows(
        spark,
        (("1", True, "czech", "7", f"ok {word}") for word in words),
        "gameid string, recommended boolean, language string, playerid string, review string",
    )
    counts_df = topics._count_terms(reviews_df)
    counts_pdf = pd.DataFrame(
        collect_records(counts_df.withColumn("task", F.spark_partition_id()))
    )
    term_totals = counts_pdf.groupby("term")["count"].sum()
    assert term_totals.pop("ok") == 4_000 and term_totals.tolist() == [1] * 4_000
    assert counts_pdf["task"].value_counts().max() < 4_000 / 4


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_store, model):
    assert model(spark, empty_store).collect() == []
