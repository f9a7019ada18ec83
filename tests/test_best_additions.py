"""Compare the tiled matrix product of baskets and item weights with a brute-force sum."""

import random
from collections import Counter

import pytest

from ludolake.operators import best_additions as additions
from ludolake.operators.best_additions import recommend_basket_items
from ludolake.operators.rows import literal_rows
from tests.support import collect_sorted_tuples

MEMBERS_SCHEMA = "basket string, item string"
WEIGHTS_SCHEMA = "item string, other string, weight double"


@pytest.mark.parametrize("tile_rows", [150, 10**6])
def test_top_k_matches_brute_force_for_any_tile_size(spark, as_if_large, tile_rows):
    rng = random.Random(5)
    items = [*map(str, range(58)), "é", "游"]
    baskets = {str(n): {"0", *rng.sample(items, rng.randint(0, 9))} for n in range(80)}
    baskets |= {
        "everything": set(items),
        "nearly": set(items[2:]),
        "apart": {"unlinked"},
    }
    # Multiples of 0.25 sum exactly in floating point and produce many ties.
    weights = [
        (item, other, rng.randint(1, 4) / 4)
        for item in items
        for other in rng.sample(items, rng.randint(0, 25))
        if item != other
    ]
    expected = []
    for basket, basket_items in baskets.items():
        scores = Counter()
        for item, other, weight in weights:
            if item in basket_items and other not in basket_items:
                scores[other] += weight
        top_candidates = sorted(
            scores.items(), key=lambda candidate: (-candidate[1], candidate[0])
        )[:4]
        expected += [(basket, *candidate) for candidate in top_candidates]

    members_df = literal_rows(
        spark,
        ((b, i) for b, basket_items in baskets.items() for i in basket_items),
        MEMBERS_SCHEMA,
    )
    actual_df = recommend_basket_items(
        members_df, literal_rows(spark, weights, WEIGHTS_SCHEMA), 4, tile_rows
    )
    assert sorted(collect_sorted_tuples(actual_df)) == sorted(expected)


def reference_best_additions(baskets: dict, weights: list, top_k: int) -> list[tuple]:
    expected = []
    for basket, basket_items in baskets.items():
        scores = Counter()
        for item, other, weight in sorted(weights):
            if item in basket_items and other not in basket_items:
                scores[other] += weight
        top_candidates = sorted(
            scores.items(), key=lambda candidate: (-candidate[1], candidate[0])
        )[:top_k]
        expected += [(basket, *candidate) for candidate in top_candidates]
    return sorted(expected)


def make_input_dfs(spark, baskets: dict, weights: list) -> tuple:
    members = (
        (basket, item)
        for basket, basket_items in baskets.items()
        for item in basket_items
    )
    return literal_rows(spark, members, MEMBERS_SCHEMA), literal_rows(
        spark, weights, WEIGHTS_SCHEMA
    )


def test_prunes_weights_of_high_fanout_item(spark, monkeypatch):
    weights = [("hit", str(n), 1 / (n + 1)) for n in range(3_000)]
    # The smallest weight of "hit" is outside every truncated list but still breaks this tie.
    weights += [("rare", "2999", 0.9), ("rare", "!", 0.9)]
    baskets = {"a": {"hit"}, "b": {"hit", "0", "2"}, "c": {"hit", "rare"}}
    original_as_lists = additions._as_lists
    row_counts = []

    def spy_as_lists(df, *keys):
        row_counts.append(df.count())
        return original_as_lists(df, *keys)

    monkeypatch.setattr(additions, "_as_lists", spy_as_lists)
    actual_df = recommend_basket_items(*make_input_dfs(spark, baskets, weights), 2)
    assert collect_sorted_tuples(actual_df) == reference_best_additions(
        baskets, weights, 2
    )
    assert sum(row_counts) < len(weights) / 10


def test_scores_stay_exact_when_truncated_lists_are_too_short(spark):
    rng = random.Random(9)
    items = [str(n) for n in range(90)]
    baskets = {str(n): {"0", *rng.sample(items, rng.randint(0, 6))} for n in range(150)}
    baskets["nearly"] = set(items[:-2])
    weights = [
        (item, other, rng.randint(1, 3) / (rng.choice([int(other)] * 9 + [1]) + 3))
        for item in items
        for other in rng.sample(items, rng.choice([2, 10, 90]))
    ]
    actual_df = recommend_basket_items(
        *make_input_dfs(spark, baskets, weights), 3, depths=(3, 8)
    )
    assert collect_sorted_tuples(actual_df) == reference_best_additions(
        baskets, weights, 3
    )


@pytest.mark.parametrize(
    ("members", "weights"), [([], [("1", "2", 1.0)]), ([("a", "1")], [])]
)
def test_returns_no_recommendations_without_baskets_or_weights(spark, members, weights):
    input_dfs = literal_rows(spark, members, MEMBERS_SCHEMA), literal_rows(
        spark, weights, WEIGHTS_SCHEMA
    )
    assert collect_sorted_tuples(recommend_basket_items(*input_dfs, 3)) == []
