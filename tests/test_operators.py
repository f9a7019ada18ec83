"""Tests for generic operators against brute-force results, using skewed data and large-input plans."""

import random
import tracemalloc
from collections import Counter
from itertools import accumulate, combinations, permutations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludolake.operators import ordered
from ludolake.operators.block_counts import FLAG_BITS, NUMBER_SHIFT, TileCounter
from ludolake.operators.cooccurrence import chunks_by_tile, count_cooccurrences
from ludolake.operators.edit_distance import candidates, nearest_within_two_edits
from ludolake.operators.graph import connected_components
from ludolake.operators.itemsets import frequent_pairs_and_triples
from ludolake.operators.rows import literal_rows
from ludolake.operators.sequences import pair_with_next, with_session_start
from ludolake.operators.tags import count_members_per_tag
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def skewed(draw):
    """Return (key, value) pairs where one hot key accounts for about half of the rows."""
    return [
        (draw.choice([0, draw.randint(1, 40)]), draw.randint(-500, 500))
        for _ in range(900)
    ]


@pytest.fixture
def baskets(draw):
    """Return baskets sharing a hot item, including three very large ones and many duplicates."""
    sizes = [55, 50, 45, 9, *(draw.randint(0, 6) for _ in range(150))]
    base_baskets = [{"hot", *map(str, draw.sample(range(60), size))} for size in sizes]
    return [*base_baskets, base_baskets[1], *[base_baskets[3]] * 70]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return literal_rows(spark, rows, "basket int, item string")


def test_running_aggregates_span_range_partitions(spark, draw):
    values = [draw.randint(-50, position) for position in range(500)]
    df = literal_rows(
        spark, draw.sample(list(enumerate(values)), 500), "position int, value int"
    )
    running_sum_df = ordered.running_sum(df, ["position"], "value", "result")
    assert [row[2] for row in collect_sorted_tuples(running_sum_df)] == list(
        accumulate(values)
    )
    running_max_df = ordered.running_max(df, ["position"], "value", "result")
    assert [row[2] for row in collect_sorted_tuples(running_max_df)] == list(
        accumulate(values, max)
    )


def test_order_statistics_for_group_spanning_range_partitions(spark, skewed):
    positions = {"p7": ordered.percentile_position(7), **ordered.MEDIAN_POSITIONS}
    df = literal_rows(spark, skewed, "key int, amount int")
    expected = []
    for key in sorted({key for key, _ in skewed}):
        values = sorted(value for row_key, value in skewed if row_key == key)
        size = len(values)
        p7 = next(
            value for n, value in enumerate(values, start=1) if 100 * n >= 7 * size
        )
        expected.append((key, size, p7, values[(size - 1) // 2], values[size // 2]))
    assert (
        collect_sorted_tuples(
            ordered.order_statistics(df, ["key"], F.col("amount"), positions)
        )
        == expected
    )


def test_pair_with_next_spans_range_partitions(spark, skewed):
    rows = sorted(set(skewed))
    expected = [
        (value, next_value if key == next_key else None)
        for (key, value), (next_key, next_value) in zip(
            rows, [*rows[1:], (-1, 0)], strict=True
        )
    ]
    result_df = pair_with_next(
        literal_rows(spark, rows, "key int, value int"), "key", ["value"], "value"
    )
    assert Counter(collect_sorted_tuples(result_df)) == Counter(expected)


def test_new_session_starts_at_exact_gap_threshold(spark, skewed):
    expected = []
    for key, time in sorted(skewed):
        same_session = (
            expected and expected[-1][0] == key and time - expected[-1][1] < 4
        )
        expected.append((key, time, expected[-1][2] if same_session else time))
    events_df = literal_rows(spark, skewed, "key int, time int")
    assert (
        collect_sorted_tuples(with_session_start(events_df, "key", "time", 4, "start"))
        == expected
    )


@pytest.mark.parametrize(
    ("min_shared", "best", "by", "tile_work"),
    [(1, None, "jaccard", 900), (3, 4, "jaccard", 900), (2, 3, "shared", 10**6)],
)
def test_cooccurrence_counts_are_exact(spark, baskets, min_shared, best, by, tile_work):
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in item_counts:
        neighbours = [
            (
                -(n if by == "shared" else n / (item_counts[a] + item_counts[b] - n)),
                b,
                n,
            )
            for (a, b), n in pair_counts.items()
            if a == item and n >= min_shared
        ]
        expected += [(item, other, n) for _, other, n in sorted(neighbours)[:best]]
    result_df = count_cooccurrences(
        make_basket_items_df(spark, baskets),
        min_shared,
        best=best,
        by=by,
        tile_work=tile_work,
    )
    assert collect_sorted_tuples(result_df.select("item", "other", "shared")) == sorted(
        expected
    )


def test_tile_peak_memory_does_not_scale_with_pair_count():
    def measure_peak_bytes(num_baskets: int) -> int:
        # The first left and first right items are the only pair that occurs more than once.
        item_ids = np.arange(2 * num_baskets * 100).reshape(2, num_baskets, 100)
        item_ids[:, :, 0] = item_ids[:, :1, 0]
        left, right = item_ids << NUMBER_SHIFT | num_baskets << FLAG_BITS
        tile = pa.record_batch(
            {
                "same": [False] * num_baskets,
                "copies": [1] * num_baskets,
                "left": [*left],
                "right": [*right],
            }
        )
        tracemalloc.start()
        try:
            batches = [
                *TileCounter(3, num_baskets, 10, "jaccard").count(
                    iter([tile[:7], tile[7:]])
                )
            ]
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert pa.Table.from_batches(batches)["count"].to_pylist() == [num_baskets] * 2
        return peak

    assert measure_peak_bytes(800) < 1.5 * measure_peak_bytes(200)


def test_large_basket_replication_scales_with_sqrt_of_tile_count(spark):
    num_baskets = 10
    basket_size = 2_000
    num_blocks = 44
    item_code = F.shiftleft(F.col("id") % basket_size, NUMBER_SHIFT) + (
        num_baskets << FLAG_BITS
    )
    basket_id = F.floor(F.col("id") / basket_size)
    entries_df = spark.range(num_baskets * basket_size).withColumns(
        {
            "basket": basket_id,
            "code": item_code,
            "size": F.lit(basket_size),
            "copies": F.lit(1),
        }
    )
    chunks_df = chunks_by_tile(entries_df, num_blocks, split_above=num_baskets)
    chunk_sizes = collect_sorted_tuples(
        chunks_df.select(F.spark_partition_id(), "tile", F.size("items"))
    )
    sent, received = Counter(), Counter()
    for partition_id, tile, num_items in chunk_sizes:
        sent[partition_id] += num_items
        received[tile] += num_items
    assert len(received) == num_blocks * (num_blocks + 1) // 2
    assert sent.total() == num_baskets * basket_size * num_blocks
    assert max(sent.values()) < 2 * sent.total() / len(sent) < sent.total() / 3
    assert max(received.values()) < 2 * received.total() / len(received)


def test_frequent_itemsets_are_complete(spark, baskets):
    counts = Counter(
        items
        for basket in baskets
        for n in (2, 3)
        for items in combinations(sorted(basket), n)
    )
    result_df = frequent_pairs_and_triples(
        make_basket_items_df(spark, baskets), 4
    ).select("items", "baskets")
    assert collect_sorted_tuples(result_df) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 4
    )


def test_counts_distinct_members_per_tag(spark, skewed, draw):
    item_tags = [(item, draw.randrange(200)) for item in range(45) for _ in range(30)]
    tag_members = {
        (tag, member)
        for item, member in skewed
        for tagged_item, tag in item_tags
        if item == tagged_item
    }
    result_df = count_members_per_tag(
        *(literal_rows(spark, rows, "a int, b int") for rows in (skewed, item_tags))
    )
    assert dict(collect_sorted_tuples(result_df)) == Counter(
        tag for tag, _ in tag_members
    )


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def generate_single_edits(text: str) -> set[str]:
    """Return all variants within one edit, using one placeholder for any new character."""
    edits = product(range(len(text) + 1), [("", 1), ("🙂", 1), ("🙂", 0)])
    return {
        text[:pos] + inserted + text[pos + num_deleted :]
        for pos, (inserted, num_deleted) in edits
    }


def make_search_dfs(spark, probes, targets):
    targets_df = literal_rows(spark, enumerate(targets), "id int, text string")
    return literal_rows(spark, zip(probes), "probe string"), targets_df.select(
        "text", "id"
    )


def reference_nearest_matches(probes, targets) -> list[tuple]:
    matches = [
        (p, *min((levenshtein(p, text), n) for n, text in enumerate(targets)))
        for p in probes
    ]
    return sorted(row for row in matches if row[1] <= 2)


def test_edit_distance_join_matches_edits_at_every_position(spark):
    targets = [
        "",
        "a",
        "ab",
        "abcé",
        "abcdefghijk",
        "the quick brown fox jumps",
        "aaaaaaaaaaaa",
    ]
    probes = {
        "far away",
        *(
            b
            for text in targets
            for a in generate_single_edits(text)
            for b in {a, *generate_single_edits(a)}
        ),
    }
    result_df = nearest_within_two_edits(*make_search_dfs(spark, probes, targets))
    assert collect_sorted_tuples(result_df) == reference_nearest_matches(
        probes, targets
    )


def test_edit_distance_join_matches_short_titles_without_cross_join(spark, draw):
    def generate_titles(count: int, lengths: list[int]) -> list[str]:
        alphabet = [chr(0x4E00 + n) for n in range(70)] + ["🙂"]
        titles = (
            "".join(draw.choices(alphabet, k=draw.choice(lengths)))
            for _ in range(count)
        )
        return list(dict.fromkeys(titles))

    probes = generate_titles(200, [0, 1, 2, 3, 4])
    targets = generate_titles(1_500, [0, 1, 2, 2, 2, 2, 3, 4])
    input_dfs = make_search_dfs(spark, probes, targets)
    assert collect_sorted_tuples(
        nearest_within_two_edits(*input_dfs)
    ) == reference_nearest_matches(probes, targets)
    baseline_df, scaled_df = (
        candidates(*make_search_dfs(spark, probes, generate_titles(n, [2])))
        for n in (500, 8_000)
    )
    assert scaled_df.count() < 1.5 * baseline_df.count()


def test_edit_distance_join_finds_all_matches_in_oversized_buckets(spark, draw):
    def generate_title() -> str:
        prefix, suffix = (
            "".join(draw.choices("abc", k=draw.randint(3, 4))) for _ in range(2)
        )
        return f"{prefix} of the very same long saga, part {suffix}"

    targets = sorted({generate_title() for _ in range(60)})
    probes = set()
    for text in targets:
        for _ in range(2):
            affix_edits = (
                edited
                for edited in generate_single_edits(text)
                if "of the very same long saga, p" in edited
            )
            probes.add(text := draw.choice(sorted(affix_edits)))
    result_df = nearest_within_two_edits(
        *make_search_dfs(spark, probes, targets), max_bucket=3
    )
    assert collect_sorted_tuples(result_df) == reference_nearest_matches(
        probes, targets
    )


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_connected_components_of_chain_star_and_isolated_node(
    spark, configure, draw, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    edges = [
        *((n, n + 1) for n in range(200)),
        *((500, n) for n in range(501, 600)),
        (900, 900),
    ]
    draw.shuffle(edges)
    components_df = connected_components(literal_rows(spark, edges, "a int, b int"))
    sizes_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_tuples(sizes_df) == [(0, 201), (500, 100), (900, 1)]
