import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ludolake.llm import queries
from ludolake.llm.simhash import (
    find_close_fingerprint_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from ludolake.llm.vantage_tree import ShardTree, iter_close_pairs, hamming_distances
from ludolake.operators.rows import literal_rows
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    corpus,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def generate_clustered_fingerprints(
    num_centres: int, count: int, free_bits: int = 64
) -> np.ndarray:
    """Generate distinct fingerprints, each within Hamming distance 5 of a random cluster centre."""
    rng = np.random.default_rng(num_centres)
    points = rng.choice(rng.integers(0, 2**64, num_centres, np.uint64), count)
    for _ in range(5):
        flip_masks = np.uint64(1) << rng.integers(0, free_bits, count, np.uint64)
        points ^= flip_masks * (rng.random(count) < 0.7)
    return np.unique(points)


def reference_pairs(points: np.ndarray, radius: int) -> set[tuple[int, int]]:
    return {
        (a, a + 1 + offset)
        for a, point in enumerate(points)
        for offset in np.flatnonzero(
            hamming_distances(points[a + 1 :], point) <= radius
        ).tolist()
    }


@pytest.mark.parametrize("radius", [0, 2, 5])
@pytest.mark.parametrize("centres", [1, 40, 1_500])
def test_tree_search_matches_brute_force(centres, radius):
    points = generate_clustered_fingerprints(centres, 1_000 if centres == 1 else 4_000)
    actual = {
        tuple(pair)
        for batch in iter_close_pairs(points, radius)
        for pair in batch.T.tolist()
    }
    assert actual == reference_pairs(points, radius)


@pytest.mark.parametrize(("centres", "free_bits"), [(1, 16), (900, 64)])
def test_shards_are_bounded_and_colocate_close_pairs(centres, free_bits):
    points = generate_clustered_fingerprints(centres, 6_000, free_bits)
    shards_by_point = defaultdict(set)
    for assignments in ShardTree(points[::10], 2, 30).route(points):
        for leaf, tile, point in zip(
            *(column.tolist() for column in assignments), strict=True
        ):
            shards_by_point[point].add((leaf, tile))
    shard_sets = [shards_by_point[point] for point in points.tolist()]
    assert all(shard_sets[a] & shard_sets[b] for a, b in reference_pairs(points, 2))
    assert (
        max(
            Counter(
                shard for shards in shards_by_point.values() for shard in shards
            ).values()
        )
        < 1_200
    )


def test_pairs_across_shards_match_brute_force(spark):
    points = generate_clustered_fingerprints(300, 9_000)
    signed = points.view(np.int64).tolist()
    fingerprints_df = literal_rows(
        spark, zip([*signed, signed[0], None]), "fingerprint long"
    )
    pairs = reference_pairs(points, 2)
    expected = sorted(tuple(sorted((signed[a], signed[b]))) for a, b in pairs)
    assert (
        collect_sorted_tuples(
            find_close_fingerprint_pairs(fingerprints_df).select("a", "b")
        )
        == expected
    )


def test_short_text_is_one_shingle_with_only_ascii_lowercased(spark):
    documents = corpus(spark, [(1, " One\tÉ\x0b"), (2, "a b c d")])
    expected = F.xxhash64(
        F.when(F.col("doc_id") == 1, "one É").otherwise(F.col("text"))
    )
    assert collect_sorted_tuples(
        documents.select(simhash(F.col("text")) == expected)
    ) == [(True,), (True,)]


def test_groups_and_deduplicates_edge_case_rows(spark, as_if_large):
    original = generate_text("original", 4_000)
    duplicates = [(n, original) for n in range(3, 300)]
    rows = [*edge_case_rows(), *duplicates, (2, original + " extra"), (None, original)]
    documents = with_conflicting_columns(corpus(spark, rows))
    group_sizes = Counter(
        row["component_id"] for row in collect_records(near_duplicate_groups(documents))
    )
    assert group_sizes == {2: 299, 9001: 3, 9004: 1, 9005: 2, 9006: 2, 9007: 1, None: 1}

    deduplicated = collect_records(drop_near_duplicates(documents))
    assert_conflicting_columns_preserved(deduplicated)
    expected = {2: 1, 9001: 1, 9004: 1, 9005: 1, 9006: 2, 9007: 1, None: 1}
    assert Counter(row["doc_id"] for row in deduplicated) == expected


def test_empty_corpus_returns_no_rows(spark):
    assert collect_records(drop_near_duplicates(corpus(spark, []))) == []


def test_report_matches_brute_force(spark, small_store):
    documents = sorted(
        read_parquet_rows(small_store, "documents"), key=lambda row: row["doc_id"]
    )
    fingerprints = [reference_fingerprint(row["text"]) for row in documents]
    component_ids = [row["doc_id"] for row in documents]
    pairs = reference_pairs(np.array(fingerprints, np.uint64), 2)
    while unmerged_pairs := [
        (a, b) for a, b in pairs if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_pairs:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    assert collect_sorted_tuples(queries.near_duplicates(spark, small_store)) == [
        (row["doc_id"], f"{fingerprint:016x}", component_id)
        for row, fingerprint, component_id in zip(
            documents, fingerprints, component_ids, strict=True
        )
    ]
