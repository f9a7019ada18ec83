import math
import re
from collections import Counter, defaultdict

import pytest

from ludolake.llm import queries
from ludolake.llm.mixing import (
    WORD_PATTERN,
    MixConfig,
    mix_sources,
    named_weights,
    plan_mix,
    round_robin_weights,
    compute_source_targets,
)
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


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = [("Z", 10), ("a", 1_000), ("é", 200), (None, 1_000), ("ü", 0)]
    sources = literal_rows(spark, sizes, "source string, source_size long")
    targets = compute_source_targets(
        sources, MixConfig(round_robin_weights([3, 1, 2]), budget=0.8)
    )
    # Initially only Z and ü exceed their caps; redistributing their excess also caps é.
    expected = {"Z": 20, "a": 674, "é": 400, "ü": 0, None: 674}
    assert dict(
        collect_sorted_tuples(targets.select("source", "target"))
    ) == pytest.approx(expected)


def test_budget_exceeding_all_caps_is_left_unallocated(spark):
    sources = literal_rows(
        spark, [("a", 10), ("b", 30)], "source string, source_size long"
    )
    targets = compute_source_targets(
        sources, MixConfig(named_weights({"a": 1}), budget=9, max_epochs=3)
    )
    assert collect_sorted_tuples(targets.select("source", "target")) == [
        ("a", 30.0),
        ("b", 0.0),
    ]


def test_skewed_sources_are_sampled_evenly_regardless_of_partitioning(spark, configure):
    rows = [
        (n, generate_text(n, 1 + n % 97), "rare" if n % 10 == 0 else "hot")
        for n in range(1_500)
    ]
    config = MixConfig(named_weights({"hot": 2, "rare": 1}), budget=0.5)
    plan = collect_records(plan_mix(corpus(spark, rows), config))
    for source in ("hot", "rare"):
        source_rows = [row for row in plan if row["source"] == source]
        rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert {row["copies"] for row in source_rows} == {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 1
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= 97
        )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned_plan = plan_mix(corpus(spark, reversed(rows)).repartition(5), config)
    assert collect_sorted_tuples(repartitioned_plan) == sorted(
        tuple(row.values()) for row in plan
    )


def test_emits_planned_number_of_copies_for_edge_case_rows(spark, as_if_large):
    rows = [*edge_case_rows(), (1, None, "wordless")]
    config = MixConfig(round_robin_weights([1]), budget=2)
    mixed = collect_records(
        mix_sources(with_conflicting_columns(corpus(spark, rows)), config)
    )
    assert_conflicting_columns_preserved(mixed)
    row_counts = Counter((row["doc_id"], row["text"], row["source"]) for row in mixed)
    assert row_counts == Counter(edge_case_rows() * 2)
    assert sorted(row["copy_no"] for row in mixed if row["doc_id"] == 9005) == [
        1,
        2,
        3,
        4,
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_records(
            mix_sources(corpus(spark, []), MixConfig(round_robin_weights([1])))
        )
        == []
    )


def test_report_meets_each_target_within_one_document(spark, small_store):
    documents = read_parquet_rows(small_store, "documents")
    word_counts = {
        row["doc_id"]: len(re.findall(WORD_PATTERN, row["text"] or ""))
        for row in documents
    }
    plan = collect_records(queries.source_mix(spark, small_store))
    rows_by_source = defaultdict(list)
    assert {row["doc_id"]: row["size"] for row in plan} == word_counts
    for row in plan:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        rows_by_source[row["source"]].append(row)
    for source_rows in rows_by_source.values():
        deviation = abs(
            sum(row["taken"] for row in source_rows) - source_rows[0]["target"]
        )
        assert deviation <= max(row["size"] for row in source_rows)
    targets = [source_rows[0]["target"] for source_rows in rows_by_source.values()]
    assert sum(targets) == pytest.approx(1.5 * sum(word_counts.values()))
