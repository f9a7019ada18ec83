import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ludolake.llm import queries
from ludolake.llm.arrays import flatten_bytes
from ludolake.llm.repeat_shards import cut_segments, list_anchors
from ludolake.llm.repeats import remove_repeated_substrings
from ludolake.llm.suffix_array import SuffixArray
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    corpus,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_records

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\x00a\xff"), max_size=60).map(bytes)


def reference_removed_spans(
    texts: list[str | None], window: int
) -> list[list[tuple[int, int]]]:
    seen, result = set(), []
    for text in texts:
        content, spans = (text or "").encode(), []
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, start + window))
            seen.add(content[start : start + window])
        result.append(spans)
    return result


def without(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    content = (text or "").encode()
    for start, end in reversed(spans):
        content = content[:start] + content[end:]
    return content


def get_removed_spans(row: dict) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in row["removed"]]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(SMALL_ALPHABET_BYTES | st.binary(max_size=300), min_size=1, max_size=5),
    st.integers(1, 70),
)
def test_suffix_array_and_lcp_match_naive_sort(strings, limit):
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    sorted_suffixes = sorted(suffixes)
    suffix_array = SuffixArray(*flatten_bytes(pa.array(strings)))
    assert suffix_array.order.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    assert suffix_array.common_prefixes(limit).tolist() == [
        min(limit, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes, strict=False)
    ]


@pytest.mark.parametrize(
    ("window", "max_key_bytes"), [(100, 2**17), (100, 300), (7, 40), (1, 1)]
)
def test_removal_matches_brute_force_regardless_of_key_splitting(
    spark, window, max_key_bytes
):
    rng = random.Random(window)
    shared_passages = [
        generate_text(size, 80)[:size] for size in (40, 85, 99, 100, 101, 260)
    ]
    shared_passages += ["a" * 700, "ab" * 51, "ééé " * 90]
    texts = [
        "".join(
            rng.choice([*shared_passages, generate_text((n, k), k)])
            for k in range(rng.randint(0, 6))
        )
        for n in range(120)
    ]
    documents = corpus(spark, enumerate(texts, -5)).repartition(3)
    rows = collect_records(
        remove_repeated_substrings(documents, window, max_key_bytes=max_key_bytes)
    )
    rows.sort(key=lambda row: row["doc_id"])
    expected = reference_removed_spans(texts, window)
    assert [get_removed_spans(row) for row in rows] == expected
    assert [row["kept"] for row in rows] == [*map(without, texts, expected)]


def test_passage_shared_by_all_documents_does_not_cause_key_skew():
    texts = [generate_text("shared", 60).encode()] * 500
    batch = pa.record_batch({"doc": range(500), "place": [0] * 500, "bytes": texts})
    (anchors,) = list_anchors(iter([batch]), 100, 34)
    assert len(anchors["key"].unique()) == len(anchors)
    assert all(anchors["repeated"].to_pylist())


def test_periodic_text_is_split_into_short_segments():
    batch = pa.record_batch({"doc": [1], "place": [0], "bytes": [b"ab" * 50_000]})
    (segments,) = cut_segments(iter([batch]), 100, 34)
    lengths = [len(segment) for segment in segments["bytes"].to_pylist()]
    assert max(lengths) < 300
    assert sum(lengths) < 200_000


def test_handles_edge_case_rows_and_multibyte_character_boundaries(spark, as_if_large):
    passage = generate_text("passage", 40)
    # The two accented letters share their first UTF-8 byte, so the repeated substring ends mid-character.
    rows = [*edge_case_rows(), (1, passage + "é"), (2, passage + "è!"), (None, passage)]
    documents = with_conflicting_columns(corpus(spark, rows)).withColumnRenamed(
        "source", "Kept"
    )
    result = collect_records(
        remove_repeated_substrings(documents, whole_characters=True)
    )
    assert_conflicting_columns_preserved(result)
    assert len(result) == len(rows)
    assert "Kept" not in result[0]
    changed = {row["doc_id"]: row["kept"] for row in result if row["removed"]}
    assert changed == {2: b"!", None: b""}
    assert all(
        row["kept"] == without(row["text"], []) for row in result if not row["removed"]
    )


def test_duplicate_rows_are_treated_as_one_document(spark):
    passage = generate_text("passage", 40)
    rows = [(1, f"{passage}|{passage}")] * 2 + [(2, passage)] * 4
    deduplicated = [
        row["kept"].decode()
        for row in collect_records(remove_repeated_substrings(corpus(spark, rows)))
    ]
    assert sorted(deduplicated) == [""] * 4 + [f"{passage}|"] * 2


def test_empty_corpus_returns_no_rows(spark):
    assert collect_records(remove_repeated_substrings(corpus(spark, []))) == []


def test_report_matches_brute_force(spark, small_store):
    documents = sorted(
        read_parquet_rows(small_store, "documents"), key=lambda row: row["doc_id"]
    )
    texts = [row["text"] for row in documents]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(without(row["text"], [])),
            "n_removed": sum(end - start for start, end in spans),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(without(row["text"], spans)).hexdigest(),
        }
        for row, spans in zip(
            documents, reference_removed_spans(texts, 100), strict=True
        )
    ]
    rows = collect_records(queries.repeated_passages(spark, small_store))
    assert sorted(rows, key=lambda row: row["doc_id"]) == expected
