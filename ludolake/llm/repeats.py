"""Exact deduplication of long substrings using suffix arrays (Lee et al., ACL 2022).

A suffix array of the whole corpus is too large for one task. The text is therefore split into
content-defined segments (see ``repeat_shards``), so all occurrences of a window share a small shard:

1. Shuffle only the segment keys. A segment whose key occurs once cannot contain a repeat.
2. Fetch the remaining segments and deduplicate them, keeping the earliest of each.
3. Split skewed keys by segmenting their text again with longer anchors.
4. Find each window's first occurrence with a per-shard suffix array. All others are repeats.

Hashes only determine where text is compared. Equality is always checked on the bytes.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.llm.arrays import iter_row_batches
from ludolake.llm.identity import unpack_with_overrides
from ludolake.llm.repeat_shards import (
    ANCHOR_SCHEMA,
    SEGMENT_SCHEMA,
    PASSAGE_SCHEMA,
    WINDOW_RUN_SCHEMA,
    covered_spans,
    cut_segments,
    excerpts,
    first_occurrences,
    list_anchors,
)
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import (
    materialize,
    materialize_with_total,
    releasing_shuffles,
    stored_for_now,
)
from ludolake.operators.rows import union_all

MIN_REPEAT_BYTES = 100
MAX_KEY_BYTES = 2**17

# Low bits of ``place`` hold the byte offset; high bits hold a hash to distinguish texts with one id.
_OFFSET_BITS = 32
_REMOVAL_RESULT_SCHEMA = "kept binary, removed array<struct<start: int, end: int>>"
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def _anchor_lengths(window: int) -> list[int]:
    """Return increasing anchor lengths up to the full window, which leaves one string per key."""
    slack = 2 * window // 3
    return sorted({window - slack, window - slack // 3, window - slack // 9, window})


def _to_passages(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit("")).cast("binary")
    text_hash = F.shiftrightunsigned(F.xxhash64(text), _OFFSET_BITS + 1)
    return documents.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.shiftleft(text_hash, _OFFSET_BITS).alias("place"),
        text.alias("bytes"),
    )


def _collect_run_boundaries(runs: DataFrame, output_col: str) -> DataFrame:
    """Collect the start and end offsets of each document's distinct window runs."""
    start = F.col("place").bitwiseAND(2**_OFFSET_BITS - 1).cast("int")
    boundaries = F.flatten(F.collect_set(F.array(start, start + F.col("windows"))))
    # A document's runs are spread across partitions, so map-side aggregation would not help.
    by_document = runs.withColumn("origin", F.col("place") - start).repartition(
        "doc", "origin"
    )
    return (
        by_document.groupBy("doc", "origin")
        .agg(boundaries)
        .toDF("doc", "place", output_col)
    )


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's boundaries (``edges``) of window runs whose anchor is not unique."""
    anchor_fn = partial(list_anchors, window=window, anchor=_anchor_lengths(window)[0])
    # Keys depend on batch composition, so persist them; a retried task could produce different ones.
    with stored_for_now(texts.mapInArrow(anchor_fn, ANCHOR_SCHEMA)) as anchors:
        anchor_counts = anchors.withColumn(
            "occurrences", F.count("*").over(Window.partitionBy("key"))
        )
        return materialize(
            _collect_run_boundaries(
                anchor_counts.filter("repeated OR occurrences > 1"), "edges"
            )
        )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate passages that differ only in location, keeping the earliest."""
    content_cols = passages.drop("doc", "place").columns
    first_location = F.min(F.struct("doc", "place")).alias("first")
    return (
        passages.groupBy(content_cols)
        .agg(first_location)
        .select(*content_cols, "first.*")
    )


def _build_balanced_segments(
    passages: DataFrame, window: int, max_key_bytes: int
) -> DataFrame:
    """Split passages into distinct segments, re-splitting keys that exceed ``max_key_bytes``."""

    def build_segments(df: DataFrame, anchor: int) -> DataFrame:
        segment_fn = partial(cut_segments, window=window, anchor=anchor)
        return materialize(
            _deduplicate_passages(df.mapInArrow(segment_fn, SEGMENT_SCHEMA))
        )

    shortest_anchor, *longer_anchors = _anchor_lengths(window)
    segments = build_segments(passages, shortest_anchor)
    balanced_segments = []
    for anchor in longer_anchors:
        key_sizes = segments.groupBy("key").agg(F.sum(F.length("bytes")).alias("size"))
        skewed_keys, skewed_key_count = materialize_with_total(
            key_sizes.filter(F.col("size") > max_key_bytes).select("key"), F.count("*")
        )
        if not skewed_key_count:
            break
        balanced_segments.append(lookup(segments, skewed_keys, "key", "left_anti"))
        segments = build_segments(
            lookup(segments, skewed_keys, "key", "left_semi"), anchor
        )
    return union_all([*balanced_segments, segments])


def _find_first_occurrence_runs(
    candidates: DataFrame, window: int, max_key_bytes: int
) -> DataFrame:
    """Find the runs of first occurrences among the windows between each text's ``edges``."""
    passages = candidates.mapInArrow(partial(excerpts, window=window), PASSAGE_SCHEMA)
    with stored_for_now(_deduplicate_passages(passages)) as distinct_passages:
        segments = _build_balanced_segments(distinct_passages, window, max_key_bytes)
    sorted_segments = segments.repartition("key").sortWithinPartitions("key")
    return sorted_segments.mapInArrow(
        partial(first_occurrences, window=window), WINDOW_RUN_SCHEMA
    )


def _remove_spans(
    text: Column, boundaries: Column, window: int, whole_characters: bool
) -> Column:
    """Return a text's kept bytes and removed spans, given the boundaries of its repeated windows."""

    def remove_from_text(content: bytes, removed: list[tuple[int, int]]) -> bytes:
        bounds = [0, *(offset for span in removed for offset in span), len(content)]
        parts = [
            content[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        if whole_characters and removed:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    def remove_from_chunk(texts: pa.Array, boundary_lists: pa.Array) -> pa.Array:
        removed = [
            covered_spans(offsets, window - 1) for offsets in boundary_lists.to_pylist()
        ]
        kept = pa.array(
            list(map(remove_from_text, texts.to_pylist(), removed)), pa.binary()
        )
        return pa.StructArray.from_arrays(
            [kept, pa.array(removed, _SPAN_LIST_TYPE)], ["kept", "removed"]
        )

    def remove_from_batch(texts: pa.Array, boundary_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                remove_from_chunk(texts[chunk], boundary_lists[chunk])
                for chunk in iter_row_batches(texts)
            ]
        )

    return F.arrow_udf(remove_from_batch, _REMOVAL_RESULT_SCHEMA)(text, boundaries)


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    max_key_bytes: int = MAX_KEY_BYTES,
) -> DataFrame:
    """Add ``removed`` (duplicate byte spans) and ``kept`` (remaining UTF-8 bytes) for each text.

    A byte is removed if it is in a substring of ``min_bytes`` that also starts earlier in the input:
    under a smaller ``doc_id``, or at a lower offset in the same text. Matches never cross documents.
    With ``whole_characters``, partially removed characters are dropped, so ``kept`` is valid UTF-8.
    ``max_key_bytes`` limits how much a task holds in memory at once and does not affect the result.

    Null text is treated as empty. Rows with the same id and text count as one document and get the
    same result; different texts with the same id are ordered by hash, and null ids sort last.
    Existing ``kept`` and ``removed`` columns are overwritten.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must be at least one byte long")
    passages = _to_passages(documents)
    texts = passages.drop("row")
    join_keys = ["doc", "place"]
    with releasing_shuffles(documents.sparkSession):
        candidate_runs = _find_candidate_runs(texts, min_bytes)
        first_runs = _find_first_occurrence_runs(
            texts.join(candidate_runs, join_keys), min_bytes, max_key_bytes
        )
        # First occurrences lie within candidate runs, so the combined boundaries enclose only repeats.
        boundaries = F.flatten(F.array_compact(F.array("edges", "firsts"))).alias(
            "edges"
        )
        repeats = materialize(
            candidate_runs.join(
                _collect_run_boundaries(first_runs, "firsts"), join_keys, "left"
            ).select(*join_keys, boundaries)
        )

    text = F.coalesce("row.text", F.lit("")).cast("binary")
    removal_result = _remove_spans(
        text, F.coalesce("edges", F.array()), min_bytes, whole_characters
    )
    output_cols = {"kept": F.col("cut.kept"), "removed": F.col("cut.removed")}
    return (
        passages.drop("bytes")
        .join(repeats, join_keys, "left")
        .withColumn("cut", removal_result)
        .select(*unpack_with_overrides(F.col("row"), documents.columns, **output_cols))
    )
