"""Executor-side steps of the substring deduplication in ``repeats``.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the shorter
substring with the minimum hash, so equal windows have equal anchors. A *segment* is a run of
consecutive windows with the same anchor, whose hash is the segment's ``key``.

Steps exchange rows of ``doc``, ``place`` and ``bytes``: a passage of a document and its start
position. Passages are ordered by ``doc`` and then ``place``; "earlier" refers to this order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from ludolake.llm.arrays import (
    SpanHasher,
    to_binary_array,
    run_start_mask,
    split_spans,
    flatten_bytes,
    find_run_starts,
    clip_offsets,
    find_segment_indexes,
    iter_row_batches,
    mix_bits,
    iter_slices,
    span_indexes,
    find_true_runs,
)
from ludolake.llm.suffix_array import SuffixArray

Batches = Iterator[pa.RecordBatch]

ANCHOR_SCHEMA = "key long, doc long, place long, windows int, repeated boolean"
PASSAGE_SCHEMA = "doc long, place long, bytes binary"
SEGMENT_SCHEMA = f"key long, {PASSAGE_SCHEMA}"
WINDOW_RUN_SCHEMA = "doc long, place long, windows int"

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
# Periodic text has the same anchor throughout, so cap segments at this many windows.
_SEGMENT_WINDOWS = 128


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class _Segments:
    """Segments as parallel arrays; ``recurring`` flags those containing their anchor repeatedly."""

    keys: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    recurring: np.ndarray

    @classmethod
    def in_slabs(
        cls, data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
    ) -> Iterator[_Segments]:
        """Yield segments per chunk of window starts; a boundary may split one into two with the same key."""
        for chunk in iter_slices(len(data)):
            extended_chunk = slice(chunk.start, chunk.stop + window - 1)
            segments = cls.of(
                data[extended_chunk],
                clip_offsets(offsets, extended_chunk),
                window,
                anchor,
            )
            yield replace(segments, starts=segments.starts + chunk.start)

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
    ) -> _Segments:
        padded = np.pad(data, (0, window))
        hashes = SpanHasher(padded).between(slice(None, -anchor), slice(anchor, None))
        indexed_hashes = hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _rolling_min(indexed_hashes, window - anchor + 1)

        # Windows cannot extend past the end of a passage, so end segments at the last full window.
        start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        is_boundary = run_start_mask(minimizers[: len(data) + 1])
        is_boundary[offsets] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = find_segment_indexes(offsets, boundaries[:-1])
        is_valid = boundaries[:-1] < start_limits[rows]
        starts = boundaries[:-1][is_valid]
        window_counts = np.diff(boundaries)[is_valid]
        rows = rows[is_valid]

        keys = hashes[minimizers[starts] & _LOW_32_BITS_MASK]
        run_starts = np.flatnonzero(run_start_mask(keys) | run_start_mask(rows))
        recurring = np.diff(run_starts, append=len(keys)) > 1
        return cls(
            keys[run_starts],
            starts[run_starts],
            np.add.reduceat(window_counts, run_starts),
            recurring,
        )


def _locate(
    passages: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> dict:
    """Map flattened byte positions to ``doc`` and ``place``, given each passage's start offset."""
    rows = find_segment_indexes(offsets, positions)
    doc_positions = passages["place"].to_numpy()[rows] + positions - offsets[rows]
    return {"doc": passages["doc"].to_numpy()[rows], "place": doc_positions}


def list_anchors(batches: Batches, window: int, anchor: int) -> Batches:
    """Yield segments without their bytes, flagging keys already known to be ``repeated``.

    Only the first segment per key in a batch needs to be compared with other batches. The rest
    get pseudorandom keys, so a hot key does not skew the shuffle towards one task.
    """
    for batch in batches:
        parts = []
        for row_slice in iter_row_batches(batch["bytes"]):
            data, offsets = flatten_bytes(batch["bytes"][row_slice])
            for segments in _Segments.in_slabs(data, offsets, window, anchor):
                locations = _locate(batch[row_slice], offsets, segments.starts)
                parts.append(
                    (
                        segments.keys,
                        *locations.values(),
                        segments.windows,
                        segments.recurring,
                    )
                )
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
        key_order = np.argsort(columns[0])
        keys, doc_ids, positions, window_counts, recurring = (
            column[key_order] for column in columns
        )
        is_duplicate = ~run_start_mask(keys)
        keys[is_duplicate] = mix_bits(
            doc_ids[is_duplicate].view(np.uint64)
        ) + positions[is_duplicate].view(np.uint64)
        repeated = recurring | is_duplicate | np.roll(is_duplicate, -1)
        yield pa.record_batch(
            [
                keys.view(np.int64),
                doc_ids,
                positions,
                window_counts.astype(np.int32),
                repeated,
            ],
            ["key", "doc", "place", "windows", "repeated"],
        )


def covered_spans(
    boundaries: Iterable[int], end_padding: int = 0
) -> list[tuple[int, int]]:
    """Return the maximal spans covered by an odd number of runs, given all run starts and ends.

    Each span is extended by ``end_padding`` before merging.
    """
    spans: list[tuple[int, int]] = []
    sorted_boundaries = sorted(boundaries)
    for start, end in zip(sorted_boundaries[::2], sorted_boundaries[1::2], strict=True):
        if start < end:
            should_merge = spans and start <= spans[-1][1]
            spans.append((spans.pop()[0] if should_merge else start, end + end_padding))
    return spans


def excerpts(batches: Batches, window: int) -> Batches:
    """Extract the passages whose windows start between each document's ``edges``."""
    for batch in batches:
        for row_slice in iter_row_batches(batch["bytes"], 2**21):
            rows = [
                (
                    row["doc"],
                    row["place"] + start,
                    row["bytes"][start : end + window - 1],
                )
                for row in batch[row_slice].to_pylist()
                for start, end in covered_spans(row["edges"])
            ]
            columns = [pa.array(column) for column in zip(*rows, strict=True)]
            yield pa.record_batch(columns, ["doc", "place", "bytes"])


def cut_segments(batches: Batches, window: int, anchor: int) -> Batches:
    """Split passages into segments, including their bytes."""
    for batch in batches:
        for row_slice in iter_row_batches(batch["bytes"]):
            data, offsets = flatten_bytes(batch["bytes"][row_slice])
            for segments in _Segments.in_slabs(data, offsets, window, anchor):
                spans = segments.starts, segments.starts + segments.windows
                starts, ends, segment_indexes = split_spans(*spans, _SEGMENT_WINDOWS)
                lengths = ends - starts + window - 1
                yield pa.record_batch(
                    {
                        "key": segments.keys[segment_indexes].view(np.int64),
                        **_locate(batch[row_slice], offsets, starts),
                        "bytes": to_binary_array(
                            data.take(span_indexes(starts, lengths)), lengths
                        ),
                    }
                )


def _iter_shards(batches: Batches) -> Batches:
    """Rebatch key-sorted segments into small shards without splitting a key across shards."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in iter_row_batches(batch["bytes"]):
            rows = pa.concat_batches([*pending, batch[row_slice]])
            last_key_start = find_run_starts(rows["key"].to_numpy())[-1]
            pending = [rows[last_key_start:]]
            if last_key_start:
                yield rows[:last_key_start]
    yield from pending


def first_occurrences(batches: Batches, window: int) -> Batches:
    """Yield the runs of windows with no earlier occurrence. Segments must be sorted by key.

    In a suffix array, a window's occurrences are adjacent and share a prefix of ``window`` bytes.
    """
    for shard in _iter_shards(batches):
        shard = shard.sort_by([("doc", "ascending"), ("place", "ascending")])
        suffixes = SuffixArray(*flatten_bytes(shard["bytes"]))
        group_starts = np.flatnonzero(suffixes.common_prefixes(window) < window)
        is_first = np.zeros(len(suffixes.order), bool)
        is_first[np.minimum.reduceat(suffixes.order, group_starts)] = True
        starts, ends = find_true_runs(is_first & (suffixes.remaining >= window))
        locations = _locate(shard, suffixes.starts, starts)
        yield pa.record_batch(
            {**locations, "windows": (ends - starts).astype(np.int32)}
        )
