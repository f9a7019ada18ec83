"""Helpers for processing a task's texts as flat arrays in small batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Batches of this size keep their temporary arrays in the CPU cache.
BATCH_BYTES = 2**18
# Long texts are processed in slices of this length to bound the size of temporary arrays.
SLAB_LENGTH = 2**19

_ROW_BYTES = 64
_HASH_BASE = 0x9E3779B97F4A7C15
# Bytes split only on whitespace; strings also split on ASCII or Chinese punctuation.
_WORD_SEPARATORS = {
    str: re.compile(rf"[\s{re.escape(punctuation)}、。，！？]"),
    bytes: re.compile(rb"\s"),
}


def iter_row_batches(values: pa.Array, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``size`` bytes each, without splitting oversized rows."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    batch_starts = find_run_starts(np.cumsum(lengths + _ROW_BYTES) // size)
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(values)])
    )


def iter_slices(length: int) -> Iterator[slice]:
    """Yield one or more consecutive slices of at most ``SLAB_LENGTH`` that cover a sequence."""
    starts = range(0, max(length, 1), SLAB_LENGTH)
    return (slice(start, min(start + SLAB_LENGTH, length)) for start in starts)


def iter_word_aligned_slices(text: str | bytes) -> Iterator[slice]:
    """Like ``iter_slices``, but extend each slice to the next separator so no word is split."""
    start = 0
    while separator := _WORD_SEPARATORS[type(text)].search(
        text, start + SLAB_LENGTH, len(text) - 1
    ):
        yield slice(start, separator.end())
        start = separator.end()
    yield slice(start, len(text))


def clip_offsets(offsets: np.ndarray, window: slice) -> np.ndarray:
    """Clip and rebase segment offsets to ``window``; segments outside it become empty."""
    return offsets.clip(window.start, window.stop) - window.start


def per_text(
    func: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``func`` to batches of texts as an Arrow UDF, treating nulls as empty strings."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch]) for batch in iter_row_batches(texts)]
        )

    return F.arrow_udf(apply_in_batches, result_type)(F.coalesce(text, F.lit("")))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split an array into consecutive binary values, with ``lengths`` given in elements."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indexes(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def span_indexes(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_spans(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Split spans at ``max_length`` and return each part's start, end and parent span index."""
    counts = -(-(ends - starts) // max_length)
    parent_indexes = np.repeat(np.arange(len(starts)), counts)
    starts = (
        starts[parent_indexes]
        + span_indexes(np.zeros_like(counts), counts) * max_length
    )
    return starts, np.minimum(starts + max_length, ends[parent_indexes]), parent_indexes


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(run_start_mask(values))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values bijectively so that each high bit depends on all input bits."""
    values = values * np.uint64(_HASH_BASE)
    values ^= values >> np.uint64(32)
    values *= np.uint64(_HASH_BASE)
    return values


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Convert 64-bit hashes to bucket indexes using their most significant bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


class SpanHasher:
    """Computes a position-independent polynomial hash of any span in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers(_HASH_BASE, len(symbols)), out=self._sums[1:])
        self._inverses = self._powers(pow(_HASH_BASE, -1, 2**64), len(symbols) + 1)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix_bits(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        low = np.cumprod(np.full(1024, base, np.uint64))
        high = np.cumprod(np.full(count // 1024 + 1, low[-1]))
        return np.outer(high, low).ravel()[:count]
