"""Executor-side step of ``cooccurrence``: count the item pairs in one tile."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bit layout of an item code, from high to low: rank by name, basket count, flags.
FLAG_BITS = 2
SIZE_BITS = 31
NUMBER_SHIFT = SIZE_BITS + FLAG_BITS

# Number of pair occurrences held in memory at once.
_WORK_PER_PASS = 1_000_000

ValueCounts = tuple[np.ndarray, np.ndarray]


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a list column."""
    return lists.values.to_numpy(), lists.offsets.to_numpy()


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given spans."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _count_values(values: np.ndarray, weights: np.ndarray) -> ValueCounts:
    """Return the sorted distinct values and their total weights. Optimized for weights of 1."""
    distinct, totals = np.unique(values, return_counts=True)
    weighted = np.flatnonzero(weights > 1)
    np.add.at(
        totals, np.searchsorted(distinct, values[weighted]), weights[weighted] - 1
    )
    return distinct, totals


def _iter_pair_counts(baskets: pa.RecordBatch) -> Iterator[ValueCounts]:
    """Yield bit-packed (``left``, ``right``) item pairs and their counts, one pass at a time.

    Left items are processed in sorted order, so each pair is yielded once, with its final count.
    """
    (left, left_offsets), (right, right_offsets) = _flatten_lists(
        baskets["left"]
    ), _flatten_lists(baskets["right"])
    is_diagonal = baskets["same"].to_numpy(False)
    weights = baskets["copies"].to_numpy()
    order = np.argsort(left)
    all_basket_ids = np.repeat(
        np.arange(len(baskets), dtype=np.int32), np.diff(left_offsets)
    )[order]
    splits = _pass_starts(np.diff(right_offsets)[all_basket_ids])
    pair_keys = counts = np.empty(0, np.int64)
    for indices, basket_ids in zip(
        np.split(order, splits), np.split(all_basket_ids, splits), strict=True
    ):
        # In a diagonal tile both sides are the same sorted chunk, so pair only with later items.
        starts = right_offsets[basket_ids] + is_diagonal[basket_ids] * (
            indices - left_offsets[basket_ids] + 1
        )
        lengths = right_offsets[basket_ids + 1] - starts
        left_keys = left[indices] >> NUMBER_SHIFT << 32
        new_keys = (
            np.repeat(left_keys, lengths)
            | right[_spans(starts, lengths)] >> NUMBER_SHIFT
        )
        pair_keys, counts = _count_values(
            np.append(pair_keys, new_keys),
            np.append(counts, np.repeat(weights[basket_ids], lengths)),
        )
        # Carry over the last item's counts, as it may have more baskets in the next pass.
        num_complete = np.searchsorted(pair_keys, left_keys[-1])
        yield pair_keys[:num_complete], counts[:num_complete]
        pair_keys = pair_keys[num_complete:]
        counts = counts[num_complete:]
    yield pair_keys, counts


def _pass_starts(max_pairs: np.ndarray) -> np.ndarray:
    """Return the start index of each pass after the first, given the maximum pairs per entry."""
    totals = np.cumsum(max_pairs)
    splits = np.unique(
        np.searchsorted(totals, np.arange(_WORK_PER_PASS, totals[-1], _WORK_PER_PASS))
    )
    return splits[splits > 0]


@dataclass(frozen=True)
class TileCounter:
    """Counts co-occurrences between the items of two blocks.

    All of the tile's baskets are held in memory, but only one pass of pairs at a time. Items in
    more than ``split_above`` baskets have partial counts here, so all their pairs are returned.
    Other pairs are pruned if they cannot appear in the final result.
    """

    min_shared: int
    split_above: int
    best: int | None
    by: str

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = [batch for batch in batches if len(batch)]
        if not buffered:
            return
        baskets = pa.record_batch(
            {
                name: pa.concat_arrays([batch[name] for batch in buffered])
                for name in buffered[0].schema.names
            }
        )
        buffered.clear()
        all_codes = pa.chunked_array(
            [baskets[side].values for side in ("left", "right")]
        )
        codes = all_codes.unique().sort().to_numpy()
        item_ids = codes >> NUMBER_SHIFT
        for pair_keys, counts in _iter_pair_counts(baskets):
            left, right = (
                codes[np.searchsorted(item_ids, ids)]
                for ids in np.divmod(pair_keys, 2**32)
            )
            for code, other_code in ((left, right), (right, left)):
                indices = self._worth_returning(code, other_code, counts)
                yield pa.record_batch(
                    {
                        "code": code[indices],
                        "other_code": other_code[indices],
                        "count": counts[indices],
                    }
                )

    def _worth_returning(
        self, code: np.ndarray, other_code: np.ndarray, counts: np.ndarray
    ):
        size, other_size = (
            (packed >> FLAG_BITS) & 2**SIZE_BITS - 1 for packed in (code, other_code)
        )
        shared = counts + np.bitwise_count(code & other_code & 2**FLAG_BITS - 1)
        is_complete = np.maximum(size, other_size) <= self.split_above
        indices = np.flatnonzero(is_complete & (shared >= self.min_shared))
        if self.best is not None:
            union_size = size[indices] + other_size[indices] - shared[indices]
            similarity = (
                shared[indices] / union_size
                if self.by == "jaccard"
                else shared[indices]
            )
            # The sort is stable, so items with equal similarity stay in name order.
            indices = indices[np.lexsort((-similarity, code[indices]))]
            rank = np.arange(len(indices)) - np.searchsorted(
                code[indices], code[indices]
            )
            indices = indices[rank < self.best]
        return np.concatenate([indices, np.flatnonzero(~is_complete)])
