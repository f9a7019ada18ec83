"""Vantage-point trees over 64-bit fingerprints (Yianilos, SODA 1993), for near-duplicate search.

By the triangle inequality, two fingerprints within the radius of each other differ by no more
than the radius in their distances to any vantage point. Extending a node's inner branch past the
split threshold by the radius therefore guarantees that every close pair shares a branch, so no
cross-branch comparisons are needed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np

from ludolake.llm.arrays import hashes_to_buckets, mix_bits, span_indexes

_NUM_DISTANCES = 65
_LEAF_SIZE = 256
_VANTAGE_TRIALS = 16
_PROBES = 512
# A split must reduce the number of comparisons to at most this fraction.
_MAX_SPLIT_COST_RATIO = 0.9
_COMPARISON_BATCH_SIZE = 2**20
_NODE_DTYPE = np.dtype(
    [("vantage", "u8"), ("border", "i2"), ("inner", "i8"), ("parts", "i4")]
)


def hamming_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the Hamming distances between unsigned fingerprints."""
    return np.bitwise_count(a ^ b)


@dataclass(frozen=True)
class Split:
    """A vantage point and its inclusive distance threshold, as scalars or per-point arrays."""

    vantage: np.uint64 | np.ndarray
    border: int | np.ndarray

    def branches(
        self, points: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer branches. A point can be in both."""
        distances = hamming_distances(points, self.vantage)
        return distances <= self.border + radius, distances > self.border


def find_best_split(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> Split | None:
    """Return the sampled split that needs the fewest comparisons, or None if it saves too few."""
    vantages = rng.choice(points, _VANTAGE_TRIALS)
    sample = points if len(points) <= _PROBES else rng.choice(points, _PROBES)
    bins = (
        hamming_distances(vantages[:, None], sample)
        + _NUM_DISTANCES * np.arange(len(vantages))[:, None]
    )
    counts = np.bincount(bins.ravel(), minlength=len(vantages) * _NUM_DISTANCES)
    cdf = counts.reshape(len(vantages), _NUM_DISTANCES).cumsum(axis=1) / len(sample)
    costs = cdf[:, radius:] ** 2 + (1 - cdf[:, : _NUM_DISTANCES - radius]) ** 2
    trial, threshold = np.unravel_index(costs.argmin(), costs.shape)
    return (
        Split(vantages[trial], int(threshold))
        if costs.min() <= _MAX_SPLIT_COST_RATIO
        else None
    )


def _iter_leaves(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        indexes = stack.pop()
        if len(indexes) > _LEAF_SIZE and (
            split := find_best_split(points[indexes], radius, rng)
        ):
            stack += [indexes[mask] for mask in split.branches(points[indexes], radius)]
        else:
            yield indexes


def iter_close_pairs(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield the indexes of all pairs within ``radius``, in (2, n) batches. Pairs may repeat."""
    for indexes in _iter_leaves(points, radius):
        leaf = points[indexes]
        step = max(_COMPARISON_BATCH_SIZE // max(len(leaf), 1), 1)
        for start in range(0, len(leaf), step):
            is_close = (
                hamming_distances(leaf[start : start + step, None], leaf[start:])
                <= radius
            )
            a, b = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            yield indexes[start + np.array([a[a < b], b[a < b]])]


class ShardTree:
    """The top levels of a tree, built from a sample, that shard points across search tasks.

    The sample only affects shard balance: any tree co-locates each close pair in some shard. A
    leaf too dense to split on a vantage point is hash-partitioned instead, and each pair of its
    partitions forms a shard.
    """

    def __init__(self, sample: np.ndarray, radius: int, samples_per_shard: int):
        # Nodes are numbered breadth-first, so an outer child directly follows its inner sibling.
        rng = np.random.default_rng(0)
        nodes = []
        queue = deque([np.sort(sample)])
        while queue:
            points = queue.popleft()
            if len(points) > samples_per_shard and (
                split := find_best_split(points, radius, rng)
            ):
                nodes.append(
                    (split.vantage, split.border, len(nodes) + len(queue) + 1, 0)
                )
                queue += (points[mask] for mask in split.branches(points, radius))
            else:
                nodes.append((0, 0, 0, max(ceil(len(points) / samples_per_shard), 2)))
        self._radius = radius
        self._nodes = np.array(nodes, _NODE_DTYPE)

    def route(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (leaf IDs, shard IDs, points) per tree level, with one entry per point replica."""
        node_ids = np.zeros(len(points), np.int64)
        while len(points):
            nodes = self._nodes[node_ids]
            is_leaf = nodes["parts"] > 0
            yield _assign_tiles(
                node_ids[is_leaf],
                nodes["parts"][is_leaf].astype(np.int64),
                points[is_leaf],
            )
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            inner, outer = Split(nodes["vantage"], nodes["border"]).branches(
                points, self._radius
            )
            node_ids = np.concatenate(
                [nodes["inner"][inner], nodes["inner"][outer] + 1]
            )
            points = np.concatenate([points[inner], points[outer]])


def _assign_tiles(
    leaf_ids: np.ndarray, num_parts: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Replicate each point for every other partition of its leaf, with a tile ID for each pair."""
    offsets = span_indexes(np.ones_like(num_parts), num_parts - 1)
    leaf_ids, num_parts, points = [
        np.repeat(values, num_parts - 1) for values in (leaf_ids, num_parts, points)
    ]
    own_part = hashes_to_buckets(mix_bits(points), 32) % num_parts
    other_part = (own_part + offsets) % num_parts
    return (
        leaf_ids,
        np.minimum(own_part, other_part) * num_parts + np.maximum(own_part, other_part),
        points,
    )
