"""The partition-local step of ``connected_components``, which runs inside each task."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 100


def first_reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` to ``near``, the lowest-ranked node reachable within a chunk of edges.

    Each edge has endpoints ``a`` and ``b``, with sort ranks ``a_place`` and ``b_place``.
    """
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            [*edges["a"].chunks, *edges["b"].chunks]
        ).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices.to_numpy()] = np.concatenate(
            [edges["a_place"], edges["b_place"]]
        )
        sort_indices = np.argsort(ranks)
        src, dst = np.split(np.argsort(sort_indices)[endpoints.indices.to_numpy()], 2)
        nodes = endpoints.dictionary.take(sort_indices)
        roots = nodes.take(label_components(src, dst, len(nodes)))
        yield pa.record_batch({"node": nodes, "near": roots})


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with its component's lowest index, using union-find with path compression."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root
