"""The executor-side E-step of ``topics``: computing expected word counts per topic."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The fraction of words assumed to come from the background distribution rather than a topic.
BACKGROUND_WEIGHT = 0.8
# The exponent applied to a document's topic mixture at each iteration. Squaring favours sparse
# mixtures, which helps separate the topics during training. Scoring uses standard EM updates.
TRAINING_POWERS = (2,) * 3
SCORING_POWERS = (1,) * 8

_DOCUMENT_BATCH_SIZE = 100


@dataclass(frozen=True)
class TopicMixture:
    """Per-language term probabilities under the background model (``filler``) and each topic.

    Terms are identified by their hash buckets (``cells``), which are sorted in ascending order.
    """

    cells: np.ndarray
    filler: np.ndarray
    topics: np.ndarray

    def term_mentions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the expected count per topic for each term in the documents."""
        topic_counts = np.zeros(self.topics.shape)
        for batch in _split_batches(batches):
            term_ids, _, expected_counts = self._divide(batch, TRAINING_POWERS)
            for topic, weights in enumerate(expected_counts.T):
                topic_counts[:, topic] += np.bincount(
                    term_ids, weights, len(topic_counts)
                )
        seen_ids = np.flatnonzero(topic_counts.any(axis=1))
        yield pa.record_batch(
            {"term_no": seen_ids, "mentions": _as_lists(topic_counts[seen_ids])}
        )

    def document_mentions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the expected word count per topic for each document."""
        for batch in _split_batches(batches):
            _, doc_sizes, expected_counts = self._divide(batch, SCORING_POWERS)
            topic_counts = _as_lists(_sum_per_document(expected_counts, doc_sizes))
            yield batch.select(["gameid", "recommended"]).append_column(
                "mentions", topic_counts
            )

    def _divide(
        self, documents: pa.RecordBatch, powers: Sequence[int]
    ) -> tuple[np.ndarray, ...]:
        """Fit each document's topic mixture.

        Returns the flattened term IDs, the number of terms per document and each term's expected
        count per topic.
        """
        buckets, counts = (
            field.to_numpy() for field in documents["bag"].flatten().flatten()
        )
        term_ids = np.searchsorted(self.cells, buckets)
        doc_sizes = documents["bag"].value_lengths().to_numpy()
        topic_probs = self.topics[term_ids]
        background_probs = self.filler[term_ids]
        background_probs = (
            background_probs * BACKGROUND_WEIGHT / (1 - BACKGROUND_WEIGHT)
        )
        mixture = np.ones((len(doc_sizes), self.topics.shape[1]))
        for power in powers:
            expected_counts = np.repeat(
                mixture / mixture.sum(axis=1, keepdims=True), doc_sizes, axis=0
            )
            expected_counts *= topic_probs
            expected_counts *= (
                counts / (np.einsum("ij->i", expected_counts) + background_probs)
            )[:, None]
            mixture = _sum_per_document(expected_counts, doc_sizes) ** power
        return term_ids, doc_sizes, expected_counts


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
            yield batch.slice(start, _DOCUMENT_BATCH_SIZE)


def _sum_per_document(values: np.ndarray, doc_sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(doc_sizes) - doc_sizes)


def _as_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
