"""Shared model training utilities: size-limited sampling and an optimizer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.identity import text_digest, uniform
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.rows import drop_nulls, literal_rows

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimit:
    """The maximum document count and total text size, in bytes, of a training sample."""

    documents: int = 8_000
    text_bytes: int = 32 * 2**20


DEFAULT_SAMPLE_LIMIT = SampleLimit()


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit = DEFAULT_SAMPLE_LIMIT
) -> tuple[pa.Array, np.ndarray]:
    """Sample full texts and their labels within ``limit``, balancing classes where possible.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored, and the rest
    are deduplicated on both columns. Selection and ordering are based on hashes of the IDs, so
    they don't depend on how the tables are partitioned.
    """
    labelled = drop_nulls(labels.select("doc_id", "label")).distinct()
    labelled = labelled.join(documents.select("doc_id").distinct(), "doc_id")
    # Approximate each row's rank in a random permutation of its class.
    approx_rank = uniform(F.col("doc_id"), F.col("label")) * F.col("count")
    with_counts = lookup(labelled, labelled.groupBy("label").count(), "label")
    sampled_rows = (
        with_counts.orderBy(approx_rank, "label").limit(limit.documents).collect()
    )
    texts, indexes = _collect_texts(
        documents, [row.doc_id for row in sampled_rows], limit
    )
    return texts, np.array([sampled_rows[idx].label for idx in indexes])


def sample_texts(
    documents: DataFrame, limit: SampleLimit = DEFAULT_SAMPLE_LIMIT
) -> pa.Array:
    """Sample full texts within ``limit``, like ``sample_labelled_texts`` with a single class."""
    ids = drop_nulls(documents.select("doc_id")).distinct()
    sampled_rows = (
        ids.orderBy(uniform(F.col("doc_id"))).limit(limit.documents).collect()
    )
    return _collect_texts(documents, [row.doc_id for row in sampled_rows], limit)[0]


def _collect_texts(
    documents: DataFrame, ids: list[int], limit: SampleLimit
) -> tuple[pa.Array, list]:
    """Collect texts and their indexes in ``ids``, in order, skipping any that exceed the budget."""
    spark = documents.sparkSession
    requested_ids = literal_rows(spark, enumerate(ids), "place int, doc_id long")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matched = materialize(texts.join(F.broadcast(requested_ids), "doc_id").distinct())
    matched = matched.select(
        "place", text_digest(), F.octet_length("text").alias("size"), "text"
    )

    selected_keys = []
    remaining_bytes = limit.text_bytes
    for idx, digest, size in (
        matched.drop("text").orderBy("place", "digest").take(limit.documents)
    ):
        if size <= remaining_bytes:
            selected_keys.append((idx, digest))
            remaining_bytes -= size
    keys_df = F.broadcast(literal_rows(spark, selected_keys, "place int, digest long"))
    sample = matched.join(keys_df, keys_df.columns).toArrow()
    sample = sample.sort_by([(column, "ascending") for column in keys_df.columns])
    return sample["text"].combine_chunks(), sample["place"].to_pylist()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with learning rate decay to 0 over ``steps``."""

    def __init__(self, weights: Weights, learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        step_size = self._rate * min(1.0, 2 * (1 - self._taken / self._steps))
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            gradient = np.asarray(gradient, first_moment.dtype)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
