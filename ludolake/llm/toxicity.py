"""Toxicity scoring with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a linear weight and a short vector of latent factors. Every pair of terms in a text
adds the dot product of their vectors to its score. This lets the model learn interactions, such as
an insult combined with the name of a group being toxic even when neither is on its own.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.arrays import hashes_to_buckets, per_text, iter_row_batches
from ludolake.llm.terms import TermMatrix, Words
from ludolake.llm.training import (
    DEFAULT_SAMPLE_LIMIT,
    Adam,
    SampleLimit,
    Weights,
    sample_labelled_texts,
    sigmoid,
)

TOXICITY_THRESHOLD = 0.7

_HASH_BITS = 30
# Word prefixes of these lengths also count as terms, so inflected forms share features.
_STEM_LENGTHS = (3, 5, 7)
_MIN_DOC_FREQUENCY = 2
_FACTORS = 4
_STEPS = 300
_BATCH_SIZE = 32
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 3e-3
_FACTOR_DECAY = 3e-3
# A term is upweighted when the z-score of its frequency in toxic texts exceeds this threshold.
_SIGNIFICANCE_THRESHOLD = 3.0
_AMPLIFICATION = 20.0


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    text_idx = words.owners()
    terms = [(text_idx, words.hashes())]
    for stem_length in _STEM_LENGTHS:
        is_longer = words.lengths > stem_length
        terms.append((text_idx[is_longer], ~words.hashes(stem_length)[is_longer]))
    text_idx, hashes = map(np.concatenate, zip(*terms, strict=True))
    return text_idx, hashes_to_buckets(hashes, _HASH_BITS)


def _build_term_matrix(texts: pa.Array) -> TermMatrix:
    return TermMatrix.of(len(texts), map(_hash_terms, Words.in_portions(texts)))


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine whose arrays align with ``terms``, the sorted vocabulary hashes."""

    terms: np.ndarray
    gains: np.ndarray
    weights: Weights

    def inputs(self, matrix: TermMatrix) -> TermMatrix:
        """Map term hashes to vocabulary indexes and scale the values, dropping unknown terms."""
        columns = np.searchsorted(self.terms, matrix.columns).astype(np.int32)
        in_vocab = self.terms[columns] == matrix.columns
        columns = columns[in_vocab]
        return TermMatrix(
            matrix.size,
            matrix.rows[in_vocab],
            columns,
            matrix.values[in_vocab] * self.gains[columns],
        )

    def margins(self, inputs: TermMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-odds and its weighted sum over terms for each latent factor."""
        sums = np.array([inputs.times(factor) for factor in self.weights["factors"]])
        squares = np.square(
            self.weights["factors"].take(inputs.columns, axis=1) * inputs.values
        )
        pairwise = np.square(sums).sum(axis=0) - np.bincount(
            inputs.rows, squares.sum(axis=0), inputs.size
        )
        return (
            self.weights["bias"] + inputs.times(self.weights["linear"]) + pairwise / 2,
            sums,
        )

    def gradients(self, inputs: TermMatrix, is_toxic: np.ndarray) -> Weights:
        """Return the gradients of the mean logistic loss with weight decay."""
        linear = self.weights["linear"]
        factors = self.weights["factors"]
        num_terms = len(self.terms)
        margins, sums = self.margins(inputs)
        errors = (sigmoid(margins) - is_toxic) / inputs.size
        pair_grads = np.array(
            [inputs.transposed_times(errors * row, num_terms) for row in sums]
        )
        diagonal = replace(inputs, values=inputs.values**2).transposed_times(
            errors, num_terms
        )
        return {
            "bias": errors.sum(),
            "linear": inputs.transposed_times(errors, num_terms)
            + _WEIGHT_DECAY * linear,
            "factors": pair_grads + (_FACTOR_DECAY * self.gains - diagonal) * factors,
        }

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.margins(self.inputs(_build_term_matrix(texts)))[0]),
            pa.float64(),
        )


def _build_vocabulary(
    parts: list[TermMatrix], is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that meet the minimum document frequency, and their scale factors.

    The signal from a few abusive words would be diluted by a document's hundreds of other terms,
    so terms are scaled by their log-count ratio (Wang and Manning, ACL 2012) where significant.
    """
    occurrences = np.concatenate([part.columns for part in parts])
    sizes = np.concatenate(
        [np.bincount(part.rows, minlength=part.size) for part in parts]
    )
    terms, doc_freq = np.unique(occurrences, return_counts=True)
    toxic_terms, counts = np.unique(
        occurrences[np.repeat(is_toxic, sizes)], return_counts=True
    )
    toxic_freq = np.bincount(np.searchsorted(terms, toxic_terms), counts, len(terms))
    prior = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
    z_score = (toxic_freq - doc_freq * prior) / np.sqrt(doc_freq * prior * (1 - prior))
    log_ratio = np.log(
        (toxic_freq / prior + 1) / ((doc_freq - toxic_freq) / (1 - prior) + 1)
    )
    gains = (
        1
        + _AMPLIFICATION
        * log_ratio
        * np.clip(z_score - _SIGNIFICANCE_THRESHOLD, 0, 2)
        / 2
    )
    is_frequent = doc_freq >= _MIN_DOC_FREQUENCY
    # Append a sentinel larger than any hash so that searchsorted always returns a valid index.
    return (
        np.append(terms[is_frequent], 2**_HASH_BITS).astype(np.int32),
        np.append(gains[is_frequent], 0).astype(np.float32),
    )


def fit_toxicity(texts: pa.Array, is_toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit a model to in-memory texts using class-balanced mini-batches."""
    parts = [_build_term_matrix(texts[chunk]) for chunk in iter_row_batches(texts)] or [
        _build_term_matrix(texts)
    ]
    terms, gains = _build_vocabulary(parts, is_toxic)
    rng = np.random.default_rng(seed)
    weights = {
        "bias": np.zeros(1),
        "linear": np.zeros(len(terms), np.float32),
        "factors": rng.normal(0, 0.01, (_FACTORS, len(terms))).astype(np.float32),
    }
    model = ToxicityModel(terms, gains, weights)
    for i, part in enumerate(parts):
        parts[i] = model.inputs(part)
    inputs = TermMatrix.stack(parts)
    rows_by_class = [np.flatnonzero(is_toxic == label) for label in np.unique(is_toxic)]
    optimizer = Adam(weights, _LEARNING_RATE, _STEPS)
    for _ in range(_STEPS if rows_by_class else 0):
        batch = np.concatenate(
            [rng.choice(rows, _BATCH_SIZE) for rows in rows_by_class]
        )
        optimizer.step(model.gradients(inputs.take(batch), is_toxic[batch]))
    return model


def train_toxicity(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit = DEFAULT_SAMPLE_LIMIT
) -> ToxicityModel:
    """Train on a size-limited sample of the documents that ``labels`` marks as ``toxic`` 1 or 0.

    Null labels are ignored. If no documents are labelled, the model scores every text 0.5.
    """
    binary_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("label")
    )
    texts, is_toxic = sample_labelled_texts(documents, binary_labels, limit)
    return fit_toxicity(texts, is_toxic.astype(bool))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score the full text's toxicity from 0 to 1. Null or empty text uses only the bias term."""
    return per_text(model.scores, text, "double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop documents whose toxicity score is at or above ``threshold``.

    Each row is scored independently on its text, so duplicate rows get the same result. Other
    columns have no effect, regardless of their names or null values.
    """
    return documents.filter(toxicity_score(F.col("text"), model) < threshold)
