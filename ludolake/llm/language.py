"""Language identification from averaged subword embeddings (Joulin et al., EACL 2017).

Character n-grams of length two to four are hashed into an embedding table. Each text is
represented by the mean of its embeddings and classified by a linear softmax layer. Probabilities
are calibrated on held-out texts, which also set the confidence threshold for accepting predictions.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.arrays import (
    hashes_to_buckets,
    lengths_to_offsets,
    clip_offsets,
    per_text,
    iter_row_batches,
    mix_bits,
    iter_slices,
    span_indexes,
)
from ludolake.llm.terms import Characters, decode_texts
from ludolake.llm.training import SampleLimit, sample_labelled_texts

UNDETERMINED = "und"
LANGUAGE_SAMPLE_BOUND = SampleLimit(documents=4_000, text_bytes=16 * 2**20)

_HASH_BITS = 16
_MAX_SUBWORD_LENGTH = 4
_EMBEDDING_DIM = 16
_TRAINING_STEPS = 600
_BATCH_SIZE = 32
_LEARNING_RATE = 4.0
_SNIPPET_SIZES = (8, 400)
_CALIBRATION_SIZES = (3, 1_000)
_CALIBRATION_SNIPPETS = 2_000
_CALIBRATE_EVERY = 5


def _encode_letter(character: str) -> int:
    return ord(character.lower()[0]) if unicodedata.category(character)[0] == "L" else 0


@dataclass(frozen=True)
class _EncodedTexts:
    """Concatenated texts encoded as lowercase letter code points, with a 0 after each word."""

    points: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _EncodedTexts:
        chunks, lengths = [], 0
        for characters in Characters.in_portions(decode_texts(texts)):
            points = characters.mapped(_encode_letter, np.uint32)
            keep_indexes = np.flatnonzero((points != 0) | (np.roll(points, 1) != 0))
            chunks.append(points.take(keep_indexes))
            lengths += np.diff(np.searchsorted(keep_indexes, characters.offsets))
        return cls(np.concatenate(chunks), lengths)

    def within(self, window: slice) -> _EncodedTexts:
        lengths = np.diff(clip_offsets(lengths_to_offsets(self.lengths), window))
        return _EncodedTexts(self.points[window], lengths)

    def snippets(
        self, rows: np.ndarray, size_range: tuple[int, int], rng: np.random.Generator
    ) -> _EncodedTexts:
        """Sample a snippet with a random offset and log-uniform length from each selected text."""
        target_lengths = np.exp(rng.uniform(*np.log(size_range), len(rows))).astype(
            np.int64
        )
        lengths = np.minimum(target_lengths, self.lengths[rows])
        starts = lengths_to_offsets(self.lengths)[rows] + rng.integers(
            self.lengths[rows] - lengths + 1
        )
        return _EncodedTexts(self.points[span_indexes(starts, lengths)], lengths)

    def subwords(self) -> np.ndarray:
        """Return the hash bucket of the subword ending at each character, per subword length."""
        starts = lengths_to_offsets(self.lengths)[:-1][self.lengths > 0]
        shifted = self.points
        hashes = mix_bits(self.points.astype(np.uint64))
        buckets = []
        for _ in range(_MAX_SUBWORD_LENGTH - 1):
            shifted = np.roll(shifted, 1)
            shifted[starts] = 0
            hashes = mix_bits(hashes + shifted)
            buckets.append(hashes_to_buckets(hashes, _HASH_BITS))
        return np.array(buckets)

    def means(self, embeddings: np.ndarray, subwords: np.ndarray) -> np.ndarray:
        """Return the mean subword embedding of each text, or zeros if it has no letters."""
        non_empty = self.lengths > 0
        starts = lengths_to_offsets(self.lengths)[:-1][non_empty]
        sums = np.zeros((len(self.lengths), len(embeddings)))
        for dimension, row in enumerate(embeddings):
            sums[non_empty, dimension] = np.add.reduceat(
                row.take(subwords).sum(axis=0), starts
            )
        return sums / np.maximum(self.lengths * len(subwords), 1)[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Calibration:
    """Length-aware temperature scaling; logits are further halved at ``half_length`` letters."""

    temperature: float = 1.0
    half_length: float = 1.0
    accept_from: float = 0.5

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        scale = lengths / (lengths + self.half_length) / self.temperature
        return _softmax(logits * scale[:, None])


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with one ``embeddings`` column per bucket and one ``output`` column per language."""

    languages: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    calibration: Calibration = Calibration()

    def logits(self, encoded: _EncodedTexts) -> np.ndarray:
        means = 0
        for window in iter_slices(len(encoded.points)):
            # Overlap the previous window, since subwords can cross the boundary.
            overlap = min(window.start, _MAX_SUBWORD_LENGTH - 1)
            subwords = encoded.within(
                slice(window.start - overlap, window.stop)
            ).subwords()[:, overlap:]
            chunk = encoded.within(window)
            weights = chunk.lengths / np.maximum(encoded.lengths, 1)
            means += weights[:, None] * chunk.means(self.embeddings, subwords)
        return means @ self.output

    def compacted(self) -> LanguageModel:
        """Return an equivalent, faster model with at most one embedding dimension per language."""
        basis, output = np.linalg.qr(self.output)
        embeddings = (basis.T @ self.embeddings).astype(np.float32)
        return replace(self, embeddings=embeddings, output=output)

    def guesses(self, texts: pa.Array) -> pa.Array:
        encoded = _EncodedTexts.of(texts)
        probabilities = self.calibration.probabilities(
            self.logits(encoded), encoded.lengths
        )
        predicted = self.languages[probabilities.argmax(axis=1)]
        predicted = np.where(encoded.lengths > 0, predicted, UNDETERMINED)
        confidence = np.where(predicted == UNDETERMINED, 0.0, probabilities.max(axis=1))
        language = np.where(
            confidence >= self.calibration.accept_from, predicted, UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in (language, predicted, confidence)],
            ["language", "likeliest", "confidence"],
        )


def _sgd_step(
    model: LanguageModel, snippets: _EncodedTexts, labels: np.ndarray, lr: float
) -> None:
    """Update the model in place with one SGD step on the cross-entropy loss."""
    subwords = snippets.subwords()
    hidden = snippets.means(model.embeddings, subwords)
    errors = _softmax(hidden @ model.output)
    errors[np.arange(len(labels)), labels] -= 1
    updates = (
        lr * (errors @ model.output.T) / (snippets.lengths * len(subwords))[:, None]
    )
    model.output[:] -= lr / len(labels) * hidden.T @ errors
    for row, update in zip(model.embeddings, updates.T.astype(np.float32), strict=True):
        subword_updates = np.tile(np.repeat(update, snippets.lengths), len(subwords))
        np.subtract.at(row, subwords.ravel(), subword_updates)


def _calibrate(
    logits: np.ndarray, lengths: np.ndarray, labels: np.ndarray, precision: float
) -> Calibration:
    """Grid-search the scaling, then find the lowest confidence threshold meeting ``precision``."""

    def log_loss(calibration: Calibration) -> float:
        label_probs = calibration.probabilities(logits, lengths)[
            np.arange(len(labels)), labels
        ]
        # Smoothing prevents a few mislabelled examples from dominating the fit.
        return -np.log(label_probs + 0.01).mean()

    grid = product(np.geomspace(1 / 16, 4, 13), np.geomspace(1, 256, 9))
    best = min((Calibration(*params) for params in grid), key=log_loss)
    probabilities = best.probabilities(logits, lengths)
    confidence_order = np.argsort(-probabilities.max(axis=1))
    correct = (probabilities.argmax(axis=1) == labels)[confidence_order]
    valid_ranks = np.flatnonzero(
        np.cumsum(correct) >= precision * np.arange(1, len(correct) + 1)
    )
    cutoff_row = confidence_order[valid_ranks.max(initial=0)]
    return replace(
        best, accept_from=max(best.accept_from, float(probabilities[cutoff_row].max()))
    )


def fit_language_model(
    texts: pa.Array, languages: np.ndarray, precision: float = 0.9, seed: int = 0
) -> LanguageModel:
    """Fit a model to in-memory texts, training on snippets so it also handles short texts."""
    batches = [
        _EncodedTexts.of(texts[row_slice]) for row_slice in iter_row_batches(texts)
    ] or [_EncodedTexts.of(texts)]
    lengths = np.concatenate([batch.lengths for batch in batches])
    encoded = _EncodedTexts(
        np.concatenate([batch.points for batch in batches]), lengths[lengths > 0]
    )
    classes, labels = np.unique(languages[lengths > 0], return_inverse=True)
    embeddings = np.zeros((_EMBEDDING_DIM, 2**_HASH_BITS), np.float32)
    if not len(classes):
        return LanguageModel(np.array([UNDETERMINED]), embeddings[:1], np.zeros((1, 1)))

    rng = np.random.default_rng(seed)
    rows_by_class = (
        np.flatnonzero(labels == class_id) for class_id in range(len(classes))
    )
    holdout_rows = np.concatenate(
        [rows[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY] for rows in rows_by_class]
    )
    train_rows = np.setdiff1d(np.arange(len(labels)), holdout_rows)
    model = LanguageModel(
        classes, embeddings, rng.normal(0, 0.5, (_EMBEDDING_DIM, len(classes)))
    )
    for step in range(_TRAINING_STEPS):
        rows = rng.choice(train_rows, _BATCH_SIZE)
        snippets = encoded.snippets(rows, _SNIPPET_SIZES, rng)
        _sgd_step(
            model, snippets, labels[rows], _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        )

    model = model.compacted()
    rows = rng.choice(
        holdout_rows if len(holdout_rows) else train_rows, _CALIBRATION_SNIPPETS
    )
    snippets = encoded.snippets(rows, _CALIBRATION_SIZES, rng)
    calibration = _calibrate(
        model.logits(snippets), snippets.lengths, labels[rows], precision
    )
    return replace(model, calibration=calibration)


def train_language_model(
    documents: DataFrame,
    precision: float = 0.9,
    sample_limit: SampleLimit = LANGUAGE_SAMPLE_BOUND,
) -> LanguageModel:
    """Train on a bounded sample of the documents that have a ``lang`` and at least one letter.

    ``precision`` is the target fraction of accepted predictions that are correct. If no documents
    qualify, the model labels every text as undetermined.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    return fit_language_model(
        *sample_labelled_texts(documents, labels, sample_limit), precision
    )


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Classify the full text, returning a struct of ``language``, ``likeliest`` and ``confidence``.

    ``language`` is the top prediction (``likeliest``), or ``und`` below the confidence threshold.
    Null texts and texts without letters get ``und`` for both, with confidence 0. Ties are broken by
    ascending language name. The result depends only on the text, so duplicates get the same result.
    """
    return per_text(
        model.guesses, text, "language string, likeliest string, confidence double"
    )
