"""Document quality scoring with positive-unlabelled (PU) learning, without negative examples.

Trusted documents are the positives, and unlabelled text is a mix of positives and negatives. Given
the class prior (its fraction of positives), the negative risk can be estimated as the loss on
unlabelled text minus the prior times the loss on trusted text. Training minimises the resulting
risk but keeps that estimate non-negative to avoid overfitting (Kiryo et al., NeurIPS 2017).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.arrays import (
    hashes_to_buckets,
    run_start_mask,
    per_text,
    iter_row_batches,
    mix_bits,
)
from ludolake.llm.terms import TermMatrix, Characters, Words, decode_texts
from ludolake.llm.training import (
    DEFAULT_SAMPLE_LIMIT,
    Adam,
    SampleLimit,
    Weights,
    sample_labelled_texts,
    sigmoid,
)

# Returns the gradients of a risk with respect to the trusted and unlabelled margins.
RiskGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

QUALITY_THRESHOLD = 0.7

_HASH_BITS = 16
_TRAINING_STEPS = 300
_BATCH_SIZE = 128
_LEARNING_RATE = 0.05
_STYLE_WEIGHT_DECAY = 3e-4
_WORD_WEIGHT_DECAY = 1e-3

# A character's class is the index of the first matching predicate; symbols get one extra class.
_CHAR_CLASS_PREDICATES = (
    str.isupper,
    str.isalpha,
    str.isdigit,
    "\n".__contains__,
    str.isspace,
    ".,;:'\"()-".__contains__,
    "!?".__contains__,
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASS_PREDICATES) + 1


def _classify_char(character: str) -> int:
    return next(
        (
            i
            for i, predicate in enumerate(_CHAR_CLASS_PREDICATES)
            if predicate(character)
        ),
        _NUM_CHAR_CLASSES - 1,
    )


@dataclass(frozen=True)
class _Features:
    """Dense style features and a hashed bag of words, with one row per text."""

    style: np.ndarray
    words: TermMatrix

    @classmethod
    def of(cls, texts: pa.Array) -> _Features:
        bigram_counts = 0
        last_class = np.uint8([_classify_char("\n")])
        word_chunks = []
        for characters in Characters.in_portions(decode_texts(texts)):
            classes = np.append(last_class, characters.mapped(_classify_char, np.uint8))
            bigram_counts = bigram_counts + _count_char_class_bigrams(
                classes, characters.offsets
            )
            last_class = classes[-1:]
            words = Words(characters)
            word_chunks.append((words.owners(), words.hashes(), words.lengths))
        text_indexes, hashes, lengths = map(
            np.concatenate, zip(*word_chunks, strict=True)
        )
        word_chunks.clear()
        bag_of_words = TermMatrix.of(
            len(texts), [(text_indexes, hashes_to_buckets(hashes, _HASH_BITS))]
        )
        bigram_freqs = bigram_counts / (bigram_counts.sum(axis=1, keepdims=True) + 20)
        word_stats = _compute_word_stats(len(texts), text_indexes, hashes, lengths)
        style = np.hstack([4 * np.sqrt(bigram_freqs), word_stats])
        return cls(style.astype(np.float32), bag_of_words)

    def take(self, rows: np.ndarray) -> _Features:
        return _Features(self.style[rows], self.words.take(rows))

    def margins(self, weights: Weights) -> np.ndarray:
        style_margins = (self.style * weights["style"]).sum(axis=1)
        return weights["bias"] + style_margins + self.words.times(weights["words"])


def _count_char_class_bigrams(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count character class bigrams per text; ``classes`` starts with the preceding character."""
    lengths = np.diff(offsets)
    bins = np.repeat(np.arange(len(lengths)) * _NUM_CHAR_CLASSES**2, lengths)
    bins += classes[:-1] * _NUM_CHAR_CLASSES + classes[1:]
    return np.bincount(bins, minlength=len(lengths) * _NUM_CHAR_CLASSES**2).reshape(
        -1, _NUM_CHAR_CLASSES**2
    )


def _compute_word_stats(
    num_texts: int, text_indexes: np.ndarray, hashes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute per-text rates of consecutive repeats, short and long words, and repeated bigrams."""
    word_counts = np.bincount(text_indexes, minlength=num_texts)
    prev_hashes = np.where(
        run_start_mask(text_indexes), np.uint64(0), np.roll(hashes, 1)
    )
    bigrams = TermMatrix.of(
        num_texts,
        [(text_indexes, hashes_to_buckets(mix_bits(prev_hashes) + hashes, 30))],
    )
    masks = (hashes == prev_hashes, lengths <= 3, lengths >= 8, lengths >= 20)
    counts = [np.bincount(text_indexes[mask], minlength=num_texts) for mask in masks]
    counts.append(word_counts - np.bincount(bigrams.rows, minlength=num_texts))
    return 2 * np.transpose(counts) / (word_counts[:, None] + 2)


@dataclass(frozen=True)
class QualityModel:
    """A linear quality classifier and the positive class prior it was trained with."""

    weights: Weights
    prior: float

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(_Features.of(texts).margins(self.weights)), pa.float64()
        )


def non_negative_risk_slopes(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return unbiased sigmoid risk gradients, or corrective ones if the negative risk is below 0.

    Both classes are weighted equally (Su et al., IJCAI 2021). Otherwise, with few negatives,
    predicting positive for every text would have nearly the same loss as classifying correctly.
    """
    trusted_probs = sigmoid(trusted)
    unlabelled_probs = sigmoid(unlabelled)
    trusted_grad = trusted_probs * (1 - trusted_probs)
    unlabelled_grad = unlabelled_probs * (1 - unlabelled_probs)
    if unlabelled_probs.mean() < prior * trusted_probs.mean():
        return prior * trusted_grad / (1 - prior), -unlabelled_grad / (1 - prior)
    return -trusted_grad / (1 - prior), unlabelled_grad / (1 - prior)


def _logistic_loss_gradients(
    trusted: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return standard logistic loss gradients, treating all unlabelled text as negative."""
    return sigmoid(trusted) - 1, sigmoid(unlabelled)


def _zero_weights(features: _Features) -> Weights:
    sizes = {"bias": 1, "style": features.style.shape[1], "words": 2**_HASH_BITS}
    return {name: np.zeros(size, np.float32) for name, size in sizes.items()}


def _minimise_risk(
    gradient_fn: RiskGradientFn,
    features: _Features,
    trusted: np.ndarray,
    seed: int,
    train_mask: np.ndarray | bool = True,
) -> Weights:
    weights = _zero_weights(features)
    rng = np.random.default_rng(seed)
    groups = np.flatnonzero(trusted & train_mask), np.flatnonzero(~trusted & train_mask)
    optimiser = Adam(weights, _LEARNING_RATE, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        batch = features.take(
            np.concatenate([rng.choice(group, _BATCH_SIZE) for group in groups])
        )
        margin_grad = (
            np.concatenate(gradient_fn(*np.split(batch.margins(weights), 2)))
            / _BATCH_SIZE
        )
        word_grad = batch.words.transposed_times(margin_grad, 2**_HASH_BITS)
        optimiser.step(
            {
                "bias": margin_grad.sum(),
                "style": margin_grad @ batch.style
                + _STYLE_WEIGHT_DECAY * weights["style"],
                "words": word_grad + _WORD_WEIGHT_DECAY * weights["words"],
            }
        )
    return weights


def estimate_best_bin_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled text from held-out margins.

    Above a high enough margin nearly all text is positive, so the ratio of the two groups' tail
    fractions is the prior. Uses the threshold with the lowest upper confidence bound on that
    ratio (Garg et al., NeurIPS 2021).
    """
    thresholds = np.unique(trusted)
    trusted_tail, unlabelled_tail = (
        1 - np.searchsorted(np.sort(margins), thresholds) / len(margins)
        for margins in (trusted, unlabelled)
    )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * len(margins))) for margins in (trusted, unlabelled)
    )
    best = np.argmin((unlabelled_tail + error_bound) / trusted_tail)
    return float(np.clip(unlabelled_tail[best] / trusted_tail[best], 0.01, 0.99))


def _estimate_prior(features: _Features, trusted: np.ndarray, seed: int) -> float:
    """Estimate the prior by two-fold cross-fitting of a trusted-vs-unlabelled classifier."""
    # Assign folds by word content, so a text in both groups cannot leak into its held-out fold.
    fold_mask = (
        np.bincount(features.words.rows, features.words.columns, len(trusted)) % 2 == 0
    )
    if len(np.unique(2 * fold_mask + trusted)) < 4:
        return 0.5
    margins = np.empty(len(trusted))
    for train_mask in (fold_mask, ~fold_mask):
        weights = _minimise_risk(
            _logistic_loss_gradients, features, trusted, seed, train_mask
        )
        margins[~train_mask] = features.margins(weights)[~train_mask]
    return estimate_best_bin_prior(margins[trusted], margins[~trusted])


def fit_quality_model(
    texts: pa.Array, trusted: np.ndarray, prior: float | None = None, seed: int = 0
) -> QualityModel:
    """Fit a model to in-memory texts, treating those not marked as trusted as unlabelled."""
    if trusted.all() or not trusted.any():
        return QualityModel(_zero_weights(_Features.of(texts[:0])), prior or 0.5)
    batches = [_Features.of(texts[row_slice]) for row_slice in iter_row_batches(texts)]
    features = _Features(
        np.vstack([batch.style for batch in batches]),
        TermMatrix.stack([batch.words for batch in batches]),
    )
    prior = prior or _estimate_prior(features, trusted, seed)
    gradient_fn = partial(non_negative_risk_slopes, prior=prior)
    return QualityModel(_minimise_risk(gradient_fn, features, trusted, seed), prior)


def train_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
) -> QualityModel:
    """Train with the ``doc_id`` values in ``trusted`` as positives and all documents as unlabelled.

    Both groups are sampled within ``sample_limit``. The prior is estimated unless it is given. If
    there are no trusted documents, the model scores every text 0.5.
    """
    labels = documents.select("doc_id", F.lit(False).alias("label")).union(
        trusted.select("doc_id", F.lit(True))
    )
    texts, is_trusted = sample_labelled_texts(documents, labels, sample_limit)
    return fit_quality_model(texts, is_trusted.astype(bool), prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score how likely the full text is to be high quality, from 0 to 1. Null is scored as empty.

    The score depends only on the text, so identical texts score the same regardless of other columns.
    """
    return per_text(model.scores, text, "double")
