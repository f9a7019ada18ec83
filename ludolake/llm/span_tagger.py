"""A character-level BiLSTM-CRF span tagger (Lample et al., NAACL 2016), implemented in NumPy.

Tag 0 marks characters outside any span; every other tag is a span type. Gate and cell activations
use clipping, which costs a tenth as much as a smooth activation. Arrays are time-major with the
batch axis last, so each time step is vectorized across many windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from ludolake.llm.arrays import (
    run_start_mask,
    split_spans,
    lengths_to_offsets,
    find_segment_indexes,
    span_indexes,
    find_true_runs,
)
from ludolake.llm.terms import Characters
from ludolake.llm.training import Adam, Weights

# Returns a batch of equal-length training texts and their tags, with shape (time, batch).
BatchSampler = Callable[[np.random.Generator], tuple[list[str], np.ndarray]]

WINDOW = 384
OVERLAP = 64

_STRIDE = WINDOW - OVERLAP
_WINDOWS_AT_ONCE = 1_024
# Longer tagged segments, such as a dump of digits, are split into chunks and decoded as a batch.
_VITERBI_STEPS = 8_000
_EMBEDDING_DIM = 7
_HIDDEN_DIM = 8
_LEARNING_RATE = 0.02
_MAX_GRADIENT = 1.0

_ALPHABET_SIZE = 128


def _encode_char(character: str) -> int:
    """Return an ASCII code, mapping digits to "0" and non-ASCII to a placeholder for its class."""
    # These may be absent from the training data, so map them to newline, which is always present.
    if character in "\t\v\f\r":
        return ord("\n")
    if character.isascii() and not character.isdigit():
        return ord(character)
    placeholders = (
        (str.isupper, "E"),
        (str.isalpha, "e"),
        (str.isdigit, "0"),
        (str.isspace, " "),
    )
    return ord(
        next((char for predicate, char in placeholders if predicate(character)), "~")
    )


def _encode_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated codes of the newline-terminated texts, and the text offsets."""
    codes, offsets = [], 0
    for characters in Characters.in_portions(texts):
        codes.append(characters.mapped(_encode_char, np.uint8))
        offsets += characters.offsets
    return np.concatenate(codes), offsets


def init_weights(
    num_tags: int, rng: np.random.Generator, dtype: type = np.float32
) -> Weights:
    """Initialize the model weights.

    ``cells`` and ``output`` hold one matrix per direction, with the bias in the last column.
    """
    cells = rng.normal(0, 0.08, (2, 4, _HIDDEN_DIM, _EMBEDDING_DIM + _HIDDEN_DIM + 1))
    cells[..., -1] = np.array([0.5, 0.8, 0.5, 0.0])[:, None]
    embedding = rng.normal(0, 1, (_EMBEDDING_DIM, _ALPHABET_SIZE))
    letters = [code for code in range(_ALPHABET_SIZE) if chr(code).isalpha()]
    embedding[:, letters] = 0.5 * embedding[:, letters[:1]]
    weights = {
        "embedding": embedding,
        "cells": cells.reshape(2, 4 * _HIDDEN_DIM, -1),
        "output": rng.normal(0, 0.3, (2, num_tags, _HIDDEN_DIM + 1)),
        "transitions": 3 * (np.eye(num_tags) - 1),
    }
    return {name: values.astype(dtype) for name, values in weights.items()}


def tag_scores(
    weights: Weights, codes: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run the forward pass and return emission scores with shape (time, tag, window).

    If ``cache`` is given, each step's activations are appended to it for backpropagation.
    """
    steps, batch_size = codes.shape
    dtype = weights["cells"].dtype
    inputs = np.zeros((2, _EMBEDDING_DIM + _HIDDEN_DIM + 1, batch_size), dtype)
    inputs[:, -1] = 1
    gates = np.empty((2, 4, _HIDDEN_DIM, batch_size), dtype)
    in_gate, forget_gate, out_gate, candidate = gates.swapaxes(0, 1)
    cell, clipped = np.zeros((2, 2, _HIDDEN_DIM, batch_size), dtype)
    scores = np.zeros((steps, len(weights["transitions"]), batch_size), dtype)
    for step in range(steps):
        for direction, t in enumerate((step, -1 - step)):
            weights["embedding"].take(
                codes[t], 1, inputs[direction, :_EMBEDDING_DIM], "clip"
            )
        np.matmul(weights["cells"], inputs, out=gates.reshape(2, -1, batch_size))
        gates[:, :3].clip(0, 1, out=gates[:, :3])
        candidate.clip(-1, 1, out=candidate)
        if cache is not None:
            cache.append((inputs.copy(), gates.copy(), cell.copy()))
        cell *= forget_gate
        cell += np.multiply(in_gate, candidate, out=clipped)
        np.multiply(
            out_gate, cell.clip(-1, 1, out=clipped), out=inputs[:, _EMBEDDING_DIM:-1]
        )
        forward, backward = weights["output"] @ inputs[:, _EMBEDDING_DIM:]
        scores[step] += forward
        scores[-1 - step] += backward
    return scores


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the tags' negative log-likelihood and its gradients w.r.t. scores and transitions."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_emit = np.exp(scores, dtype=np.float64)
    exp_trans = np.exp(transitions, dtype=np.float64)
    alpha = exp_emit.copy()
    beta = np.ones_like(exp_emit)
    normalizers = np.empty(tags.shape)
    for t in range(len(exp_emit)):
        if t:
            alpha[t] *= exp_trans.T @ alpha[t - 1]
        normalizers[t] = alpha[t].sum(axis=0)
        alpha[t] /= normalizers[t]
    exp_emit /= normalizers[:, None]
    for t in reversed(range(len(exp_emit) - 1)):
        beta[t] = exp_trans @ (exp_emit[t + 1] * beta[t + 1])

    one_hot = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(np.float64)
    sum_axes = ((0, 2), (0, 2))
    observed = np.tensordot(one_hot[:-1], one_hot[1:], sum_axes)
    expected = exp_trans * np.tensordot(alpha[:-1], (exp_emit * beta)[1:], sum_axes)
    loss = (
        np.log(normalizers).sum()
        - (one_hot * scores).sum()
        - (observed * transitions).sum()
    )
    return loss, (alpha * beta - one_hot).astype(scores.dtype), expected - observed


def loss_and_gradients(
    weights: Weights, codes: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return a batch's total loss and its gradients, using backpropagation through time."""
    cache: list = []
    scores = tag_scores(weights, codes, cache)
    loss, d_scores, d_transitions = _crf_loss(scores, weights["transitions"], tags)
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)

    inputs, gates, prev_cell = map(np.array, zip(*cache, strict=True))
    in_gate, forget_gate, out_gate, candidate = np.moveaxis(gates, 2, 0)
    cell = forget_gate * prev_cell + in_gate * candidate
    clipped = cell.clip(-1, 1)
    unsaturated = (gates < 1) & (
        gates > np.array([0, 0, 0, -1], gates.dtype)[:, None, None]
    )
    d_gates = np.stack([candidate, prev_cell, clipped, in_gate], axis=2) * unsaturated
    hidden_wrt_cell = out_gate * (np.abs(cell) < 1)
    d_hidden = weights["output"][..., :-1].mT @ d_scores
    d_inputs = np.zeros((len(inputs) + 1, *inputs.shape[1:]), inputs.dtype)
    d_cell = np.zeros_like(cell[0])
    for step in reversed(range(len(inputs))):
        d_hidden[step] += d_inputs[step + 1, :, _EMBEDDING_DIM:-1]
        d_cell += d_hidden[step] * hidden_wrt_cell[step]
        d_gates[step] *= np.stack([d_cell, d_cell, d_hidden[step], d_cell], axis=1)
        d_inputs[step] = weights["cells"].mT @ d_gates[step].reshape(
            2, 4 * _HIDDEN_DIM, -1
        )
        d_cell *= forget_gate[step]

    hidden = np.concatenate([out_gate * clipped, inputs[:, :, -1:]], axis=2)
    ids = np.stack([codes, codes[::-1]], axis=1).ravel()
    d_embeds = np.moveaxis(d_inputs[:-1, :, :_EMBEDDING_DIM], 2, 0)
    return loss, {
        "embedding": np.array(
            [np.bincount(ids, row.ravel(), _ALPHABET_SIZE) for row in d_embeds]
        ),
        "cells": (d_gates.reshape(len(inputs), 2, 4 * _HIDDEN_DIM, -1) @ inputs.mT).sum(
            axis=0
        ),
        "output": (d_scores @ hidden.mT).sum(axis=0),
        "transitions": d_transitions,
    }


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely tag sequence for each window, using the Viterbi algorithm."""
    # Scores are relative to the untagged path, so only windows that end above 0 need backtracking.
    best = scores - scores[:, :1]
    rel_transitions = transitions - transitions[0, 0]
    for t in range(1, len(best)):
        best[t] += (best[t - 1][:, None] + rel_transitions[:, :, None]).max(axis=0)
    tags = np.zeros((len(best), best.shape[2]), np.int8)
    tagged_windows = np.flatnonzero(best[-1].max(axis=0) > 0)
    best = best[:, :, tagged_windows]
    next_transition = 0
    for t in reversed(range(len(best) if len(tagged_windows) else 0)):
        tags[t, tagged_windows] = best_tags = (best[t] + next_transition).argmax(axis=0)
        next_transition = rel_transitions[:, best_tags]
    return tags


class _Windows:
    """Overlapping sliding windows over concatenated texts. No window crosses a text boundary."""

    def __init__(self, offsets: np.ndarray):
        self._offsets = offsets
        self._counts = np.maximum(-(-(np.diff(offsets) - OVERLAP) // _STRIDE), 1)
        self._firsts = lengths_to_offsets(self._counts)
        local_idx = span_indexes(np.zeros_like(self._counts), self._counts)
        self.starts = np.repeat(offsets[:-1], self._counts) + local_idx * _STRIDE
        self._breaks = np.repeat(offsets[1:] - 1, self._counts)

    def blocks(self) -> Iterator[tuple[slice, int]]:
        """Iterate over window batches, each with the next batch's start position or the end."""
        starts = range(0, len(self.starts), _WINDOWS_AT_ONCE)
        limits = np.append(self.starts[::_WINDOWS_AT_ONCE], self._offsets[-1])[
            1:
        ].tolist()
        return zip(
            (slice(start, start + starts.step) for start in starts), limits, strict=True
        )

    def positions(self, windows: slice) -> np.ndarray:
        """Return positions with shape (time, window), padding with the text's trailing newline."""
        return np.minimum(
            self.starts[windows] + np.arange(WINDOW)[:, None], self._breaks[windows]
        )

    def most_central(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the time step and window giving each position the most context on both sides."""
        text_idx = find_segment_indexes(self._offsets, positions)
        local_idx = (positions - self._offsets[text_idx] - OVERLAP // 2) // _STRIDE
        windows = self._firsts[text_idx] + np.clip(
            local_idx, 0, self._counts[text_idx] - 1
        )
        return np.minimum(positions - self.starts[windows], WINDOW - 1), windows


@dataclass(frozen=True)
class SpanTagger:
    weights: Weights

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Return the ``(tag, start, end)`` spans found in each full text.

        Windows are first decoded independently. Each segment tagged by any window is then decoded
        again as a single sequence, taking each character's scores from the window with the most
        context for it. This avoids conflicts between windows and spans truncated at their edges.
        """
        codes, offsets = _encode_texts(texts)
        tags = self._tags(codes, offsets)
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        run_starts = np.flatnonzero(run_start_mask(tags))
        for start, end in zip(
            run_starts[:-1].tolist(), run_starts[1:].tolist(), strict=True
        ):
            if tags[start]:
                text_idx = find_segment_indexes(offsets, start)
                offset = int(offsets[text_idx])
                spans[text_idx].append((int(tags[start]), start - offset, end - offset))
        return spans

    def _tags(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each position's final tag, buffering scores only until they are decoded."""
        windows = _Windows(offsets)
        transitions = self.weights["transitions"]
        is_candidate = np.zeros(len(codes), bool)
        tags = np.zeros(len(codes), np.int8)
        buffer, buffer_start, cursor = (
            np.empty((WINDOW, len(transitions), 0), np.float32),
            0,
            0,
        )
        for batch, limit in windows.blocks():
            positions = windows.positions(batch)
            scores = tag_scores(self.weights, codes.take(positions).astype(np.intp))
            is_candidate[positions[viterbi_decode(scores, transitions) > 0]] = True
            is_candidate[offsets[1:] - 1] = False
            buffer = np.dstack([buffer, scores])

            runs = (
                cursor + bounds for bounds in find_true_runs(is_candidate[cursor:limit])
            )
            starts, ends, _ = split_spans(*runs, _VITERBI_STEPS)
            is_complete = ends < limit
            lengths = (ends - starts)[is_complete]
            segment_positions = span_indexes(starts[is_complete], lengths)
            time_idx, window_idx = windows.most_central(segment_positions)
            tags[segment_positions] = _decode_segments(
                buffer[time_idx, :, window_idx - buffer_start], lengths, transitions
            )

            cursor = starts[~is_complete].min(initial=limit - 1)
            _, first_needed = windows.most_central(cursor)
            buffer = buffer[..., first_needed - buffer_start :]
            buffer_start = first_needed
        return tags


def _decode_segments(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the tags of concatenated segments, given one row of scores per character."""
    tags = np.zeros(len(scores), np.int8)
    offsets = lengths_to_offsets(lengths)
    # Bucket segments by length for batch decoding, padding both ends with untagged positions.
    widths = 2 ** np.frexp(lengths + 31)[1]
    for width in np.unique(widths):
        positions = offsets[:-1][widths == width] + np.arange(-1, width)[:, None]
        in_segment = (positions > positions[0]) & (
            positions < offsets[1:][widths == width]
        )
        padded = np.full((*positions.shape, scores.shape[1]), -np.inf, np.float32)
        padded[..., 0] = 0
        padded[in_segment] = scores[positions[in_segment]]
        tags[positions[in_segment]] = viterbi_decode(padded.mT, transitions)[in_segment]
    return tags


def fit_tagger(
    sample_batch: BatchSampler, num_tags: int, steps: int, seed: int = 0
) -> SpanTagger:
    """Train a tagger on ``steps`` sampled batches, with tags in ``range(num_tags)``."""
    rng = np.random.default_rng(seed)
    weights = init_weights(num_tags, rng)
    optimizer = Adam(weights, _LEARNING_RATE, steps)
    for _ in range(steps):
        texts, tags = sample_batch(rng)
        codes = (
            _encode_texts(texts)[0].astype(np.intp).reshape(len(texts), -1)[:, :-1].T
        )
        _, gradients = loss_and_gradients(weights, np.ascontiguousarray(codes), tags)
        grad_norm = np.sqrt(
            sum(np.square(gradient).sum() for gradient in gradients.values())
        )
        divisor = max(len(texts), grad_norm / _MAX_GRADIENT)
        optimizer.step(
            {name: gradient / divisor for name, gradient in gradients.items()}
        )
    return SpanTagger(weights)
