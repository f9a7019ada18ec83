"""Vectorized character mapping, tokenization and hashed bag-of-words features."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ludolake.llm.arrays import (
    SpanHasher,
    lengths_to_offsets,
    clip_offsets,
    iter_word_aligned_slices,
    span_indexes,
)

# Kana and Chinese characters are written without spaces, so each counts as a word.
_UNSPACED_CODE_POINTS = range(0x3040, 0xA000)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode non-null texts to strings, replacing invalid UTF-8 bytes with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


class Characters:
    """The code points of concatenated texts, each followed by a newline."""

    def __init__(self, joined: str, offsets: np.ndarray):
        self.points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.offsets = offsets
        self._present = np.flatnonzero(np.bincount(self.points))

    @classmethod
    def in_portions(cls, texts: list[str]) -> Iterator[Characters]:
        """Split the texts into chunks at word boundaries.

        Each chunk has offsets for all texts, so per-text counts can be summed across chunks.
        """
        joined = "\n".join([*texts, ""])
        offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        return (
            cls(joined[chunk], clip_offsets(offsets, chunk))
            for chunk in iter_word_aligned_slices(joined)
        )

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over the characters, calling it once per distinct character."""
        table = np.zeros(self._present.max(initial=0) + 1, dtype)
        table[self._present] = [
            func(chr(code_point)) for code_point in self._present.tolist()
        ]
        return table.take(self.points)


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


class Words:
    """Case-insensitive word tokens, defined as runs of letters and digits."""

    def __init__(self, characters: Characters):
        normalized = characters.mapped(_normalize_char, np.uint32)
        in_word = normalized != 0
        is_joinable = in_word & (
            (normalized < _UNSPACED_CODE_POINTS.start)
            | (normalized >= _UNSPACED_CODE_POINTS.stop)
        )
        continues_word = is_joinable & np.roll(is_joinable, 1)
        self._starts = np.flatnonzero(in_word & ~continues_word)
        self._spans = SpanHasher(normalized)
        self.lengths = (
            np.flatnonzero(in_word & ~np.roll(continues_word, -1)) + 1 - self._starts
        )
        self.per_text = np.diff(np.searchsorted(self._starts, characters.offsets))

    @classmethod
    def in_portions(cls, texts: pa.Array) -> Iterator[Words]:
        return map(cls, Characters.in_portions(decode_texts(texts)))

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def hashes(self, stem_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_length`` characters."""
        lengths = (
            self.lengths
            if stem_length is None
            else np.minimum(self.lengths, stem_length)
        )
        return self._spans.between(self._starts, self._starts + lengths)


@dataclass(frozen=True)
class TermMatrix:
    """A sparse document-term matrix in coordinate (COO) format, with entries sorted by row."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, size: int, batches: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> TermMatrix:
        """Build a matrix of square-root relative term frequencies, giving rows unit L2 norm.

        ``batches`` must yield at least one pair of arrays: text indexes and their terms.
        """
        partials = [
            np.unique(idx << 32 | terms, return_counts=True) for idx, terms in batches
        ]
        keys, counts = map(np.concatenate, zip(*partials, strict=True))
        if len(partials) > 1:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts)
        rows = (keys >> 32).astype(np.int32)
        frequencies = counts / np.bincount(rows, counts)[rows]
        return cls(
            size, rows, keys.astype(np.int32), np.sqrt(frequencies, dtype=np.float32)
        )

    @classmethod
    def stack(cls, parts: list[TermMatrix]) -> TermMatrix:
        starts = lengths_to_offsets(np.array([part.size for part in parts])).tolist()
        return cls(
            starts[-1],
            np.concatenate(
                [part.rows + start for part, start in zip(parts, starts, strict=False)]
            ),
            np.concatenate([part.columns for part in parts]),
            np.concatenate([part.values for part in parts]),
        )

    def take(self, rows: np.ndarray) -> TermMatrix:
        starts, ends = np.searchsorted(
            self.rows, np.array([rows, rows + 1], self.rows.dtype)
        )
        entries = span_indexes(starts, ends - starts)
        new_rows = np.repeat(np.arange(len(rows)), ends - starts)
        return TermMatrix(
            len(rows), new_rows, self.columns[entries], self.values[entries]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(
            self.rows, self.values * weights.take(self.columns), self.size
        )

    def transposed_times(self, weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        return np.bincount(
            self.columns, self.values * weights.take(self.rows), num_columns
        )
