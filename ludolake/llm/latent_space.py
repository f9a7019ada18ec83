"""TF-IDF vectors of overlapping passages, and their leading singular vectors.

The matrix has one row per passage in the corpus and is never materialized: each task multiplies
its rows by a narrow dense matrix, and the partial results are summed (Halko et al., 2011).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ludolake.llm.arrays import (
    to_binary_array,
    hashes_to_buckets,
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    find_segment_indexes,
    iter_row_batches,
    span_indexes,
)
from ludolake.llm.terms import Words

PASSAGE_WORDS = 32
HALF_PASSAGE_WORDS = PASSAGE_WORDS // 2

# Words are hashed to term IDs starting at 1; 0 is reserved for padding.
_TERM_BITS = 20
_OVERSAMPLING = 8
_BATCH_BYTES = 2**21
_BATCH_ROWS = 64
_SLICE_SIZE = 2**12


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated term IDs of all texts and the term count of each text."""
    terms, counts = [], 0
    for words in Words.in_portions(texts):
        terms.append(
            np.maximum(hashes_to_buckets(words.hashes(), _TERM_BITS), 1).astype(
                np.int32
            )
        )
        counts += words.per_text
    return np.concatenate(terms), counts


def stored_terms(texts: pa.Array) -> pa.Array:
    """Encode each text as padded half-passages of term IDs, prefixed by an all-zero separator."""
    terms, counts = extract_terms(texts)
    sizes = (-(-counts // HALF_PASSAGE_WORDS) + 1) * HALF_PASSAGE_WORDS
    padded = np.zeros(sizes.sum(), np.int32)
    padded[
        span_indexes(lengths_to_offsets(sizes)[:-1] + HALF_PASSAGE_WORDS, counts)
    ] = terms
    return to_binary_array(padded, sizes)


@dataclass(frozen=True)
class Passages:
    """A batch of documents as half-passage rows of term IDs; each adjacent pair is a passage."""

    rows: pa.RecordBatch
    halves: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Passages]:
        """Read passages from batches whose ``terms`` column was encoded by ``stored_terms``."""
        for batch in batches:
            for row_slice in iter_row_batches(batch["terms"], _BATCH_BYTES):
                data, offsets = flatten_bytes(batch["terms"][row_slice])
                halves = np.pad(data.view(np.int32), (0, HALF_PASSAGE_WORDS)).reshape(
                    -1, HALF_PASSAGE_WORDS
                )
                yield cls(batch[row_slice], halves, offsets // halves[0].nbytes)

    def terms(self) -> np.ndarray:
        return np.hstack([self.halves[:-1], self.halves[1:]])

    def contexts(self, indexes: np.ndarray, radius: int) -> np.ndarray:
        """Return the selected passages' terms, plus ``radius`` half-passages on each side."""
        doc_indexes = find_segment_indexes(self.offsets, indexes)[:, None]
        windows = indexes[:, None] + np.arange(-radius, radius + 2)
        # Positions outside a document are clipped to the all-zero separators around it.
        clipped = windows.clip(self.offsets[doc_indexes], self.offsets[doc_indexes + 1])
        return self.halves[clipped].reshape(len(indexes), -1)


def _sort_passage_terms(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's sorted terms, flattened, and a per-passage first-occurrence mask."""
    terms = np.sort(passages, axis=1).ravel()
    is_first = run_start_mask(terms)
    is_first[::PASSAGE_WORDS] = True
    return terms, is_first


class TfidfSpace:
    """L2-normalized TF-IDF vectors, restricted to the dimensions of a given vocabulary.

    A term absent from all queries affects cosine similarity with a query only through its
    passage's norm. All such terms map to dimension 0, which is always zero.
    """

    def __init__(self, idf: np.ndarray, vocabulary: np.ndarray):
        terms = np.union1d([0], vocabulary)
        self.idf, self.size = idf, len(terms)
        self._columns = np.zeros(len(idf), np.min_scalar_type(len(terms)))
        self._columns[terms] = np.arange(len(terms))
        self._column_idf = idf[terms, None]

    def lengths(self, passages: np.ndarray) -> np.ndarray:
        """Return the raw TF-IDF vectors' L2 norms as a column; an epsilon keeps them nonzero."""
        terms, is_first = _sort_passage_terms(passages)
        squares = np.square(self.idf.take(terms))
        # The n-th occurrence of a term increases its squared count by 2n - 1.
        repeats = np.flatnonzero(~is_first)
        run_starts = np.maximum.accumulate(
            np.where(is_first[repeats - 1], repeats - 1, 0)
        )
        squares[repeats] *= 2 * (repeats - run_starts) + 1
        return np.sqrt(
            squares.reshape(passages.shape).sum(axis=1, keepdims=True) + 1e-12
        )

    def _sums(self, rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """For each row of term IDs, sum the corresponding matrix rows, weighted by IDF."""
        columns = self._columns.take(rows)
        weighted = (matrix * self._column_idf).astype(np.float32)
        sums = np.empty((len(rows), weighted.shape[1]), np.float32)
        for start in range(0, len(rows), _BATCH_ROWS):
            block = slice(start, start + _BATCH_ROWS)
            weighted.take(columns[block].T, axis=0).sum(axis=0, out=sums[block])
        return sums

    def _spread(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``_sums``: sum the row values for each term, weighted by IDF."""
        columns = self._columns.take(rows).ravel()
        row_indexes = np.argsort(columns, kind="stable") // rows.shape[1]
        offsets = lengths_to_offsets(np.bincount(columns, minlength=self.size)).tolist()
        totals = np.zeros((self.size, values.shape[1]), np.float32)
        for column, (start, end) in enumerate(pairwise(offsets[1:]), 1):
            if start < end:
                np.add.reduce(
                    values.take(row_indexes[start:end], axis=0), out=totals[column]
                )
        return totals * self._column_idf

    def project(self, passages: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Multiply the TF-IDF vectors of ``passages`` (rows of term IDs) by ``matrix``."""
        return self._sums(passages, matrix) / self.lengths(passages)

    def project_overlapping(self, passages: Passages, matrix: np.ndarray) -> np.ndarray:
        """Like ``project``, but compute each half only once for the two passages that share it."""
        sums = self._sums(passages.halves, matrix)
        return (sums[:-1] + sums[1:]) / self.lengths(passages.terms())

    def there_and_back(self, passages: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ matrix``, where the rows of A are the passages' TF-IDF vectors."""
        return self._spread(
            passages, self.project(passages, matrix) / self.lengths(passages)
        )

    def there_and_back_overlapping(
        self, passages: Passages, matrix: np.ndarray
    ) -> np.ndarray:
        sums = self._sums(passages.halves, matrix)
        projections = sums[:-1] + sums[1:]
        projections /= np.square(self.lengths(passages.terms()))
        sums[:-1], sums[-1] = projections, 0
        sums[1:] += projections
        return self._spread(passages.halves, sums)


def _slices_to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array([values.tobytes() for values in slices.values()], pa.binary())
    return pa.record_batch(
        {"slice": pa.array(list(slices), pa.int32()), "values": values}
    )


def sum_over_passages(
    terms_df: DataFrame,
    accumulate: Callable[[np.ndarray, Passages], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate all passages into one array, using ``accumulate`` to add each batch in place.

    Each partition's partial sum is split into slices, which are shuffled and summed by offset. The
    driver collects only one array of the given shape, regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for passages in Passages.read(batches):
            accumulate(total, passages)
        offsets = range(0, total.size, _SLICE_SIZE)
        slices = zip(offsets, np.split(total.ravel(), offsets[1:]), strict=True)
        yield _slices_to_record_batch(
            {offset: values for offset, values in slices if values.any()}
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, values in zip(
                batch["slice"].to_pylist(), batch["values"], strict=True
            ):
                totals[offset] = totals.get(offset, 0) + np.frombuffer(
                    values.as_buffer()
                )
        yield _slices_to_record_batch(totals)

    schema = "slice int, values binary"
    partial_sums = terms_df.select("terms").mapInArrow(sum_partition, schema)
    total = np.zeros(shape)
    for offset, values in (
        partial_sums.repartition("slice").mapInArrow(sum_slices, schema).collect()
    ):
        total.ravel()[offset : offset + _SLICE_SIZE] = np.frombuffer(values)
    return total


def compute_idf(terms_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages and the number of non-empty passages."""

    def accumulate_counts(counts: np.ndarray, passages: Passages) -> None:
        terms, is_first = _sort_passage_terms(passages.terms())
        np.add.at(counts, terms[is_first & (terms > 0)], 1.0)
        counts[0] += np.count_nonzero(terms[PASSAGE_WORDS - 1 :: PASSAGE_WORDS])

    counts = sum_over_passages(terms_df, accumulate_counts, (2**_TERM_BITS,))
    idf = 1 + np.log((counts[0] + 1) / (counts + 1), dtype=np.float32)
    idf[0] = 0
    return idf, int(counts[0])


def compute_singular_vectors(
    terms_df: DataFrame,
    space: TfidfSpace,
    extra_passages: np.ndarray,
    extra_weight: float,
    rank: int,
) -> np.ndarray:
    """Compute the leading right singular vectors, as columns, with a two-pass randomized SVD.

    The matrix has one row per passage in ``terms_df``, plus ``extra_passages`` counted
    ``extra_weight`` times each. The first pass approximates a basis by random projection. The
    second builds a small Gram matrix whose eigenvectors rotate that basis into the singular vectors.
    """
    width = min(rank + _OVERSAMPLING, space.size)
    random_matrix = np.random.default_rng(0).standard_normal((space.size, width))

    def accumulate_sketch(total: np.ndarray, passages: Passages) -> None:
        total += space.there_and_back_overlapping(passages, random_matrix)

    sketch = sum_over_passages(terms_df, accumulate_sketch, random_matrix.shape)
    basis = np.linalg.qr(
        sketch + extra_weight * space.there_and_back(extra_passages, random_matrix)
    ).Q

    def accumulate_gram(total: np.ndarray, passages: Passages) -> None:
        projections = space.project_overlapping(passages, basis)
        total += projections.T @ projections

    extra_projections = space.project(extra_passages, basis)
    gram = sum_over_passages(terms_df, accumulate_gram, (width, width))
    _, eigenvectors = np.linalg.eigh(
        gram + extra_weight * extra_projections.T @ extra_projections
    )
    return basis @ eigenvectors[:, ::-1][:, :rank]
