"""Detect verbatim or paraphrased benchmark contamination in a corpus.

Every corpus passage is compared with the benchmark passages by cosine similarity in a latent
semantic space (Deerwester et al., 1990). The few candidates are then verified at the word level
using the longest common subsequence and, in borderline cases, the presence of the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.arrays import find_segment_indexes, per_text
from ludolake.llm.identity import document_key
from ludolake.llm.latent_space import (
    HALF_PASSAGE_WORDS,
    PASSAGE_WORDS,
    Passages,
    TfidfSpace,
    compute_idf,
    compute_singular_vectors,
    stored_terms,
    extract_terms,
)
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize, stored_for_now
from ludolake.operators.rows import literal_rows, union_all

_MATCH_SCHEMA = (
    "document struct<doc_id: long, digest: long>, item_id long, "
    "cosine double, overlap double, answer_found boolean"
)
# Half-passages of context to include on each side when verifying a candidate.
_CONTEXT_HALF_PASSAGES = 2
_CLOSING_WORDS = 4
_BATCH_ROWS = 2_048


@dataclass(frozen=True)
class DecontaminationConfig:
    """Contamination thresholds and search parameters.

    A passage is a candidate if its cosine similarity is at least ``min_cosine`` times that of an
    exact copy. Its overlap is the IDF-weighted fraction of the benchmark passage covered by their
    longest common subsequence. It is flagged if the overlap reaches ``min_overlap``, if it reaches
    ``min_answered_overlap`` with the item's answer nearby, or if ``min_quoted_words`` consecutive
    words match. Items shorter than ``min_words`` can match by chance, so they require a verbatim
    match that is either near the benchmark's answer or the entire document. The latent space has
    ``rank`` dimensions and is fitted for ``block_passages`` benchmark passages at a time.
    """

    min_cosine: float = 0.3
    min_overlap: float = 0.6
    min_answered_overlap: float = 0.4
    min_quoted_words: int = 13
    min_words: int = 8
    rank: int = 120
    block_passages: int = 512


DEFAULT_CONFIG = DecontaminationConfig()


class _BenchmarkQuery(NamedTuple):
    """One passage of a benchmark item, with the combined word count of the item and its answer."""

    item_id: int | None
    terms: np.ndarray
    answer: bytes
    item_words: int
    is_short: bool
    has_answer: bool


def _iter_queries(benchmark: DataFrame, min_words: int) -> Iterator[_BenchmarkQuery]:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(answer.cast("string"), F.lit("")).alias("answer"),
    )
    for item_id, *texts in items.distinct().orderBy(*items.columns).toLocalIterator():
        all_terms, (term_count, _) = extract_terms(pa.array(texts))
        terms = all_terms[:term_count]
        answer_terms = all_terms[term_count:]
        if not term_count:
            continue
        has_answer = len(answer_terms) > 0
        answer_bytes = (
            answer_terms if has_answer else terms[-_CLOSING_WORDS:]
        ).tobytes()
        last_start = max(term_count - PASSAGE_WORDS, 0)
        padded = np.pad(terms, (0, PASSAGE_WORDS))
        for start in [*range(0, last_start, HALF_PASSAGE_WORDS), last_start]:
            passage = padded[start : start + PASSAGE_WORDS]
            yield _BenchmarkQuery(
                item_id,
                passage,
                answer_bytes,
                len(all_terms),
                term_count < min_words,
                has_answer,
            )


def common_subsequence_weights(
    texts: np.ndarray, patterns: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the maximum weight of a common subsequence of each row's text and pattern."""
    scores = np.zeros((len(texts), texts.shape[1] + 1), np.float32)
    for term, weight in zip(patterns.T, weights.T, strict=True):
        extended = scores[:, :-1] + (texts == term[:, None]) * weight[:, None]
        np.maximum.accumulate(
            np.maximum(extended, scores[:, 1:]), axis=1, out=scores[:, 1:]
        )
    return scores[:, -1]


def longest_common_substring_lengths(
    texts: np.ndarray, patterns: np.ndarray
) -> np.ndarray:
    """Return the length, in terms, of the longest common substring for each row."""
    run_lengths = np.zeros((len(texts), texts.shape[1] + 1), np.int8)
    max_lengths = run_lengths.copy()
    for term in patterns.T[:, :, None]:
        run_lengths[:, 1:] = (run_lengths[:, :-1] + 1) * ((texts == term) & (term > 0))
        np.maximum(max_lengths, run_lengths, out=max_lengths)
    return max_lengths.max(axis=1)


class _PassageMatcher:
    """Matches corpus passages against one block of benchmark passages."""

    def __init__(
        self,
        queries: list[_BenchmarkQuery],
        space: TfidfSpace,
        axes: np.ndarray,
        config: DecontaminationConfig,
    ):
        self._space = space
        self._axes = axes.astype(np.float32)
        self._rules = config
        item_ids, terms, self._answers, self._item_words, *flags = zip(
            *queries, strict=True
        )
        self._is_short, self._has_answer = np.array(flags)
        self._item_ids = pa.array(item_ids, pa.int64())
        self._terms = np.array(terms)
        weights = space.idf[self._terms]
        self._shares = weights / weights.sum(axis=1, keepdims=True)
        embeddings = space.project(self._terms, axes)
        norms = np.linalg.norm(embeddings, axis=1) + 1e-9
        self._directions = embeddings.T / norms
        # Even an exact copy scores below 1, due to projection loss or only partly filling a passage.
        fill_ratios = np.count_nonzero(self._terms, axis=1) / PASSAGE_WORDS
        self._least_cosines = (config.min_cosine * norms * np.sqrt(fill_ratios)).astype(
            np.float32
        )

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages in Passages.read(batches):
            for passage_ids, query_ids, cosines in self._candidates(passages):
                mask = self._has_enough_words(
                    passages.contexts(passage_ids, _CONTEXT_HALF_PASSAGES), query_ids
                )
                if mask.any():
                    yield self._verified(
                        passages, passage_ids[mask], query_ids[mask], cosines[mask]
                    )

    def _candidates(self, passages: Passages) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate pairs as (passage indexes, query indexes, cosines)."""
        embeddings = self._space.project_overlapping(passages, self._axes)
        for start in range(0, len(embeddings), _BATCH_ROWS):
            cosines = embeddings[start : start + _BATCH_ROWS] @ self._directions
            flat_indexes = np.flatnonzero(cosines >= self._least_cosines)
            for i in range(0, len(flat_indexes), _BATCH_ROWS):
                rows, query_ids = np.divmod(
                    flat_indexes[i : i + _BATCH_ROWS], cosines.shape[1]
                )
                yield start + rows, query_ids, cosines[rows, query_ids]

    def _has_enough_words(
        self, contexts: np.ndarray, query_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that share enough words to match, ignoring word order."""
        is_present = (self._terms[query_ids, :, None] == contexts[:, None]).any(axis=2)
        weights = is_present * self._shares[query_ids]
        config = self._rules
        threshold = min(config.min_overlap, config.min_answered_overlap) - 1e-4
        may_be_quote = np.count_nonzero(weights, axis=1) >= config.min_quoted_words
        return (weights.sum(axis=1) >= threshold) | may_be_quote

    def _verified(
        self,
        passages: Passages,
        passage_ids: np.ndarray,
        query_ids: np.ndarray,
        cosines: np.ndarray,
    ) -> pa.RecordBatch:
        contexts = passages.contexts(passage_ids, _CONTEXT_HALF_PASSAGES)
        patterns = self._terms[query_ids]
        overlaps = common_subsequence_weights(
            contexts, patterns, self._shares[query_ids]
        )
        quote_lengths = longest_common_substring_lengths(contexts, patterns)
        answer_found = np.zeros(len(passage_ids), bool)
        for i in np.flatnonzero(overlaps >= self._rules.min_answered_overlap):
            radius = (
                self._item_words[query_ids[i]] // HALF_PASSAGE_WORDS
                + _CONTEXT_HALF_PASSAGES
            )
            answer_context = passages.contexts(passage_ids[i : i + 1], radius)
            answer_found[i] = self._answers[query_ids[i]] in answer_context.tobytes()
        columns = {
            "document": passages.rows["document"].take(
                find_segment_indexes(passages.offsets, passage_ids)
            ),
            "item_id": self._item_ids.take(query_ids),
            "cosine": cosines.astype(np.float64).round(3),
            "overlap": overlaps.astype(np.float64).round(3),
            "answer_found": answer_found,
        }
        is_quote = quote_lengths >= self._rules.min_quoted_words
        is_leak = (overlaps >= self._rules.min_overlap) | answer_found | is_quote
        covers_pattern, covers_context = (
            quote_lengths == np.count_nonzero(terms, axis=1)
            for terms in (patterns, contexts)
        )
        is_short_leak = covers_pattern & (
            covers_context | answer_found & self._has_answer[query_ids]
        )
        return pa.record_batch(columns).filter(
            np.where(self._is_short[query_ids], is_short_leak, is_leak)
        )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return one row per matching pair of document passage and benchmark passage."""
    terms = per_text(stored_terms, F.col("text"), "binary").alias("terms")
    match_dfs = [literal_rows(documents.sparkSession, (), _MATCH_SCHEMA)]
    queries = _iter_queries(benchmark, config.min_words)
    with stored_for_now(
        documents.select(document_key().alias("document"), terms)
    ) as terms_df:
        idf, passage_count = compute_idf(terms_df)
        while block := list(islice(queries, config.block_passages)):
            query_terms = np.array([query.terms for query in block])
            space = TfidfSpace(idf, query_terms)
            # Weight the block equally with the corpus, or the SVD would miss what distinguishes items.
            weight = max(passage_count / len(block), 1)
            axes = compute_singular_vectors(
                terms_df, space, query_terms, weight, config.rank
            )
            matcher = _PassageMatcher(block, space, axes, config)
            match_dfs.append(
                materialize(terms_df.mapInArrow(matcher.matches, _MATCH_SCHEMA))
            )
    return union_all(match_dfs)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return contaminated ``(doc_id, item_id)`` pairs with their best ``cosine`` and ``overlap``.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``. If an item has no answer,
    its last few words are used instead. ``answer_found`` indicates whether the answer appears near
    the match. Matching ignores case and punctuation. Null and empty texts never match, null IDs are
    preserved, and each pair is returned once even if input rows are duplicated. Other columns are
    ignored.
    """
    aggregates = [
        F.max(name).alias(name) for name in ("cosine", "overlap", "answer_found")
    ]
    return (
        _find_matches(documents, benchmark, config)
        .groupBy("document.doc_id", "item_id")
        .agg(*aggregates)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Drop the rows whose text ``find_leaks`` flags, preserving duplicates among the rest."""
    contaminated_keys = materialize(
        _find_matches(documents, benchmark, config).select("document").distinct()
    )
    packed_df = documents.select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
    return lookup(packed_df, contaminated_keys, "document", "left_anti").select("row.*")
