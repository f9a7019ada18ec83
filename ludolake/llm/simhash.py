"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and vantage-point trees.

Exact duplicates share a fingerprint, and only distinct fingerprints are searched, so the search
cost does not depend on the number of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ludolake.llm.arrays import per_text, iter_word_aligned_slices
from ludolake.llm.identity import document_key, deduplicate_by_key, uniform
from ludolake.llm.vantage_tree import ShardTree, iter_close_pairs
from ludolake.operators.graph import connected_components
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.local_components import label_components
from ludolake.session import shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

SearchFn = Callable[[np.ndarray, int], np.ndarray]

_HASH_SEED = 42
# Minimum and maximum target number of fingerprints per shard; these do not affect results.
_SHARD_SIZES = (2_048, 500_000)
_SAMPLES_PER_SHARD = 64
_MAX_SAMPLE = 2**21
_PAIR_BATCH_SIZE = 2**20


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield shingle hashes per text chunk, carrying trailing words over to the next chunk."""
    words, word_count = [], 0
    for chunk in iter_word_aligned_slices(text):
        chunk_words = text[chunk].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk_words
        word_count += len(chunk_words)
        width = (
            min(shingle_words, word_count) if chunk.stop == len(text) else shingle_words
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
        )
        yield np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        bit_counts = shingle_count = 0
        for hashes in _shingle_hashes(text, shingle_words):
            hash_bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
            bit_counts = bit_counts + hash_bits.sum(axis=0, dtype=np.int32)
            shingle_count = shingle_count + len(hashes)
        bits[row] = bit_counts > shingle_count // 2
    return pa.array(np.packbits(bits).view(np.int64))


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the full text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms
    a single shingle, and a text that is null or has no words returns 0.
    """
    return per_text(partial(_fingerprints, shingle_words=shingle_words), text, "long")


def _to_unsigned(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(fingerprints, np.int64).view(np.uint64)


def _build_shard_tree(fingerprints: DataFrame, radius: int) -> ShardTree:
    count = fingerprints.count()
    shard_size = np.clip(
        count / shuffle_partitions(fingerprints.sparkSession), *_SHARD_SIZES
    )
    sample_rate = float(
        min(_SAMPLES_PER_SHARD / shard_size, _MAX_SAMPLE / max(count, 1))
    )
    sample = fingerprints.filter(uniform(F.col("fingerprint")) < sample_rate).limit(
        2 * _MAX_SAMPLE
    )
    return ShardTree(
        _to_unsigned(sample.toArrow()[0]),
        radius,
        max(round(shard_size * sample_rate), 8),
    )


def _search_shards(
    fingerprints: DataFrame, radius: int, search_fn: SearchFn
) -> DataFrame:
    """Partition distinct fingerprints into overlapping shards and return the edges found in each."""
    if not 0 <= radius <= 64:
        raise ValueError("The distance must be from 0 to 64 bits")
    tree = _build_shard_tree(fingerprints, radius)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaves, tiles, points in tree.route(_to_unsigned(batch[0])):
                columns = {
                    "leaf": leaves,
                    "tile": tiles,
                    "fingerprint": points.view(np.int64),
                }
                yield pa.record_batch(columns)

    def find_edges(shard: pa.Table) -> pa.Table:
        points = _to_unsigned(shard["fingerprint"])
        endpoints = points.view(np.int64)[search_fn(points, radius)]
        return pa.table({"a": endpoints.min(axis=0), "b": endpoints.max(axis=0)})

    sharded_df = fingerprints.mapInArrow(
        assign_shards, "leaf long, tile long, fingerprint long"
    )
    return sharded_df.groupBy("leaf", "tile").applyInArrow(find_edges, "a long, b long")


def _find_all_close_pairs(points: np.ndarray, radius: int) -> np.ndarray:
    return np.hstack(list(iter_close_pairs(points, radius)))


def _find_spanning_edges(points: np.ndarray, radius: int) -> np.ndarray:
    """Return a forest (fewer edges than points) with the same components as the close pairs."""

    def compact_edges(batches: list[np.ndarray]) -> np.ndarray:
        roots = label_components(*np.hstack(batches), len(points))
        non_roots = np.flatnonzero(roots != np.arange(len(points)))
        return np.array([roots[non_roots], non_roots])

    pending, pair_count = [], 0
    for pairs in iter_close_pairs(points, radius):
        pending.append(pairs)
        pair_count += pairs.shape[1]
        if pair_count > _PAIR_BATCH_SIZE:
            pending, pair_count = [compact_edges(pending)], 0
    return compact_edges(pending)


def find_close_fingerprint_pairs(
    df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return distinct non-null fingerprint pairs ``a`` < ``b`` with ``distance`` <= ``max_distance``."""
    fingerprints = materialize(df.select("fingerprint").dropna().distinct())
    pairs = _search_shards(fingerprints, max_distance, _find_all_close_pairs).distinct()
    return pairs.withColumn("distance", F.bit_count(F.col("a").bitwiseXOR(F.col("b"))))


def _cluster_by_fingerprint(
    documents: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Map each row's ``document`` to its ``fingerprint``, and each fingerprint to its canonical ``leader``."""
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        documents.select(document_key().alias("document"), fingerprint)
    )
    sort_key = F.struct(F.isnull("document.doc_id").alias("anonymous"), "document")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("claim"))
    )

    edges = _search_shards(
        distinct_fingerprints.select("fingerprint"), radius, _find_spanning_edges
    )
    members = materialize(
        distinct_fingerprints.join(
            connected_components(edges).toDF("fingerprint", "component"), "fingerprint"
        )
    )
    canonical_by_component = members.groupBy("component").agg(
        F.min("claim").alias("winner")
    )
    canonical_by_member = lookup(members, canonical_by_component, "component").select(
        "fingerprint", "winner"
    )
    canonical_doc = F.coalesce("winner", "claim")["document"].alias("leader")
    return doc_fingerprints, distinct_fingerprints.join(
        canonical_by_member, "fingerprint", "left"
    ).select("fingerprint", canonical_doc)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    ``max_distance``. Null and empty texts have fingerprint 0 and so share a group. Duplicate rows
    are preserved. Null ids are grouped normally; a group of only null ids has a null ``component_id``.
    """
    doc_fingerprints, canonical_docs = _cluster_by_fingerprint(
        documents, shingle_words, max_distance
    )
    return lookup(doc_fingerprints, canonical_docs, "fingerprint").select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the minimum id, from each of the ``near_duplicate_groups``."""
    _, canonical_docs = _cluster_by_fingerprint(documents, shingle_words, max_distance)
    candidates = deduplicate_by_key(documents, leader=document_key())
    return candidates.join(canonical_docs.select("leader").distinct(), "leader").select(
        "row.*"
    )
