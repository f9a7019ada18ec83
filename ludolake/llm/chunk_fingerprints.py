"""Fingerprints based on content-defined chunking, where an insertion affects only nearby chunks.

A rolling gear hash is computed over the bytes, and a chunk ends where the hash's high bits are
zero. Normalised chunking (FastCDC; Xia et al., USENIX ATC 2016) uses a strict boundary condition
until a chunk reaches its normal size and a loose one afterwards, which narrows the size
distribution. A fingerprint is the sorted set of a text's chunks, each packed into one integer: a
48-bit digest in the high bits and a 16-bit length in the low bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ludolake.llm.arrays import (
    hashes_to_buckets,
    flatten_bytes,
    per_text,
    mix_bits,
    iter_slices,
)

# Hash width in bits, and therefore also the size of the rolling window in bytes.
_GEAR_BITS = 16
GEAR_TABLE = hashes_to_buckets(
    mix_bits(np.arange(1, 257, dtype=np.uint64)), _GEAR_BITS
).astype(np.uint16)
_LENGTH_MASK = 2**16 - 1
_DIGEST_MASK = 2**64 - 2**16


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes, and the bits by which the boundary condition tightens or loosens."""

    smallest: int = 16
    normal: int = 64
    largest: int = 256
    normalisation: int = 1

    def __post_init__(self):
        if (
            not _GEAR_BITS
            <= self.smallest
            <= self.normal
            <= self.largest
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"Chunk sizes must rise from {_GEAR_BITS} to {_LENGTH_MASK} at most"
            )
        if not 0 <= self.normalisation <= min(self.bits - 1, _GEAR_BITS - self.bits):
            raise ValueError("The normalisation doesn't fit the normal size")

    @property
    def bits(self) -> int:
        return self.normal.bit_length() - 1

    def chunk_ends(self, data: np.ndarray) -> np.ndarray:
        """Return the end offset of a chunk starting at each position, ignoring text boundaries."""
        hashes = GEAR_TABLE.take(np.pad(data, (1, self.largest)))
        for step in (1, 2, 4, 8):
            hashes[step:] += hashes[:-step] << step
        starts = np.arange(len(data))
        strict = _find_next_boundaries(hashes, self.bits + self.normalisation)[
            self.smallest :
        ]
        loose = _find_next_boundaries(hashes, self.bits - self.normalisation)[
            self.normal :
        ]
        strict_ends = strict[: len(data)]
        loose_ends = np.minimum(loose[: len(data)], starts + self.largest)
        return np.where(strict_ends < starts + self.normal, strict_ends, loose_ends)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        content = data.tobytes()
        text_ends = offsets[1:].tolist()
        chunk_sets, start = [set() for _ in text_ends], 0
        for window in iter_slices(len(data)):
            offset = window.start
            ends = memoryview(
                offset + self.chunk_ends(data[offset : window.stop + self.largest])
            )
            for chunks, text_end in zip(chunk_sets, text_ends, strict=True):
                stop = min(text_end, window.stop)
                while start < stop:
                    end = min(ends[start - offset], text_end)
                    chunks.add(
                        xxh3_64_intdigest(content[start:end]) & _DIGEST_MASK
                        | end - start
                    )
                    start = end
        return pa.array([*map(sorted, chunk_sets)], pa.list_(pa.uint64())).view(
            pa.list_(pa.int64())
        )


DEFAULT_CHUNKING = ChunkingConfig()


def _find_next_boundaries(hashes: np.ndarray, zero_bits: int) -> np.ndarray:
    """Return the first index at or after each position with ``zero_bits`` leading zero bits."""
    boundaries = np.append(
        np.flatnonzero(hashes < 2 ** (_GEAR_BITS - zero_bits)), len(hashes)
    )
    return np.repeat(boundaries, np.diff(boundaries, prepend=-1))


def chunk_fingerprint(
    text: Column, config: ChunkingConfig = DEFAULT_CHUNKING
) -> Column:
    """Compute the fingerprint of a full text. Null or empty text yields an empty array."""
    return per_text(config.fingerprints, text, "array<long>")


def fingerprint_documents(
    documents: DataFrame, config: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, row by row and without a shuffle.

    The fingerprint depends only on the text, so equal texts get equal fingerprints. Duplicate rows
    are preserved.
    """
    return documents.withColumn("fingerprint", chunk_fingerprint(F.col("text"), config))


def _total_length(chunks: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK)
    )


def containment(fingerprint: Column, other: Column) -> Column:
    """Return the length-weighted fraction of a text's distinct chunks that are also in ``other``.

    An empty text scores 1 against another empty text and 0 against any other.
    """
    shared_length = _total_length(F.array_intersect(fingerprint, other))
    empty_score = (F.size(other) == 0).cast("double")
    return F.coalesce(
        F.try_divide(shared_length, _total_length(fingerprint)), empty_score
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per chunk."""
    hex_chunks = F.transform(fingerprint, lambda chunk: F.lpad(F.hex(chunk), 16, "0"))
    return F.lower(F.array_join(hex_chunks, ""))
