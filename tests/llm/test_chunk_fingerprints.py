import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ludolake.llm.chunk_fingerprints import (
    GEAR_TABLE,
    ChunkingConfig,
    chunk_fingerprint,
    containment,
    fingerprint_documents,
    format_fingerprint,
)
from ludolake.operators.rows import literal_rows
from tests.llm.support import (
    corpus,
    edge_case_rows,
    generate_text,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_records


def reference_chunks(content: bytes, config: ChunkingConfig) -> list[bytes]:
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(content, 1):
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        length = end - start
        zero_bits = (
            config.bits + (1 if length < config.normal else -1) * config.normalisation
        )
        at_boundary = (
            length >= config.smallest and rolling_hash >> (16 - zero_bits) == 0
        )
        if at_boundary or length == config.largest or end == len(content):
            chunks.append(content[start:end])
            start, rolling_hash = end, 0
    return chunks


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(max_size=400) | st.integers(0, 300).map(lambda n: generate_text(n, n)),
        min_size=1,
    ),
    st.sampled_from(
        [ChunkingConfig(), ChunkingConfig(16, 16, 20, 0), ChunkingConfig(20, 32, 90, 2)]
    ),
)
def test_fingerprints_match_reference_chunker(texts, config):
    for text, actual in zip(
        texts, config.fingerprints(to_string_array(texts)).to_pylist(), strict=True
    ):
        chunks = reference_chunks(text.encode(), config)
        expected = {
            xxh3_64_intdigest(chunk) >> 16 << 16 | len(chunk) for chunk in chunks
        }
        assert [chunk % 2**64 for chunk in actual] == sorted(expected)


def test_normalisation_reduces_chunk_size_variance():
    def chunk_size_std(normalisation: int) -> float:
        chunks = ChunkingConfig(normalisation=normalisation).fingerprints(
            to_string_array([generate_text(0, 20_000)])
        )
        return np.std(chunks.flatten().to_numpy() % 2**16)

    assert chunk_size_std(2) < chunk_size_std(1) < chunk_size_std(0)


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(ValueError, match="must rise"):
        ChunkingConfig(smallest=100, normal=64)


def test_containment_estimates_shared_fraction_regardless_of_offset(spark):
    text = generate_text("text", 3_000)
    other = generate_text("other", 3_000)
    cases = [
        (text, text, 1.0),
        (text, f"x{other} {text} {other}", 1.0),
        (text, text[: len(text) // 2] + other, 0.5),
        (text, other, 0.0),
        (None, "", 1.0),
        ("", text, 0.0),
        (text, None, 0.0),
    ]
    pairs = literal_rows(spark, cases, "a string, b string, expected double")
    containment_ratio = containment(
        chunk_fingerprint(pairs.a), chunk_fingerprint(pairs.b)
    )
    for row in collect_records(pairs.withColumn("share", containment_ratio)):
        assert row["share"] == pytest.approx(row["expected"], abs=0.02)


def test_fingerprints_edge_case_rows_without_shuffle(spark):
    fingerprinted = fingerprint_documents(
        with_conflicting_columns(corpus(spark, edge_case_rows()))
    )
    assert "Exchange" not in physical_plan(fingerprinted)
    rows = collect_records(
        fingerprinted.withColumn("written", format_fingerprint(F.col("fingerprint")))
    )
    assert [row["doc_id"] for row in rows] == [row[0] for row in edge_case_rows()]
    assert [row["written"] for row in rows[:2]] == ["", ""]
    assert len({row["written"] for row in rows}) == len(
        {row["text"] or "" for row in rows}
    )
    assert all(len(row["written"]) == 16 * len(row["fingerprint"]) for row in rows)
    assert collect_records(fingerprint_documents(corpus(spark, []))) == []
