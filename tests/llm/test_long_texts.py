"""Tests for processing long texts in bounded slices (slabs). All addresses and numbers are synthetic."""

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from ludolake.llm import arrays, span_tagger
from ludolake.llm.chunk_fingerprints import DEFAULT_CHUNKING
from ludolake.llm.language import fit_language_model
from ludolake.llm.latent_space import stored_terms
from ludolake.llm.personal_data import fit_pii_tagger
from ludolake.llm.quality import fit_quality_model
from ludolake.llm.repeat_shards import cut_segments
from ludolake.llm.simhash import _fingerprints
from ludolake.llm.toxicity import fit_toxicity
from tests.llm.support import generate_text, to_string_array

OPERATORS = ["simhash", "chunks", "terms", "toxicity", "quality", "language", "tagger"]
TEXTS = [
    "",
    "two" + " " * 90 + "words",
    "\n".join(
        f"{generate_text(n, 7 * n)} jo [at] example [dot] com, (555) 010-4477"
        for n in range(30)
    ),
    " \t\n",
    "x" * 500,
    "中文，没有空格。" * 30 + " 🙂 É",
    generate_text("last", 200),
    "",
]


@pytest.fixture(scope="module")
def operators() -> dict:
    training_texts = [generate_text(n, 40) + " vermin!" * (n % 2) for n in range(40)]
    texts = to_string_array(training_texts)
    labels = np.arange(40) % 2 == 1
    language_model = fit_language_model(texts, np.where(labels, "aa", "bb"))
    tagger = fit_pii_tagger(training_texts, [[]] * len(training_texts))
    return {
        "simhash": partial(_fingerprints, shingle_words=3),
        "chunks": DEFAULT_CHUNKING.fingerprints,
        "terms": stored_terms,
        "toxicity": fit_toxicity(texts, labels).scores,
        "quality": fit_quality_model(texts, labels, prior=0.5).scores,
        "language": lambda texts: language_model.guesses(texts).field("confidence"),
        "tagger": lambda texts: pa.array(tagger.spans(texts.to_pylist())),
    }


@pytest.mark.parametrize("slab_length", [1, 37])
@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_independent_of_slab_length(
    operators, monkeypatch, name, slab_length
):
    expected = operators[name](to_string_array(TEXTS)).to_pylist()
    monkeypatch.setattr(arrays, "SLAB_LENGTH", slab_length)
    monkeypatch.setattr(span_tagger, "_WINDOWS_AT_ONCE", slab_length)
    actual = operators[name](to_string_array(TEXTS)).to_pylist()
    assert any(expected)
    assert actual == (
        pytest.approx(expected, abs=1e-4) if name == "language" else expected
    )


@pytest.mark.parametrize("slab_length", [1, 37])
def test_window_keys_are_independent_of_slab_length(monkeypatch, slab_length):
    content = to_string_array(TEXTS).cast(pa.binary())
    batch = pa.record_batch(
        {"doc": range(len(TEXTS)), "place": [0] * len(TEXTS), "bytes": content}
    )

    def get_keyed_windows() -> list[tuple]:
        return sorted(
            (
                row["doc"],
                row["place"] + start,
                row["key"],
                row["bytes"][start : start + 30],
            )
            for segments in cut_segments(iter([batch]), window=30, anchor=10)
            for row in segments.to_pylist()
            for start in range(len(row["bytes"]) - 29)
        )

    expected = get_keyed_windows()
    monkeypatch.setattr(arrays, "SLAB_LENGTH", slab_length)
    assert get_keyed_windows() == expected


def peak_bytes_per_extra_char(operator, text: str) -> float:
    def measure_peak_bytes(texts: pa.Array) -> int:
        tracemalloc.start()
        try:
            operator(texts)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    return (
        measure_peak_bytes(to_string_array([text * 2]))
        - measure_peak_bytes(to_string_array([text]))
    ) / len(text)


@pytest.mark.parametrize("gap", [" ", "\t", ","])
@pytest.mark.parametrize("name", OPERATORS)
def test_memory_growth_per_character_is_bounded(operators, name, gap):
    text = f"{generate_text('long', 20_000)} ".replace(" ", gap) * 10
    assert peak_bytes_per_extra_char(operators[name], text) < 12


def test_densely_tagged_text_is_decoded_incrementally(operators, monkeypatch):
    tagger = operators["tagger"]
    card_digits = "4111" * 300_000
    assert peak_bytes_per_extra_char(tagger, card_digits) < 12

    texts = to_string_array([card_digits[:20_000], "", card_digits[:700]])
    expected = tagger(texts).to_pylist()
    assert sum(end - start for _, start, end in expected[0]) > 19_000
    monkeypatch.setattr(span_tagger, "_WINDOWS_AT_ONCE", 3)
    assert tagger(texts).to_pylist() == expected
