"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ludolake.llm import queries
from ludolake.llm.personal_data import (
    fit_pii_tagger,
    mask_pii,
    detect_pii_spans,
    train_pii_tagger,
)
from ludolake.llm.personal_patterns import find_pattern_spans
from ludolake.llm.span_tagger import (
    OVERLAP,
    WINDOW,
    viterbi_decode,
    init_weights,
    loss_and_gradients,
)
from ludolake.operators.rows import literal_rows
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    corpus,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.-+ (é0",
    "1.",
    "255",
    "256.",
    "0001.",
    "b.c",
    "4111111111111111",
    "+1 555",
    "٣",
]


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_terms = [
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(reversed(digits))
        ]
        return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger():
    texts = [generate_text(n, 60) for n in range(100)]
    return fit_pii_tagger(texts, [[] for _ in texts])


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)


def test_long_character_runs_are_scanned_in_one_pass():
    assert find_pattern_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = init_weights(3, rng, np.float64)
    codes = rng.integers(0, 128, (9, 4))
    tags = rng.integers(0, 3, (9, 4))
    loss, gradients = loss_and_gradients(weights, codes, tags)
    for name, values in weights.items():
        delta = 1e-7 * rng.standard_normal(values.shape)
        perturbed_loss, _ = loss_and_gradients(
            weights | {name: values + delta}, codes, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )


def test_viterbi_decode_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    emissions = rng.standard_normal((5, 3, 30))
    transitions = rng.standard_normal((3, 3))
    emissions[:, 0] += 1
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    path_scores = emissions[np.arange(5), paths].sum(axis=1)
    path_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1, keepdims=True)
    assert (
        viterbi_decode(emissions, transitions).T.tolist()
        == paths[path_scores.argmax(axis=0)].tolist()
    )


def test_span_is_not_split_at_window_boundaries(tagger):
    phone = "(415) 555-0132"
    filler = generate_text("filler", 300).replace(" ", "a ")
    starts = range(WINDOW - OVERLAP - 20, WINDOW + 5)
    texts = [f"{filler[: start - 2]}a {phone} {filler}" for start in starts]
    assert tagger.spans(texts) == [[(4, start, start + len(phone))] for start in starts]


@pytest.mark.parametrize("separator", ["\t", "\r\n"])
def test_span_ends_at_field_or_line_separator(tagger, separator):
    phone = "(415) 555-0132"
    text = separator.join(
        [*generate_text(1, 9).split(), phone, *generate_text(2, 9).split()]
    )
    assert tagger.spans([text]) == [
        [(4, text.index(phone), text.index(phone) + len(phone))]
    ]


def test_masks_alternate_formats_and_ignores_lookalikes(spark, tagger):
    expected_by_input = {
        "jane@example.com": "<EMAIL>",
        "jane [at] example [dot] com": "<EMAIL>",
        "415-555-0132": "<PHONE>",
        "10[.]20[.]30[.]40": "<IP>",
        "4111 1111 1111 1111": "<CARD>",
        "10.1.2.3@example.com": "<EMAIL>",
        "rené.b@example.com": "<EMAIL>",
        "4111111111111111 4111111111111111": "<CARD> <CARD>",
        "4111111111111112": "4111111111111112",
        "999.300.100.200": "999.300.100.200",
        "2024-01-05 10:11:12": "2024-01-05 10:11:12",
        "1,204,500,300": "1,204,500,300",
    }
    template = f"{generate_text(1, 9)} {{}} {generate_text(2, 9)}"
    documents = corpus(spark, enumerate(map(template.format, expected_by_input)))
    masked = mask_pii(documents, tagger).select("doc_id", "text")
    assert collect_sorted_tuples(masked) == list(
        enumerate(map(template.format, expected_by_input.values()))
    )


def test_mask_pii_handles_edge_case_rows(spark, tagger):
    long_text = generate_text("long", 70_000)
    rows = [*edge_case_rows(), (1, f"🙂 {long_text} (415) 555-0132")]
    documents = with_conflicting_columns(corpus(spark, rows))
    masked = collect_records(mask_pii(documents, tagger))
    assert_conflicting_columns_preserved(masked)
    *unchanged_texts, masked_text = (row["text"] for row in masked)
    assert unchanged_texts == [row[1] for row in edge_case_rows()]
    assert masked_text == f"🙂 {long_text} <PHONE>"


def test_tagger_learns_new_format_from_labelled_spans(spark):
    def make_example(doc_id: int) -> tuple:
        prefix = generate_text(doc_id, 9)
        phone = f"{100 + doc_id}*{899 - doc_id}*{1000 + 37 * doc_id}"
        span = {
            "kind": "phone",
            "start": len(prefix) + 1,
            "end": len(prefix) + 1 + len(phone),
        }
        return doc_id, f"{prefix} {phone} {generate_text(-doc_id, 9)}", [span]

    schema = "doc_id long, text string, marks array<struct<kind: string, start: int, end: int>>"
    train_df = literal_rows(
        spark, [*map(make_example, range(200)), (200, None, None)], schema
    )
    model = train_pii_tagger(train_df, F.col("marks"))
    holdout_df = literal_rows(spark, [make_example(222)], schema)
    ((actual_spans, (expected_span,)),) = collect_sorted_tuples(
        holdout_df.select(detect_pii_spans(F.col("text"), model), "marks")
    )
    assert actual_spans == [expected_span | {"tagged": True}]


def test_report_includes_all_reference_spans_and_only_spans_valid_in_isolation(
    spark, small_store
):
    rows = {
        row["doc_id"]: row
        for row in collect_records(queries.personal_data_spans(spark, small_store))
    }
    for document in read_parquet_rows(small_store, "documents"):
        expected_spans = reference_spans(document["text"] or "")
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        row = rows.pop(document["doc_id"])
        parsed_spans = re.findall(r"(\w+):(\d+):(\d+)", row.pop("spans"))
        actual_spans = {
            (kind, int(start), int(end)) for kind, start, end in parsed_spans
        }
        assert actual_spans >= set(expected_spans)
        for kind, start, end in actual_spans:
            assert (kind, 0, end - start) in reference_spans(
                document["text"][start:end]
            )
        assert row == {
            "doc_id": document["doc_id"],
            **{
                f"n_{kind}": sum(span[0] == kind for span in expected_spans)
                for kind in REFERENCE_PATTERNS
            },
            "base_sha256": hashlib.sha256(serialised_spans.encode()).hexdigest(),
        }
    assert not rows
