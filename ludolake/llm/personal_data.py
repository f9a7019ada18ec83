"""PII detection and masking for email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level tagger detects non-standard ones,
such as a phone number without a country code or an email address obfuscated with ``[at]``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.arrays import per_text
from ludolake.llm.personal_patterns import (
    PII_KINDS,
    HARD_NEGATIVE_TEMPLATES,
    PiiKind,
    Span,
    find_pattern_spans,
)
from ludolake.llm.span_tagger import SpanTagger, fit_tagger
from ludolake.llm.terms import decode_texts
from ludolake.llm.training import SampleLimit, sample_texts

TAGGER_SAMPLE_BOUND = SampleLimit(documents=2_000, text_bytes=8 * 2**20)

_TAGS = {kind.name: tag for tag, kind in enumerate(PII_KINDS, 1)}
_TRIMMED = re.compile(r"[(+]?\w.*\w")
_WORD = re.compile(r"\w\S*\w")
_TRAINING_STEPS = 600
_BATCH_SIZE = 48
_WINDOW_LENGTH = 64
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "tagged": pa.bool_(),
        }
    )
)


class _TrainingWindowSampler:
    """Samples training windows from labelled texts, augmenting some with synthetic values."""

    def __init__(self, texts: Sequence[str], spans: Sequence[Sequence[Span]]):
        padding = "\n" * _WINDOW_LENGTH
        self._text = padding + "\n".join(texts) + padding
        self._tags = np.zeros(len(self._text), np.int8)
        offset = _WINDOW_LENGTH
        for text, text_spans in zip(texts, spans, strict=True):
            for kind, start, end, _ in text_spans:
                self._tags[offset : offset + len(text)][start:end] = _TAGS[kind]
            offset += len(text) + 1
        self._labelled = np.flatnonzero(self._tags)
        words = {match[0] for match in re.finditer("[a-z]{2,14}", self._text)}
        self._words = sorted(words | {"name", "mail", "example"})

    def draw(self, rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
        texts, tags = zip(*(self._window(rng) for _ in range(_BATCH_SIZE)), strict=True)
        return list(texts), np.transpose(tags)

    def _window(self, rng: np.random.Generator) -> tuple[str, np.ndarray]:
        random_value = rng.random()
        start = rng.integers(len(self._text) - _WINDOW_LENGTH)
        if random_value < 0.15 and len(self._labelled):
            start = _pick(self._labelled, rng) - _WINDOW_LENGTH // 2
        text = self._text[start : start + _WINDOW_LENGTH]
        tags = self._tags[start : start + _WINDOW_LENGTH]
        if random_value < 0.25 or tags.any():
            return text, tags
        if random_value < 0.45:
            return self._written_into(text, _pick(HARD_NEGATIVE_TEMPLATES, rng), 0, rng)
        kind = _pick((PII_KINDS[0], *PII_KINDS), rng)
        return self._written_into(
            text, _pick(kind.spellings, rng), _TAGS[kind.name], rng
        )

    def _written_into(
        self, text: str, template: str, tag: int, rng: np.random.Generator
    ) -> tuple[str, np.ndarray]:
        choices = {"9": range(10), "8": range(256), "W": self._words}
        value = "".join(
            str(_pick(choices.get(symbol, symbol), rng)) for symbol in template
        )
        prefix, suffix = _pick(
            ("  ", "  ", "  ", " .", " ,", "\n\n", " \n", "<>", '""'), rng
        )
        start = 1 + rng.integers(max(_WINDOW_LENGTH - len(value) - 1, 1))
        tags = np.zeros(_WINDOW_LENGTH, np.int8)
        tags[start : start + len(value)] = tag
        trailing_text = suffix + " " * (suffix in ".,") + text[start:]
        return (text[: start - 1] + prefix + value + trailing_text)[
            :_WINDOW_LENGTH
        ], tags


def _pick(choices: Sequence, rng: np.random.Generator):
    return choices[int(rng.random() * len(choices))]


def fit_pii_tagger(
    texts: Sequence[str], spans: Sequence[Sequence[Span]], seed: int = 0
) -> SpanTagger:
    """Fit a tagger to in-memory texts and their labelled spans."""
    return fit_tagger(
        _TrainingWindowSampler(texts, spans).draw,
        len(PII_KINDS) + 1,
        _TRAINING_STEPS,
        seed,
    )


def train_pii_tagger(
    documents: DataFrame,
    spans: Column | None = None,
    sample_limit: SampleLimit = TAGGER_SAMPLE_BOUND,
) -> SpanTagger:
    """Train a tagger on a bounded sample of the documents.

    ``spans`` holds each document's labels as an array of ``kind``, ``start`` and ``end`` structs.
    If it is null or omitted, regex matches are used as labels. If there are no documents, the
    tagger is trained only on synthetic examples generated from templates.
    """
    fields = [F.coalesce("text", F.lit("")).alias("text")]
    if spans is None:
        examples = documents.select("doc_id", *fields)
    else:
        record_json = F.to_json(F.struct(*fields, spans.alias("spans")))
        examples = documents.select("doc_id", record_json.alias("text"))
    sample = decode_texts(sample_texts(examples, sample_limit))
    records = [{"text": text} if spans is None else json.loads(text) for text in sample]
    return fit_pii_tagger(
        [record["text"] for record in records], [*map(_get_labelled_spans, records)]
    )


def _get_labelled_spans(record: dict) -> list[Span]:
    if "spans" not in record:
        return find_pattern_spans(record["text"])
    return [Span(span["kind"], span["start"], span["end"]) for span in record["spans"]]


def _is_valid_span(text: str, kind: PiiKind, start: int, end: int) -> bool:
    """Check that a tagged span is valid and is not part of a longer word or number."""
    value = text[start:end]
    context = (text[max(start - 2, 0) : start][::-1], text[end : end + 2])
    # Reject plain numbers and invalid IP addresses, which can pass the phone digit-count check.
    if kind.name == "phone" and re.fullmatch(r"[0-9]+((\.[0-9]+){3})?", value):
        return False
    return kind.is_valid(value) and not any(
        re.match(r"\w|\S\d", side) for side in context
    )


def _extract_valid_spans(
    text: str, kind: PiiKind, start: int, end: int
) -> list[tuple[int, int]]:
    """Return the trimmed span if valid, otherwise its valid words (e.g. a list of card numbers)."""
    trimmed = _TRIMMED.search(text, start, end)
    if trimmed and _is_valid_span(text, kind, *trimmed.span()):
        return [trimmed.span()]
    word_spans = (match.span() for match in _WORD.finditer(text, start, end))
    return [span for span in word_spans if _is_valid_span(text, kind, *span)]


def _combine_spans(text: str, tagged: list[tuple[int, int, int]]) -> list[Span]:
    """Return the regex spans plus any valid tagger spans that they don't fully cover."""
    spans = find_pattern_spans(text)
    if not tagged:
        return spans
    is_matched = np.zeros(len(text), bool)
    for span in spans:
        is_matched[span.start : span.end] = True
    for tag, *bounds in tagged:
        kind = PII_KINDS[tag - 1]
        for start, end in _extract_valid_spans(text, kind, *bounds):
            if not is_matched[start:end].all():
                spans.append(Span(kind.name, start, end, tagged=True))
    return sorted(spans, key=lambda span: (_TAGS[span.kind], span.start, span.end))


def _detect_spans(texts: list[str], tagger: SpanTagger) -> list[list[Span]]:
    return [*map(_combine_spans, texts, tagger.spans(texts))]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect_batch(texts: pa.Array, tagger: SpanTagger) -> pa.Array:
    return pa.array(_detect_spans(decode_texts(texts), tagger), _SPANS_ARROW_TYPE)


def _mask_batch(texts: pa.Array, tagger: SpanTagger) -> pa.Array:
    """Mask PII, returning null for unchanged texts to avoid serializing them back to the JVM."""
    decoded = decode_texts(texts)
    detections = zip(decoded, _detect_spans(decoded, tagger), strict=True)
    return pa.array(
        [_mask_spans(text, spans) if spans else None for text, spans in detections],
        pa.string(),
    )


def detect_pii_spans(text: Column, tagger: SpanTagger) -> Column:
    """Return all PII spans in the text, ordered by kind and start; null or empty text has none.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``tagged``
    flag that is set if only the tagger detected it. Spans of different kinds may overlap.
    """
    return_type = "array<struct<kind: string, start: int, end: int, tagged: boolean>>"
    return per_text(partial(_detect_batch, tagger=tagger), text, return_type)


def mask_pii(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``, merging overlapping spans.

    Rows are processed independently and never dropped. Null and PII-free texts are unchanged.
    """
    masked = per_text(partial(_mask_batch, tagger=tagger), F.col("text"), "string")
    return documents.withColumn("text", F.coalesce(masked, "text"))
