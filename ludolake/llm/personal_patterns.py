"""Regex patterns, validation rules and training templates for each kind of PII."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span in code points, end-exclusive. ``tagged`` means only the tagger detected it."""

    kind: str
    start: int
    end: int
    tagged: bool = False


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII. ``pattern`` matches its standard format in texts containing any of ``clues``.

    A match counts only if its capture group matched. Letting a pattern also consume incomplete
    prefixes keeps the search linear. ``spellings`` holds the tagger's training templates, in which
    9 stands for a digit, 8 for a byte value (0-255) and W for a word.
    """

    name: str
    pattern: re.Pattern
    clues: str
    is_valid: Callable[[str], bool]
    spellings: tuple[str, ...]


_DIGITS = "0123456789"
_LENIENT_EMAIL_PATTERN = re.compile(
    r"[\w.%+-]++(?:@| ?[\[(]at[\])] ?| at (?=[\w-]+ dot )| @ )"
    r"[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++",
    re.IGNORECASE,
)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _is_email(text: str) -> bool:
    return _LENIENT_EMAIL_PATTERN.fullmatch(text) is not None


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in re.findall("[0-9]+", text)]
    dot_count = text.count(".") + text.count("dot")
    return (
        len(octets) == 4
        and dot_count == 3
        and all(len(octet) == 3 and octet <= "255" for octet in octets)
    )


def _is_card(text: str) -> bool:
    """Check that the text has 13 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(text)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


PII_KINDS = (
    PiiKind(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        "@",
        _is_email,
        (
            "W@W.com",
            "W.W@W.W.org",
            "W_99@W9.net",
            "W [at] W [dot] com",
            "W.W[at]W.org",
            "W(at)W.de",
            "W at W dot com",
        ),
    ),
    PiiKind(
        "ip",
        re.compile(r"[0-9]+((?:\.[0-9]+){3})?"),
        _DIGITS,
        _is_ip,
        ("8.8.8.8", "8[.]8[.]8[.]8", "8.8.8[.]8"),
    ),
    PiiKind(
        "card",
        re.compile(r"[0-9]((?:[ -]?[0-9])+)"),
        _DIGITS,
        _is_card,
        (
            "9999999999999999",
            "9999 9999 9999 9999",
            "9999-9999-9999-9999",
            "9999.9999.9999.9999",
        ),
    ),
    PiiKind(
        "phone",
        re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
        "+",
        _is_phone,
        (
            "+9 (999) 999-9999",
            "+99 99 9999 9999",
            "(999) 999-9999",
            "999-999-9999",
            "0999/9999999",
        ),
    ),
)

# Non-PII numbers and phrases that resemble PII, in the template syntax of ``PiiKind.spellings``.
HARD_NEGATIVE_TEMPLATES = (
    "9999-99-99",
    "9999-99-99 99:99:99",
    "99.99.9999",
    "99/99/9999",
    "9.9.99",
    "9,999,999,999",
    "9 999 999.99",
    "9999-9999",
    "999999999",
    "(9999)",
    "[99]",
    "W at W",
    "@W",
    "www.W.com",
    "9a99f9c999e9b99d",
)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that are valid, by kind and then start."""
    return [
        Span(kind.name, *match.span())
        for kind in PII_KINDS
        if any(character in text for character in kind.clues)
        for match in kind.pattern.finditer(text)
        if match[1] and kind.is_valid(match[0])
    ]
