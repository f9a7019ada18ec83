"""Trimming, name normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, LF, VT, FF and CR: the same six characters as \s in a Java regex.
WHITESPACE = " \t\n\x0b\f\r"


def trim(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; Spark's built-in trim removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def folded(text: Column | str) -> Column:
    """Trim and lowercase the text, preserving internal whitespace."""
    return F.lower(trim(text))


def name_key(name: Column | str) -> Column:
    """Normalize a game name into a join key: collapse whitespace, trim and lowercase."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase runs of Unicode letters, preserving order."""
    # Find token boundaries first: lowercasing can expand a letter into a letter and combining mark.
    normalized = F.lower(F.regexp_replace(text, r"\P{L}+", " "))
    return F.array_remove(F.split(normalized, " "), "")


def arrival_order() -> list[Column]:
    """Return sort keys that order ``row_id`` numerically, regardless of its length."""
    return [F.length("row_id"), F.col("row_id")]
