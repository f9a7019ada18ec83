"""Strict parsers from raw strings to typed values.

Spark's casts are lenient: they accept ``yes`` as a boolean, ``2024`` as a date and ``1f`` as a
number. Each parser here validates the format first and returns null for invalid input. None raises,
and none depends on the session's time zone or ANSI mode.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# The first second of the year 1 and the last second of the year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_INTEGER = r"[+-]?\d++"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_YEAR = r"(?!0000)\d{4}"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+(?:{pattern})\s*+\z")


def _matches_integer(text: Column) -> Column:
    # Fast path: most counts are one character, which the cast only accepts if it is a digit.
    return (F.octet_length(text) == 1) | _matches_pattern(text, _INTEGER)


def integer(
    text: Column, at_least: int | None = None, at_most: int | None = None
) -> Column:
    """Parse a 64-bit integer within optional bounds. ``12.0`` and ``1,204`` are rejected."""
    value = text.try_cast("bigint")
    is_valid = _matches_integer(text)
    if at_least is not None:
        is_valid &= value >= at_least
    if at_most is not None:
        is_valid &= value <= at_most
    return F.when(is_valid, value)


def small_integer(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return F.when(_matches_integer(text), text.try_cast("int"))


def number(text: Column) -> Column:
    """Parse a finite double with optional sign, fraction and exponent."""
    value = text.try_cast("double")
    return F.when(
        _matches_pattern(text, _NUMBER) & (F.abs(value) <= sys.float_info.max), value
    )


def amount(text: Column) -> Column:
    """Parse a number with optional thousands separators, like ``1,199.00``."""
    return number(F.replace(text, F.lit(",")))


def boolean(text: Column) -> Column:
    """Parse ``true``/``t``/``1`` as true and ``false``/``f``/``0`` as false, ignoring case."""
    # Fast path: nearly every value is exactly "True" or "False", which needs no regex match.
    return (
        F.when(text == "True", True)
        .when(text == "False", False)
        .when(_matches_pattern(text, "(?i)true|t|1"), True)
        .when(_matches_pattern(text, "(?i)false|f|0"), False)
    )


def verdict(text: Column) -> Column:
    """``Recommended`` against ``Not Recommended``, in any case."""
    return F.when(_matches_pattern(text, "(?i)recommended"), True).when(
        _matches_pattern(text, "(?i)not recommended"), False
    )


def epoch(text: Column) -> Column:
    """Parse integer Unix epoch seconds within the years 1 to 9999."""
    return integer(text, MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_utc_date(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def epoch_day(text: Column) -> Column:
    """Parse a string of Unix epoch seconds into a UTC date."""
    return epoch_to_utc_date(epoch(text))


def iso_date(text: Column) -> Column:
    """Parse a valid year-month-day date with no time or other suffix."""
    return F.when(
        _matches_pattern(text, rf"{_YEAR}-\d\d?-\d\d?"), text.try_cast("date")
    )


def store_date(text: Column) -> Column:
    """Parse a valid date formatted exactly like ``7 Mar, 2021``. The month is case-insensitive."""
    matches_format = text.rlike(rf"\A\d\d? (?i:{'|'.join(MONTHS)}), {_YEAR}\z")
    return F.when(matches_format, F.try_to_date(text, "d MMM, yyyy"))


def hash_bucket(text: Column, num_buckets: int) -> Column:
    """Return a stable zero-based bucket: the CRC-32 of the UTF-8 bytes modulo ``num_buckets``."""
    return (F.crc32(text.cast("binary")) % num_buckets).cast("int")
