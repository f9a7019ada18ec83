"""Parsers for lists serialized as strings. Each returns null for malformed input.

The patterns use possessive quantifiers. Java matches those iteratively rather than recursively,
which avoids backtracking and stack overflows on lists of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.functions.scalars import number, small_integer
from ludolake.functions.text import trim

_JSON_WHITESPACE = r"[ \t\n\r]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_JSON_SCALAR = rf"(?:{_JSON_STRING}|{_JSON_NUMBER}|true|false|null)"
_PLAIN_ID = r"[1-9]\d{0,8}+"
_QUOTED_ITEM = r"""(?s:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""

# Sentinel for an invalid ID, since null is a valid element.
_INVALID_ID = ""


def _is_list_of(text: Column, item: str, space: str = _JSON_WHITESPACE) -> Column:
    items_pattern = rf"{item}{space}(?:,{space}{item}{space})*+"
    return text.rlike(rf"\A{space}\[{space}(?:{items_pattern})?+\]{space}\z")


def json_list(text: Column) -> Column:
    """Parse a strict JSON array of scalars as strings, preserving order, duplicates and nulls."""
    # The parsed array is non-nullable, so filtering for valid lists only evaluates the regex.
    parsed = F.coalesce(F.from_json(text, "array<string>"), F.array())
    return F.when(_is_list_of(text, _JSON_SCALAR), parsed)


def _to_double_quotes(text: Column) -> Column:
    return F.replace(text, F.lit("'"), F.lit('"'))


def single_quoted_list(text: Column) -> Column:
    """Parse a list like ``['RPG', 'Indie']``. Return null if an item contains an apostrophe."""
    return json_list(_to_double_quotes(text))


def json_or_single_quoted_list(text: Column) -> Column:
    """Parse the text as JSON if it starts with ``["``, otherwise as a single-quoted list."""
    text = trim(text)
    return json_list(
        F.when(text.startswith('["'), text).otherwise(_to_double_quotes(text))
    )


def _parse_id(token: Column) -> Column:
    value = F.when(
        token.startswith('"'), small_integer(F.get_json_object(token, "$"))
    ).otherwise(F.round(number(token)).try_cast("int"))
    return F.when(token != "null", F.coalesce(value.cast("string"), F.lit(_INVALID_ID)))


def id_list(text: Column) -> Column:
    """Parse a JSON array of 32-bit IDs into normalized decimal strings.

    Quoted integers are accepted, fractions round half away from zero and nulls are preserved.
    """
    ids = F.transform(F.regexp_extract_all(text, F.lit(_JSON_SCALAR), 0), _parse_id)
    # Fast path: lists of plain IDs, by far the most common, are split without per-element parsing.
    plain_ids = F.split(F.replace(F.btrim(text, F.lit("[] ")), F.lit(" ")), ",")
    return F.when(
        _is_list_of(text, _PLAIN_ID, " *+"), F.array_remove(plain_ids, "")
    ).when(
        _is_list_of(text, _JSON_SCALAR) & (F.array_position(ids, _INVALID_ID) == 0), ids
    )


def _unquote(item: Column) -> Column:
    unquoted = F.substring(item, F.lit(2), F.length(item) - 2)
    return trim(F.regexp_replace(unquoted, r"(?s)\\(.)", "$1"))


def quoted_list(text: Column) -> Column:
    """Parse a list of single- or double-quoted items, like ``['RPG', "Hero's Journey"]``.

    A backslash escapes the next character. Items are trimmed and empty ones dropped.
    """
    items = F.transform(F.regexp_extract_all(text, F.lit(_QUOTED_ITEM), 0), _unquote)
    return F.when(_is_list_of(text, _QUOTED_ITEM, r"\s*+"), F.array_remove(items, ""))
