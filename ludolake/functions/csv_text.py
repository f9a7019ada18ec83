"""Parse string columns containing CSV in the game store's dialect.

Outside quotes, commas delimit fields and LF or CRLF terminates records. A double quote opens or
closes quoting and is escaped by doubling it inside quotes. An unquoted empty field is null and a
quoted one is an empty string. Backslashes are literal and whitespace is preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+"'
_RECORD = rf'(?!\z)((?:[^"\r\n]++|{_QUOTED}|\r(?!\n))*+)(?:\r?\n|\z)'
_FIELD = rf'((?:[^",]++|{_QUOTED})*+),'


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text has an odd number of double quotes."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1


def count_fields_per_record(content: Column) -> Column:
    """Count the fields in each record of a file, header first. Quotes must be balanced."""
    separators = F.regexp_replace(content, rf'{_QUOTED}|[^",\n]++|\n\z', "")
    return F.transform(
        F.split(separators, "\n"), lambda commas: F.octet_length(commas) + 1
    )


def split_records(content: Column) -> Column:
    """Split a file into records without line terminators, header first. Quotes must be balanced."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 1)


def _parse_field(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        field.contains('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).when(field != "", field)


def split_fields(record: Column) -> Column:
    """Split a record into its parsed field values, preserving order."""
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), 1)
    return F.transform(fields, _parse_field)
