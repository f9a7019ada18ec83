"""DuckDB equivalents of the text parsers, used in the reference queries for tests."""

_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_JSON_SCALAR = r"""("([^"\\]|\\.)*"|-?[0-9][0-9.eE+-]*|true|false|null)"""
_QUOTED_ITEM = r"""(''([^''\\]|\\.)*''|"([^"\\]|\\.)*")"""


def trim(text: str) -> str:
    return f"trim({text}, {_WHITESPACE})"


def name_key(text: str) -> str:
    return f"lower(trim(regexp_replace({text}, '[[:space:]]+', ' ', 'g'), ' '))"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({trim(text)}, '{pattern}') "
        f"THEN try_cast({trim(text)} AS {sql_type}) END)"
    )


def integer(text: str, sql_type: str = "BIGINT") -> str:
    return _cast_if_matches(text, "[+-]?[0-9]+", sql_type)


def number(text: str) -> str:
    value = _cast_if_matches(
        text, "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"
    )
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def amount(text: str) -> str:
    return number(f"replace({text}, ',', '')")


def boolean(text: str) -> str:
    normalized = f"lower({trim(text)})"
    return (
        f"(CASE WHEN {normalized} IN ('true', 't', '1') THEN true "
        f"WHEN {normalized} IN ('false', 'f', '0') THEN false END)"
    )


def epoch(text: str) -> str:
    value = integer(text)
    return f"(CASE WHEN {value} BETWEEN -62135596800 AND 253402300799 THEN {value} END)"


def epoch_to_utc_date(seconds: str) -> str:
    return f"(DATE '1970-01-01' + floor({seconds} / 86400)::INTEGER)"


def iso_date(text: str) -> str:
    value = _cast_if_matches(text, "[0-9]{4}-[0-9][0-9]?-[0-9][0-9]?", "DATE")
    return f"(CASE WHEN year({value}) > 0 THEN {value} END)"


def parse_store_date(text: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9][0-9]? [A-Za-z]{{3}}, [0-9]{{4}}') "
        f"AND {text} NOT LIKE '%0000' THEN try_strptime({text}, '%d %b, %Y')::DATE END)"
    )


def month_start(date_expr: str) -> str:
    return f"date_trunc('month', {date_expr})::DATE"


def is_json_list(text: str) -> str:
    pattern = rf"\s*\[\s*({_JSON_SCALAR}\s*(,\s*{_JSON_SCALAR}\s*)*)?\]\s*"
    return f"(regexp_full_match({text}, '{pattern}') AND json_valid({text}))"


def parse_json_list(text: str) -> str:
    return (
        f"(CASE WHEN {is_json_list(text)} THEN json_extract_string({text}, '$[*]') END)"
    )


def to_double_quotes(text: str) -> str:
    return f"""replace({text}, '''', '"')"""


def parse_json_or_single_quoted_list(text: str) -> str:
    text = trim(text)
    return parse_json_list(
        f"""if(starts_with({text}, '["'), {text}, {to_double_quotes(text)})"""
    )


def parse_quoted_list(text: str) -> str:
    space = "[[:space:]]*"
    pattern = rf"(?s){space}\[{space}({_QUOTED_ITEM}{space}(,{space}{_QUOTED_ITEM}{space})*)?\]{space}"
    unquoted = trim(r"regexp_replace(quoted[2:-2], '(?s)\\(.)', '\1', 'g')")
    return (
        f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN list_transform("
        f"regexp_extract_all({text}, '(?s){_QUOTED_ITEM}'), lambda quoted: {unquoted}) END)"
    )
