"""Test the string parsers on valid, edge-case and malformed input. All inputs are synthetic."""

import json
import zlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from ludolake.functions import lists, scalars, text
from ludolake.operators.rows import literal_rows

CASES = {
    scalars.integer: {
        "12": 12,
        " +007\n": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "12.0", "1,204", "1e3", "٣", "\x001", "\xa01"]
        ),
        **dict.fromkeys(["-", "+", ".", " ", "\x01"]),
    },
    scalars.small_integer: {"2147483647": 2**31 - 1, "2147483648": None},
    scalars.number: {
        "209.0": 209.0,
        "\t-1.5E2 ": -150.0,
        ".5": 0.5,
        **dict.fromkeys(["1f", "1d", "NaN", "Infinity", "1e999", "0x10", "1,2", "."]),
    },
    scalars.amount: {"1,199.00": 1199.0, "$9.99": None},
    scalars.boolean: {
        **dict.fromkeys(["True", "tRUE", " t\x0b", "1"], True),
        **dict.fromkeys(["False", "F", "0\n"], False),
        **dict.fromkeys(["yes", "n", "01", "true1"]),
    },
    scalars.verdict: {
        " RECOMMENDED\n": True,
        "Not Recommended": False,
        "not  recommended": None,
    },
    scalars.epoch_day: {
        "1611381629": date(2021, 1, 23),
        "-1": date(1969, 12, 31),
        "-62135596800": date.min,
        "253402300799": date.max,
        **dict.fromkeys(["253402300800", "-62135596801", "1611381629.0"]),
    },
    scalars.iso_date: {
        " 2024-2-29\t": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024", "2024-10", "2024-10-11 06:14:20", "0000-01-01"]
        ),
    },
    scalars.store_date: {
        "7 Mar, 2021": date(2021, 3, 7),
        "07 dEC, 2020": date(2020, 12, 7),
        **dict.fromkeys(
            ["31 Feb, 2020", "7 March, 2021", " 7 Mar, 2021", "7 Mar, 2021\n"]
        ),
    },
    lists.single_quoted_list: {
        " ['a', 'a', null] ": ["a", "a", None],
        "[]": [],
        "[1, true, '[x]']": ["1", "true", "[x]"],
        r"['café']": ["café"],
        **dict.fromkeys(
            ["[Action]", "[None]", "['Tom's']", "[['a']]", "['a'] x]", "['a',]", "7"]
        ),
    },
    lists.json_or_single_quoted_list: {
        '\x0b["Tom\'s"]': ["Tom's"],
        "['a']": ["a"],
        '[ "Tom\'s"]': None,
    },
    lists.id_list: {
        " [913, 2883,913] ": ["913", "2883", "913"],
        "[ ]": [],
        '[\n"070", 1.5, -2.5, 1e2, null, -0, 2147483647]': (
            ["70", "2", "-3", "100", None, "0", "2147483647"]
        ),
        **dict.fromkeys(['["x", null]', '["1.5"]', "[true]", "[2147483648]"]),
        **dict.fromkeys(["[01]", "[1 2]", "[1"]),
    },
    lists.quoted_list: {
        """ [ 'a, b' ,"Tom's", ' ', 'x\\'y\\\\' ] """: ["a, b", "Tom's", "x'y\\"],
        "[]": [],
        **dict.fromkeys(["['a', None]", "['a',]", "['a'", "['a' 'b']"]),
    },
    text.name_key: {"\t ÉCLAIR \r\n Run\x0c": "éclair run", "a\xa0b": "a\xa0b"},
    text.folded: {"\n Foo \t Bar\x0b": "foo \t bar"},
    text.words: {
        "It's 2GOOD, Ёлка!": ["it", "s", "good", "ёлка"],
        "İz": ["i̇z"],
        "42": [],
    },
}


def evaluate(spark, parser, inputs):
    # The shuffle prevents constant folding, so the test exercises Spark's generated code.
    input_df = literal_rows(
        spark, [(value,) for value in inputs], "value string"
    ).repartition(1)
    records = (
        input_df.select("value", parser(F.col("value")).alias("result"))
        .toArrow()
        .to_pylist()
    )
    return {row["value"]: row["result"] for row in records}


@pytest.mark.parametrize("reader", CASES)
def test_parser_returns_expected_values(spark, reader):
    expected = {**CASES[reader], None: None}
    assert evaluate(spark, reader, expected) == expected


def test_parsers_ignore_time_zone_and_ansi_mode(spark, configure):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.sql.ansi.enabled": "false",
        }
    )
    for parser, expected in CASES.items():
        assert evaluate(spark, parser, expected) == expected


@pytest.mark.parametrize("reader", [lists.json_list, lists.id_list, lists.quoted_list])
def test_parses_long_lists_without_truncation(spark, reader):
    items = [str(number) for number in range(50_000)]
    assert list(evaluate(spark, reader, [json.dumps(items)]).values()) == [items]


def test_hash_bucket_uses_crc32_of_utf8(spark):
    inputs = ["1611381629", "", "é🙂"]
    actual = evaluate(spark, lambda value: scalars.hash_bucket(value, 7), inputs)
    assert actual == {value: zlib.crc32(value.encode()) % 7 for value in inputs}
