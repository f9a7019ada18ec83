"""Compare CSV reads with a character-by-character reference parser. Malformed files are synthetic."""

import random
import re

import pytest

from ludolake.operators.rows import literal_rows
from ludolake.schemas import DELIVERIES, text_schema
from ludolake.sources import csv_exports
from ludolake.sources.deliveries import parse_valid_files, validate_files
from tests.samples import csv_line, delivery
from tests.support import (
    assert_same_rows,
    physical_plan,
    make_raw_df,
    collect_sorted_tuples,
)

SCHEMA = text_schema("abc")
CSV_FRAGMENTS = [
    "a",
    "é",
    "🙂",
    ",",
    '"',
    '""',
    "\n",
    "\r",
    "\r\n",
    "\\",
    " ",
    "\t",
    "#",
    "\x00",
    "null",
]


def reference_parse_csv(content: str) -> list[list[str | None]] | None:
    """Parse all CSV records, or return None if the content ends inside a quoted field."""
    records = []
    record = []
    value = None
    in_quotes = False
    position = 0
    while position < len(content):
        pair = content[position : position + 2]
        char = content[position]
        if in_quotes and pair == '""':
            value, position = value + '"', position + 1
        elif char == '"':
            value, in_quotes = value or "", not in_quotes
        elif not in_quotes and char == ",":
            record, value = [*record, value], None
        elif not in_quotes and char == "\n":
            records = [*records, [*record, value]]
            record = []
            value = None
        elif in_quotes or pair != "\r\n":
            value = (value or "") + char
        position += 1
    if record or value is not None:
        records.append([*record, value])
    return None if in_quotes else records


def edge_case_rows(num_rows: int) -> list[tuple]:
    rng = random.Random(num_rows)

    def generate_value() -> str | None:
        return (
            None
            if rng.random() < 0.2
            else "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 5)))
        )

    return [
        (None, None, None),
        *(
            (generate_value(), generate_value(), generate_value())
            for _ in range(num_rows)
        ),
    ]


def as_records(rows: list[tuple]) -> list[dict]:
    return [dict(zip("abc", row, strict=True)) for row in rows]


def test_delivery_parsing_matches_reference_parser_on_random_text(spark):
    rng = random.Random(5)
    fragments = [
        "a,b\n",
        ",\r\n",
        '"",',
        "x",
        ",",
        '"',
        '""',
        '"a\n,"',
        "\n",
        "\r",
        "\\",
    ]
    contents = [
        "".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(4_000)
    ]
    files = [
        delivery(n, "purchased_games", content) for n, content in enumerate(contents)
    ]

    expected_validations, expected_records = [], []
    for file_id, content in enumerate(contents):
        parsed = reference_parse_csv(content)
        data_rows = list(enumerate((parsed or [])[1:], start=1))
        first_bad_position = next(
            (position for position, record in data_rows if len(record) != 2), None
        )
        status = (
            "wrong_field_count"
            if first_bad_position
            else "ok" if data_rows else "no_records"
        )
        validation = (
            ("unclosed_quote", None, None)
            if parsed is None
            else (status, len(data_rows), first_bad_position)
        )
        expected_validations.append((file_id, "purchased_games", *validation))
        if validation[0] == "ok":
            expected_records += [
                (file_id, position, "purchased_games", record)
                for position, record in data_rows
            ]

    assert len(expected_records) > 500
    assert (
        collect_sorted_tuples(validate_files(make_raw_df(spark, DELIVERIES, files)))
        == expected_validations
    )
    assert (
        collect_sorted_tuples(parse_valid_files(make_raw_df(spark, DELIVERIES, files)))
        == expected_records
    )


def test_unknown_target_takes_precedence_over_other_errors(spark):
    files_df = make_raw_df(spark, DELIVERIES, [delivery(1, "Players", 'h\n"cut')])
    assert collect_sorted_tuples(validate_files(files_df)) == [
        (1, "Players", "unknown_target", None, None)
    ]
    assert parse_valid_files(files_df).isEmpty()


def test_export_round_trips_exactly(spark, tmp_path):
    rows = edge_case_rows(3_000)
    path = str(tmp_path / "export")
    csv_exports.write_export(literal_rows(spark, rows, SCHEMA.toDDL()), path)
    assert_same_rows(csv_exports.read_export(spark, path, SCHEMA), as_records(rows))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("split_bytes", "batch_lines"), [("300", "10000"), ("1g", "7")]
)
def test_reads_external_export_regardless_of_split_and_batch_size(
    spark, tmp_path, configure, line_end, split_bytes, batch_lines
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines,
        }
    )
    rows = [
        *edge_case_rows(200),
        ("spans\nmany splits\n" * 80, "", "x" * 900),
        *edge_case_rows(100),
    ]
    for name, ending in (("first.csv", line_end), ("second.csv", "")):
        header = (None, "long\n" * 90, "c")
        content = line_end.join(map(csv_line, [header, *rows])) + ending
        (tmp_path / name).write_bytes(content.encode())
    assert_same_rows(
        csv_exports.read_export(spark, str(tmp_path), SCHEMA), as_records(rows * 2)
    )


@pytest.mark.parametrize("record", ["1,2", "1,2,3,4", '1,"2,3', '1,2,"x', ""])
def test_malformed_record_fails_the_read(spark, tmp_path, record):
    path = tmp_path / "broken.csv"
    path.write_text(f"a,b,c\n1,2,3\n{record}\n4,5,6\n")
    with pytest.raises(Exception, match="broken.csv"):
        csv_exports.read_export(spark, str(path), SCHEMA).collect()


def test_handles_mixed_line_endings_within_and_across_files(spark, tmp_path):
    (tmp_path / "large.csv").write_bytes(b'a,b,c\n4,5,\r\n1,"x" y,3\n' + b",,\n" * 50)
    (tmp_path / "small.csv").write_bytes(b'a,b,c\r\n7,"two\r\nlines",9\r\n')
    df = csv_exports.read_export(spark, str(tmp_path), SCHEMA).filter("a IS NOT NULL")
    assert collect_sorted_tuples(df) == [
        ("1", "x y", "3"),
        ("4", "5", None),
        ("7", "two\r\nlines", "9"),
    ]


def test_records_within_a_split_are_not_shuffled(spark, tmp_path):
    (tmp_path / "one.csv").write_text('a,b,c\n1,"two\nlines",3\n')
    plan = physical_plan(csv_exports.read_export(spark, str(tmp_path), SCHEMA))
    assert re.search("Exchange|parquet", plan) is None


@pytest.mark.parametrize("content", ["", "a,b,c\n", "a,b,c\r\n"])
def test_export_without_records_is_empty(spark, tmp_path, content):
    (tmp_path / "none.csv").write_bytes(content.encode())
    assert (
        csv_exports.read_export(spark, str(tmp_path / "none.csv"), SCHEMA).collect()
        == []
    )
