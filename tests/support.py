"""Helpers for building small tables and for comparing results with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ludolake.schemas import FEED_SCHEMAS, RAW_TABLES, raw_schema
from ludolake.sources.batch_tables import BatchTable

ALL_TABLES = (*RAW_TABLES, *FEED_SCHEMAS)

Rows = Iterable[Mapping[str, object]]


def arrow_table(table: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(raw_schema(table)))


def make_raw_df(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    """Build a DataFrame with the table's raw schema, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(table, rows), raw_schema(table))


def write_exports(export_dir: Path, **tables: Rows) -> str:
    """Write raw Parquet exports to a directory. Omitted tables are written empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            arrow_table(table, tables.get(table, ())), export_dir / f"{table}.parquet"
        )
    return str(export_dir)


def run_sql(sql: str, export_dir: str) -> list[dict]:
    """Run DuckDB SQL over a directory of exports."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{export_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_records(data: DataFrame | pa.Table | list[dict]) -> list[dict]:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    return data.to_pylist() if isinstance(data, pa.Table) else data


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_records(df)),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _sort_key(row: dict) -> tuple:
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_floats), [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return type(a) is type(b) and a == b


def diff_rows(actual, expected) -> str | None:
    """Describe the first mismatch, if any, ignoring row order and float rounding error."""
    actual, expected = (
        sorted(collect_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    count_message = f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if list(actual_row) != list(expected_row) or not all(
            map(_values_match, actual_row.values(), expected_row.values())
        ):
            return f"{count_message}; got {actual_row}, expected {expected_row}"
    return None if len(actual) == len(expected) else count_message


def assert_same_rows(actual, expected) -> None:
    diff = diff_rows(actual, expected)
    assert diff is None, diff


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def snapshot_parquet_files(directory: str | Path) -> dict[Path, tuple[int, bytes]]:
    """Return the modification time and contents of every Parquet file under a directory."""
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


@contextmanager
def stop_before_writing(table: str) -> Iterator[None]:
    """Inject a failure just before a batch write to ``table`` and expect the enclosed load to raise."""
    original_write = BatchTable.write

    def write_or_fail(self: BatchTable, batch_no: int, df: DataFrame) -> None:
        if self.table.name == table:
            raise InterruptedError(f"stopped before {table}")
        original_write(self, batch_no, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(BatchTable, "write", write_or_fail)
        yield
