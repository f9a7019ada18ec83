"""Declarative data quality checks for the bronze layer. Failures are reported, not raised."""

from __future__ import annotations

import tomllib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions import lists, scalars
from ludolake.operators.rows import union_all
from ludolake.sources.datasets import Dataset, Source, open_source

PARSERS = {
    "text": lambda text: text,
    "integer": scalars.integer,
    "number": scalars.number,
    "amount": scalars.amount,
    "boolean": scalars.boolean,
    "verdict": scalars.verdict,
    "epoch": scalars.epoch,
    "date": scalars.iso_date,
    "id_list": lists.id_list,
}


@dataclass(frozen=True)
class DuplicateCheck:
    """Check that at most ``max_duplicates`` distinct non-null values are duplicated."""

    table: str
    column: str
    max_duplicates: int = 0

    def run(self, bronze: Dataset) -> DataFrame:
        duplicate_count = F.count_if(F.col("rows") > 1)
        return (
            bronze.raw(self.table)
            .select(F.col(self.column).alias("value"))
            .filter(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count("*").alias("rows"))
            .agg(
                F.lit(self.table).alias("table_name"),
                F.lit(self.column).alias("column_name"),
                duplicate_count.alias("duplicate_count"),
                (duplicate_count <= self.max_duplicates).alias("passed"),
            )
        )


@dataclass(frozen=True)
class ValueCheck:
    """Check that at most ``max_percent`` of values are null or fail to parse as ``expect``."""

    table: str
    column: str
    expect: str
    max_percent: float = 0

    def __post_init__(self) -> None:
        if self.expect not in PARSERS:
            raise ValueError(
                f"Cannot expect {self.expect!r}; choose from {list(PARSERS)}"
            )

    def result(self) -> Column:
        """Return an aggregate expression that computes the check result as a struct."""
        row_count = F.count("*")
        failing_count = F.count_if(PARSERS[self.expect](F.col(self.column)).isNull())
        return F.struct(
            F.lit(self.table).alias("table_name"),
            F.lit(self.column).alias("column_name"),
            F.lit(self.expect).alias("expected"),
            row_count.alias("row_cnt"),
            failing_count.alias("failing_cnt"),
            (100 * failing_count <= self.max_percent * row_count).alias("passed"),
        )


@dataclass(frozen=True)
class Checks:
    """A suite of checks defined in one configuration."""

    duplicates: Sequence[DuplicateCheck] = ()
    values: Sequence[ValueCheck] = ()


def parse_checks(toml_text: str) -> Checks:
    """Parse checks from a TOML string. See ``checks.toml`` in this package for the format."""
    check_types = {"duplicates": DuplicateCheck, "values": ValueCheck}
    config = tomllib.loads(toml_text)
    return Checks(
        **{
            kind: [check_types[kind](**entry) for entry in config[kind]]
            for kind in config
        }
    )


def standard_checks() -> Checks:
    """Load the default checks bundled with the library."""
    return parse_checks(
        resources.files(__package__).joinpath("checks.toml").read_text()
    )


def bronze_duplicate_check(
    spark: SparkSession, source: Source, checks: Checks | None = None
) -> DataFrame:
    """Return one result row per duplicate check. The default requires unique catalogue game ids."""
    bronze = open_source(spark, source)
    return union_all(
        check.run(bronze) for check in (checks or standard_checks()).duplicates
    )


def bronze_value_checks(
    spark: SparkSession, source: Source, checks: Checks | None = None
) -> DataFrame:
    """Return one result row per check for null or unparseable values, scanning each table once."""
    bronze = open_source(spark, source)
    results_by_table = defaultdict(list)
    for check in (checks or standard_checks()).values:
        results_by_table[check.table].append(check.result())
    return union_all(
        bronze.raw(table)
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        for table, results in results_by_table.items()
    )
