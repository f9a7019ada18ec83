"""Job input sources: a folder of raw Parquet exports or the persisted layers of a lakehouse."""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ludolake.cleaning import SILVER_RULES
from ludolake.schemas import raw_schema


class Dataset(Protocol):
    """Interface for reading the raw and cleaned versions of the store's tables."""

    def raw(self, table: str) -> DataFrame: ...

    def cleaned(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetExports:
    """A folder with one ``<table>.parquet`` file or folder per table, cleaned on read."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        return self.spark.read.schema(raw_schema(table)).parquet(self.path(table))

    def cleaned(self, table: str) -> DataFrame:
        """Apply the silver cleaning rules, skipping rows that would fail the silver load."""
        return SILVER_RULES[table].clean(self.raw(table), on_unreadable="skip")


Source = str | os.PathLike | Dataset


def open_source(spark: SparkSession, source: Source) -> Dataset:
    """Wrap a path in ``ParquetExports``, or return any other source unchanged."""
    if isinstance(source, str | os.PathLike):
        return ParquetExports(spark, os.fspath(source))
    return source
