"""Parameterized queries that bind table names and values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.rows import union_all
from ludolake.schemas import raw_schema
from ludolake.sources.datasets import ParquetExports
from ludolake.sources.lakehouse import Lakehouse
from ludolake.sources.storage import StoragePath
from ludolake.sources.tables import quote_identifier

COUNTRY_LOOKUP = "SELECT * FROM IDENTIFIER(:table) WHERE country = :country"

# A plain name, one with an accent and an apostrophe, and a SQL injection attempt.
SAMPLE_COUNTRIES = ("Ardovia", "Côte d'Ambrel", "x' OR '1'='1")


def lookup_by_country(
    spark: SparkSession, schema: str, table: str, country: str
) -> DataFrame:
    """Return the table's rows that match ``country`` exactly. Raises if the table does not exist.

    The table identifier and country are bound as parameters to prevent SQL injection.
    """
    return spark.sql(
        COUNTRY_LOOKUP,
        args={"table": quote_identifier(schema, table), "country": country},
    )


def parameterized_lookup(
    spark: SparkSession, folder: str, countries: Sequence[str] = SAMPLE_COUNTRIES
) -> DataFrame:
    """Register the players export as a table and query each country, adding a ``call_no``."""
    players = Lakehouse.scratch(spark).bronze.table("players")
    players.namespace.create()
    path = StoragePath(spark, ParquetExports(spark, folder).path("players")).qualified()
    spark.catalog.createTable(
        players.identifier, path, "parquet", raw_schema("players")
    )
    return union_all(
        lookup_by_country(spark, players.namespace.name, players.name, country).select(
            F.lit(call_no).alias("call_no"), "*"
        )
        for call_no, country in enumerate(countries, start=1)
    )
