"""Read from and write to relational databases over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from ludolake.session import is_local_mode

FETCH_SIZE = 10_000
DEFAULT_CONNECTIONS = 4
UPLOAD_ATTEMPTS = 3

_CATALOG_SETTING = "spark.sql.catalog.{name}"
_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"

# Per-dialect SQL that hashes a row's string columns to a non-negative integer.
_ROW_HASHES = {
    "postgresql": "ABS(CAST(hashtext(concat_ws(',', {columns})) AS BIGINT))",
    "mysql": "CRC32(CONCAT_WS(',', {columns}))",
    "clickhouse": "cityHash64(toString(tuple({columns})))",
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL with credentials and additional Spark JDBC data source options."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_catalog(cls, spark: SparkSession, name: str) -> Database:
        """Build a ``Database`` from the ``spark.sql.catalog.<name>.*`` settings."""
        prefix = _CATALOG_SETTING.format(name=name) + "."
        options = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise LookupError(f"No database is configured under {prefix}url")
        return cls(
            options.pop("url"),
            options.pop("user", None),
            options.pop("password", None),
            options,
        )

    @classmethod
    def in_process(cls, spark: SparkSession) -> Database:
        """Create an empty, embedded in-memory Derby database for testing. No port is opened."""
        if not is_local_mode(spark):
            raise RuntimeError(
                "Executors cannot reach an in-process database; name a real one"
            )
        # Derby would otherwise write its log into the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true",
            options={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
        )

    def register_catalog(self, spark: SparkSession, name: str) -> None:
        """Register a JDBC catalog so Spark SQL can query tables as ``<name>.<schema>.<table>``."""
        config_key = _CATALOG_SETTING.format(name=name)
        spark.conf.set(config_key, _CATALOG_CLASS)
        for key, value in {"url": self.url, **self._properties()}.items():
            spark.conf.set(f"{config_key}.{key}", value)

    def read(
        self,
        spark: SparkSession,
        table: str,
        *,
        connections: int = DEFAULT_CONNECTIONS,
        predicates: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table over parallel connections, preserving its source schema.

        Raw tables have no numeric key for range partitioning, so rows are hash-partitioned on all
        string columns, which avoids skew from frequent values. Each connection runs a full table
        scan. To use an index instead, pass ``predicates`` that together match every row exactly
        once.
        """
        properties = self._properties()
        if predicates is None:
            table_df = spark.read.jdbc(self.url, table, properties=properties)
            string_columns = [
                f.name for f in table_df.schema if isinstance(f.dataType, StringType)
            ]
            if connections == 1 or not string_columns:
                return table_df
            predicates = self.hash_predicates(string_columns, connections)
        return spark.read.jdbc(
            self.url, table, predicates=list(predicates), properties=properties
        )

    def hash_predicates(self, columns: Sequence[str], num_partitions: int) -> list[str]:
        """Build partition predicates in the database's dialect. Each row matches exactly one."""
        quoted_columns = [self._quoted(column) for column in columns]
        if self._dialect in _ROW_HASHES:
            row_hash = _ROW_HASHES[self._dialect].format(
                columns=", ".join(quoted_columns)
            )
        else:
            row_hash = " + ".join(
                f"COALESCE(LENGTH({name}), 0)" for name in quoted_columns
            )
        return [
            f"MOD({row_hash}, {num_partitions}) = {bucket}"
            for bucket in range(num_partitions)
        ]

    def replace_rows(
        self, df: DataFrame, table: str, *, connections: int = DEFAULT_CONNECTIONS
    ) -> None:
        """Create the table if needed and replace its rows with ``df`` in a single transaction.

        Executors write to a staging table first, so readers never see a partial load. If an
        executor is lost just after committing, its rows are written twice. A row count check on
        the staging table detects this and retries the upload. ``df`` is evaluated more than once.
        """
        spark = df.sparkSession
        expected_count = df.count()
        columns = ", ".join(map(self._quoted, df.columns))
        self.append_rows(df.limit(0), table)
        for _ in range(UPLOAD_ATTEMPTS):
            staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
            self.append_rows(df.limit(0), staging_table)
            try:
                self.append_rows(df, staging_table, connections=connections)
                if self._count(spark, staging_table) == expected_count:
                    self._transact(
                        spark,
                        f"DELETE FROM {table} WHERE 1 = 1",
                        f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
                    )
                    return
            finally:
                self._transact(spark, f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"No upload for {table} held exactly {expected_count} rows; it is unchanged"
        )

    def append_rows(
        self, df: DataFrame, table: str, *, connections: int = DEFAULT_CONNECTIONS
    ) -> None:
        """Append ``df`` to the table, creating the table if needed."""
        properties = {"numPartitions": str(connections), **self._properties()}
        df.write.jdbc(self.url, table, "append", properties)

    @property
    def _dialect(self) -> str:
        return self.url.split(":")[1]

    def _quoted(self, column: str) -> str:
        quote_char = "`" if self._dialect == "mysql" else '"'
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def _count(self, spark: SparkSession, table: str) -> int:
        query = f"(SELECT COUNT(*) AS row_cnt FROM {table}) counted"
        return spark.read.jdbc(self.url, query, properties=self._properties()).first()[
            0
        ]

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements in one transaction, which Spark's JDBC source does not support."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self._properties())
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _properties(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {
            "fetchsize": str(FETCH_SIZE),
            "batchsize": str(FETCH_SIZE),
            **{key: value for key, value in credentials.items() if value is not None},
            **self.options,
        }
