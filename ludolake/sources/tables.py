"""Catalog schemas and tables, with writes that leave the table unchanged on failure."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludolake.sources.storage import StoragePath

SESSION_CATALOG = "spark_catalog"
COMPRESSION = "snappy"

_VERSION_DIR_PATTERN = re.compile(r"edition-(\d{6})")
_DEFINITION_FILE = "_table.json"
_LOADS_FOLDER = "_loads"

PartitionValue = int | date


def quote_identifier(*parts: str) -> str:
    """Escape and backtick-quote each part, and join them into a qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Return an escaped SQL string literal, for clauses that don't accept bound parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_script(spark: SparkSession, script: str, **parameters: object) -> None:
    """Run SQL statements in order. Each ends with a semicolon and may use ``:name`` parameters."""
    spark.sql(f"BEGIN\n{script}\nEND", args=parameters).collect()


@dataclass(frozen=True)
class Namespace:
    """A catalog schema and its storage location, which has one subdirectory per table."""

    spark: SparkSession
    name: str
    location: str
    catalog: str = SESSION_CATALOG

    @property
    def identifier(self) -> str:
        return quote_identifier(self.catalog, self.name)

    @property
    def folder(self) -> StoragePath:
        return StoragePath(self.spark, self.location)

    @property
    def holds_files(self) -> bool:
        """Whether the catalog is file-based. JDBC catalogs accept no file format or location."""
        catalog_class = self.spark.conf.get(f"spark.sql.catalog.{self.catalog}", "")
        return not catalog_class.endswith("JDBCTableCatalog")

    def create(self) -> None:
        """Create the schema at its location if it does not exist."""
        self.spark.sql(self._declaration())

    def create_tables(self, schemas: Mapping[str, StructType]) -> None:
        """Create the schema and the given tables in one SQL script, skipping any that exist."""
        missing = [table for table in map(self.table, schemas) if not table.exists()]
        statements = [
            self._declaration(),
            *(t.prepare(schemas[t.name]) for t in missing),
        ]
        run_script(self.spark, "".join(f"{statement};\n" for statement in statements))

    def table(self, name: str, partition_by: str | None = None) -> Table:
        table_class = ParquetTable if self.catalog == SESSION_CATALOG else Table
        return table_class(self, name, partition_by)

    def superseded_folders(self) -> list[str]:
        """List every table's superseded version directories, for a retention policy to expire."""
        tables = [ParquetTable(self, name) for name in self.folder.names()]
        return [folder for table in tables for folder in table.superseded_folders()]

    def _declaration(self) -> str:
        location = quote_literal(self.folder.qualified())
        return f"CREATE SCHEMA IF NOT EXISTS {self.identifier} LOCATION {location}"


class Table:
    """A catalog table whose table format provides atomic commits.

    Writes match columns by name and fill missing columns with nulls.
    """

    def __init__(
        self, namespace: Namespace, name: str, partition_by: str | None = None
    ):
        self.spark = namespace.spark
        self.namespace = namespace
        self.name = name
        self.partition_by = partition_by
        self.identifier = f"{namespace.identifier}.{quote_identifier(name)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def require(self) -> None:
        if not self.exists():
            raise LookupError(f"Table {self.identifier} does not exist")

    def read(self) -> DataFrame:
        return self.spark.table(self.identifier)

    def create(self, schema: StructType) -> None:
        """Create the namespace and the table, with any column comments, if they do not exist."""
        if not self.exists():
            self.namespace.create()
            self.spark.sql(self.prepare(schema))

    def prepare(self, schema: StructType) -> str:
        """Prepare storage for a new table and return its CREATE TABLE statement."""
        storage_clause = (
            f"USING parquet LOCATION {quote_literal(self._folder.qualified())}"
        )
        return self._declaration(
            schema, storage_clause if self.namespace.holds_files else ""
        )

    def is_view(self) -> bool:
        return (
            self.exists()
            and self.spark.catalog.getTable(self.identifier).tableType == "VIEW"
        )

    def drop(self) -> None:
        self._unregister()

    def show(
        self, backing: Table, query: str, columns: StructType | None = None
    ) -> None:
        """Register this name as a view over ``backing``, a table in the same namespace.

        ``query`` refers to the backing table as ``{table}``. Column comments come from ``columns``.
        """
        self._register_view(backing.name, _view_body(query, columns))

    def load(
        self, rows: DataFrame, schema: StructType, *, append: bool = False
    ) -> None:
        """Create the table if it does not exist, then append to it or overwrite it.

        Overwriting also resets the table to ``schema`` if its columns differ.
        """
        self.create(schema)
        if append:
            self.append(rows)
        elif self.read().columns == schema.names and not self.is_view():
            self.overwrite(rows)
        else:
            self.replace(rows.to(schema))

    def append(self, rows: DataFrame) -> None:
        self._conform(rows).writeTo(self.identifier).append()

    def append_once(self, rows: DataFrame, load_id: str) -> None:
        """Append rows idempotently, keyed by ``load_id``. An interrupted load can be retried."""
        load_dir = self._folder / _LOADS_FOLDER / load_id
        if (load_dir / "finished").exists():
            return
        row_count = str(self.read().count())
        if not (load_dir / "size_before").exists():
            (load_dir / "size_before").create_file(row_count)
        if (load_dir / "size_before").read_bytes().decode() == row_count:
            self.append(rows)
        (load_dir / "finished").create_file()

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows, keeping the table's schema and comments."""
        self._conform(rows).writeTo(self.identifier).overwrite(F.lit(True))

    def replace(self, rows: DataFrame) -> None:
        """Create the table from ``rows``, or replace both its schema and its data."""
        self.namespace.create()
        writer = rows.writeTo(self.identifier)
        if self.namespace.holds_files:
            writer = writer.using("parquet").tableProperty(
                "location", self._folder.qualified()
            )
        if self.is_view():
            self._unregister()
        if self.partition_by:
            writer = writer.partitionedBy(self.partition_by)
        writer.createOrReplace()

    def replace_partitions(
        self, rows: DataFrame, values: Sequence[PartitionValue]
    ) -> None:
        """Overwrite the given partitions with the matching rows, leaving the others unchanged."""
        predicate = F.col(self.partition_by).isin(*values)
        self._conform(rows).filter(predicate).writeTo(self.identifier).overwrite(
            predicate
        )

    def partitions(self) -> list[str]:
        """Return the table's partition values as strings."""
        values_df = (
            self.read().select(F.col(self.partition_by).cast("string")).distinct()
        )
        return [value for (value,) in values_df.collect()]

    def purge_superseded(self) -> list[str]:
        """Delete superseded files written by this run and return directories left to clean up.

        The base implementation deletes nothing and returns the table directory, if there is one.
        """
        return [self._folder.uri] if self.namespace.holds_files else []

    @property
    def _folder(self) -> StoragePath:
        return self.namespace.folder / self.name

    def _unregister(self) -> None:
        self.spark.sql(
            f"DROP {'VIEW' if self.is_view() else 'TABLE'} IF EXISTS {self.identifier}"
        )

    def _register_view(self, backing: str, body: str) -> None:
        body = body.replace("{table}", self.namespace.table(backing).identifier)
        if not self.is_view():
            self._unregister()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.identifier} {body}")

    def _declaration(self, schema: StructType, storage_clause: str) -> str:
        partition_clause = (
            f"PARTITIONED BY ({quote_identifier(self.partition_by)})"
            if self.partition_by
            else ""
        )
        return f"CREATE TABLE IF NOT EXISTS {self.identifier} ({schema.toDDL()}) {storage_clause} {partition_clause}"

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` with the table's column order, types and comments."""
        return rows.to(self.read().schema)


class ParquetTable(Table):
    """A plain Parquet table in the session catalog.

    Spark truncates such a table before overwriting it, so a failed job would lose the old data.
    Instead, each full write goes to a new version directory (``edition-NNNNNN``), and the table
    location is switched once the write completes. Older versions are retained for in-flight
    readers. A metadata-only version records that the table was dropped or replaced by a view.
    """

    def prepare(self, schema: StructType) -> str:
        version_dir = self._next_edition()
        self._mark_complete(version_dir, schema)
        return self._declaration_at(version_dir, schema)

    def append(self, rows: DataFrame) -> None:
        self._conform(rows).write.insertInto(self.identifier)
        self.spark.catalog.refreshTable(self.identifier)

    def append_once(self, rows: DataFrame, load_id: str) -> None:
        """Append idempotently by staging files, then moving them in with a ``load_id`` prefix."""
        load_dir = self._folder / _LOADS_FOLDER / load_id
        version_dir = self._newest_edition()
        partition_by = _read_table_definition(version_dir)["partition_by"]
        if not (load_dir / "written").exists():
            attempt = f"attempt-{len(load_dir.names()) + 1}"
            self._conform(rows).write.parquet(
                (load_dir / attempt).uri,
                partitionBy=partition_by,
                compression=COMPRESSION,
            )
            (load_dir / "written").create_file(attempt)
        for file, _ in (
            load_dir / (load_dir / "written").read_bytes().decode()
        ).data_files():
            *_, partition, name = file.split("/")
            target_dir = version_dir / partition if partition_by else version_dir
            StoragePath(self.spark, file).move_to(target_dir / f"{load_id}-{name}")
        if partition_by:
            self.spark.catalog.recoverPartitions(self.identifier)
        self.spark.catalog.refreshTable(self.identifier)

    def overwrite(self, rows: DataFrame) -> None:
        if current_dir := self._newest_edition():
            self.partition_by = _read_table_definition(current_dir).get("partition_by")
        self.replace(self._conform(rows))

    def replace(self, rows: DataFrame) -> None:
        current_dir = self._newest_edition()
        new_dir = self._write_edition(rows)
        same_definition = current_dir and _read_table_definition(
            current_dir
        ) == _read_table_definition(new_dir)
        # The catalog stores a location per partition, so partitioned tables must be re-registered.
        if same_definition and not self.partition_by and self.exists():
            location = quote_literal(new_dir.qualified())
            self.spark.sql(f"ALTER TABLE {self.identifier} SET LOCATION {location}")
        else:
            self._unregister()
            self.attach()

    def drop(self) -> None:
        if self._newest_edition():
            (self._next_edition() / _DEFINITION_FILE).create_file(
                json.dumps({"dropped": True})
            )
        self._unregister()

    def show(
        self, backing: Table, query: str, columns: StructType | None = None
    ) -> None:
        view_definition = {"backing": backing.name, "body": _view_body(query, columns)}
        current_dir = self._newest_edition()
        if not current_dir or _read_table_definition(current_dir) != view_definition:
            (self._next_edition() / _DEFINITION_FILE).create_file(
                json.dumps(view_definition)
            )
        self._register_view(**view_definition)

    def replace_partitions(
        self, rows: DataFrame, values: Sequence[PartitionValue]
    ) -> None:
        rows = self._conform(rows).filter(F.col(self.partition_by).isin(*values))
        version_dir = self._newest_edition()
        folders = {
            str(value): version_dir / f"{self.partition_by}={value}" for value in values
        }
        old_files = {
            value: names
            for value, folder in folders.items()
            if (names := folder.names())
        }
        # Dynamic partition overwrite stages the new files and swaps them in on job commit.
        # It skips partitions that receive no rows, so those must be truncated separately.
        rows.write.insertInto(self.identifier, overwrite=True)
        empty_query = (
            f"SELECT {', '.join(['NULL'] * (len(rows.columns) - 1))} WHERE false"
        )
        for value in [
            value for value in old_files if folders[value].names() == old_files[value]
        ]:
            spec = f"{quote_identifier(self.partition_by)} = {quote_literal(value)}"
            self.spark.sql(
                f"INSERT OVERWRITE {self.identifier} PARTITION ({spec}) {empty_query}"
            )
        self.spark.catalog.refreshTable(self.identifier)

    def partitions(self) -> list[str]:
        partition_specs = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return [spec.partition("=")[2] for (spec,) in partition_specs]

    def attach(self) -> None:
        """Register the latest committed version, if any, unless the table is in the catalog."""
        version_dir = self._newest_edition()
        if version_dir is None or self.exists():
            return
        definition = _read_table_definition(version_dir)
        if "backing" in definition:
            backing = ParquetTable(self.namespace, definition["backing"])
            backing.attach()
            if backing.exists():
                self._register_view(**definition)
        if "schema" not in definition:
            return
        self.partition_by = definition["partition_by"]
        self.namespace.create()
        self.spark.sql(
            self._declaration_at(version_dir, StructType.fromJson(definition["schema"]))
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.identifier)

    def superseded_folders(self) -> list[str]:
        """List version directories older than the current one, for a retention policy to expire."""
        current_dir = self._newest_edition()
        return [
            path.uri
            for path in self._editions()
            if current_dir and path.uri < current_dir.uri
        ]

    def purge_superseded(self) -> list[str]:
        folders = [
            StoragePath(self.spark, folder) for folder in self.superseded_folders()
        ]
        return [
            path.uri
            for path in folders
            if not path.delete_if_own() and any(path.data_files())
        ]

    def _declaration_at(self, version_dir: StoragePath, schema: StructType) -> str:
        storage_clause = (
            f"USING parquet LOCATION {quote_literal(version_dir.qualified())} "
            f"OPTIONS (compression '{COMPRESSION}', partitionOverwriteMode 'dynamic')"
        )
        return self._declaration(schema, storage_clause)

    def _write_edition(self, rows: DataFrame) -> StoragePath:
        version_dir = self._next_edition()
        rows.write.parquet(
            version_dir.uri, partitionBy=self.partition_by, compression=COMPRESSION
        )
        self._mark_complete(version_dir, rows.schema)
        return version_dir

    def _mark_complete(self, version_dir: StoragePath, schema: StructType) -> None:
        definition = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": self.partition_by,
        }
        (version_dir / _DEFINITION_FILE).create_file(json.dumps(definition))

    def _editions(self) -> list[StoragePath]:
        folder = self._folder
        return [
            folder / name
            for name in folder.names()
            if _VERSION_DIR_PATTERN.fullmatch(name)
        ]

    def _newest_edition(self) -> StoragePath | None:
        newest_first = reversed(self._editions())
        return next(
            (path for path in newest_first if (path / _DEFINITION_FILE).exists()), None
        )

    def _next_edition(self) -> StoragePath:
        folder = self._folder
        versions = [
            int(match[1])
            for name in folder.names()
            if (match := _VERSION_DIR_PATTERN.fullmatch(name))
        ]
        return (folder / f"edition-{max(versions, default=0) + 1:06d}").claim()


def _view_body(query: str, columns: StructType | None) -> str:
    column_defs = [
        f"{quote_identifier(field.name)} COMMENT {quote_literal(field.metadata['comment'])}"
        for field in columns or ()
    ]
    return f"({', '.join(column_defs)}) AS {query}" if column_defs else f"AS {query}"


def _read_table_definition(version_dir: StoragePath) -> dict:
    return json.loads((version_dir / _DEFINITION_FILE).read_bytes())
