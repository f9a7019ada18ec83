"""External tables over existing Parquet files, which are registered in place and never modified."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame

from ludolake.sources.storage import StoragePath
from ludolake.sources.tables import Namespace, quote_literal

_FOLDER_COLUMN = "source_folder"
_RECORD_PREFIX = "_adopted-"


class ExternalTable:
    """An external table that registers each source folder as a partition of ``<name>_folders``.

    ``<name>`` is a view that exposes only the files' columns. Folder locations are also saved in
    metadata files, so the table can be restored if the catalog does not persist between runs.
    """

    def __init__(self, namespace: Namespace, name: str):
        self._spark = namespace.spark
        self._view = namespace.table(name)
        self._partitions = namespace.table(f"{name}_folders")
        self._home = namespace.folder / name

    def read(self) -> DataFrame:
        return self._view.read()

    def add_folder(self, folder: str) -> None:
        """Register a folder as a partition, creating the table if needed. Idempotent."""
        path = StoragePath(self._spark, folder)
        if not path.is_folder():
            raise NotADirectoryError(folder)
        location = path.qualified()
        source_df = self._spark.read.parquet(location)
        if self._view.exists() and dict(source_df.dtypes) != dict(self.read().dtypes):
            raise ValueError(
                f"{folder} has the columns {source_df.dtypes}, not {self.read().dtypes}"
            )
        metadata = {"location": location, "columns": source_df.schema.toDDL()}
        self._register(**metadata)
        metadata_path = (
            self._home
            / f"{_RECORD_PREFIX}{hashlib.sha256(location.encode()).hexdigest()}"
        )
        if not metadata_path.exists():
            metadata_path.create_file(json.dumps(metadata))

    def attach(self) -> None:
        """Re-register folders from previous runs if the table is missing from the catalog."""
        metadata_files = [
            name for name in self._home.names() if name.startswith(_RECORD_PREFIX)
        ]
        if metadata_files and not self._view.exists():
            for file_name in metadata_files:
                self._register(**json.loads((self._home / file_name).read_bytes()))

    def _register(self, location: str, columns: str) -> None:
        base_table = self._partitions.identifier
        if not self._view.exists():
            self._create(columns)
        self._spark.sql(
            f"ALTER TABLE {base_table} ADD IF NOT EXISTS "
            f"PARTITION ({_FOLDER_COLUMN} = {quote_literal(location)}) LOCATION {quote_literal(location)}"
        )
        self._spark.catalog.refreshTable(base_table)

    def _create(self, columns: str) -> None:
        base_table = self._partitions.identifier
        self._view.namespace.create()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {base_table} ({columns}) USING parquet "
            f"PARTITIONED BY ({_FOLDER_COLUMN} string) "
            f"LOCATION {quote_literal(self._home.qualified())}"
        )
        self._spark.sql(
            f"CREATE VIEW {self._view.identifier} AS "
            f"SELECT * EXCEPT ({_FOLDER_COLUMN}) FROM {base_table}"
        )
