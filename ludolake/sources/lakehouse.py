"""The four lakehouse layers and the Spark settings for their location, catalog and namespaces."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ludolake.sources.adopted import ExternalTable
from ludolake.sources.journal import Journal
from ludolake.sources.storage import StoragePath, scratch_path
from ludolake.sources.tables import SESSION_CATALOG, Namespace, ParquetTable

LAYERS = ("staging", "bronze", "silver", "gold")

WAREHOUSE_SETTING = "spark.ludolake.warehouse"
CATALOG_SETTING = "spark.ludolake.catalog"
NAMESPACE_SETTING = "spark.ludolake.namespace.{layer}"


@dataclass(frozen=True)
class Lakehouse:
    """Medallion layers: raw strings in staging and bronze, clean data in silver, marts in gold."""

    spark: SparkSession
    location: str
    staging: Namespace
    bronze: Namespace
    silver: Namespace
    gold: Namespace

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, catalog: str | None = None
    ) -> Lakehouse:
        """Open a lakehouse at ``location`` using the configured namespaces and default catalog."""
        catalog = catalog or spark.conf.get(CATALOG_SETTING, SESSION_CATALOG)
        layers = {}
        for layer in LAYERS:
            name = spark.conf.get(NAMESPACE_SETTING.format(layer=layer), layer)
            layers[layer] = Namespace(spark, name, f"{location}/{layer}", catalog)
            if catalog == SESSION_CATALOG:
                _register_existing_tables(layers[layer])
        return cls(spark, location, **layers)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared checkpoint directory, scoped to this run."""
        location = scratch_path(spark, "lakehouse")
        prefix = f"scratch_{uuid.uuid4().hex[:12]}"
        layers = {
            layer: Namespace(spark, f"{prefix}_{layer}", f"{location}/{layer}")
            for layer in LAYERS
        }
        return cls(spark, location, **layers)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Lakehouse:
        """Open the lakehouse at the configured warehouse location, or a scratch one if unset."""
        location = spark.conf.get(WAREHOUSE_SETTING, None)
        return cls.open(spark, location) if location else cls.scratch(spark)

    @classmethod
    def for_results_of(cls, spark: SparkSession, source: object) -> Lakehouse:
        """Return a job's output lakehouse: ``source`` if it is one, else the configured default."""
        return source if isinstance(source, cls) else cls.from_settings(spark)

    def raw(self, table: str) -> DataFrame:
        """Read a table from the bronze layer."""
        return self.bronze.table(table).read()

    def cleaned(self, table: str) -> DataFrame:
        """Read a table from the silver layer."""
        return self.silver.table(table).read()

    def journal(self, run_id: str) -> Journal:
        """Return the journal for a run. Reusing a ``run_id`` resumes that run."""
        return Journal(StoragePath(self.spark, self.location) / "journal" / run_id)


def _register_existing_tables(namespace: Namespace) -> None:
    """Re-register tables from previous runs, for catalogs that do not persist between runs."""
    for name in namespace.folder.names():
        ParquetTable(namespace, name).attach()
        ExternalTable(namespace, name).attach()
