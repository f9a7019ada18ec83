"""Tables partitioned by batch number, for incremental loads and streaming.

Each batch is one partition. A batch write touches only its own rows, has no effect if it fails,
and overwrites the partition when repeated, so loads are always safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ludolake.operators.joins import lookup
from ludolake.operators.rows import latest_per_key
from ludolake.sources.tables import Namespace

BATCH_COLUMN = "batch_no"
CLUSTER_COLUMN = "cluster_no"
TOMBSTONE_COLUMN = "is_removed"

DEFAULT_MAX_BATCHES = 64

_MAX_CLUSTER_RANGES = 32


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _build_range_predicate(values: list[int]) -> str:
    """Cover sorted values with a few ranges for Parquet pushdown, excluding the widest gaps."""
    gaps = [(low, high) for low, high in pairwise(values) if high > low + 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : _MAX_CLUSTER_RANGES - 1
    ]
    bounds = [
        *values[:1],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        *values[-1:],
    ]
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return (
        " OR ".join(
            f"{CLUSTER_COLUMN} BETWEEN {low} AND {high}" for low, high in ranges
        )
        or "false"
    )


class BatchTable:
    """An append-only table that compacts its existing batches once it reaches ``max_batches``.

    ``cluster_by`` is an optional integer expression with a limited range, such as a day number.
    Rows are sorted by it on write, so lookups can skip row groups with no matching values.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: StructType | str,
        max_batches: int = DEFAULT_MAX_BATCHES,
        cluster_by: Column | None = None,
    ):
        self._cluster = {} if cluster_by is None else {CLUSTER_COLUMN: cluster_by}
        internal_fields = [
            StructField(column, LongType()) for column in (*self._cluster, BATCH_COLUMN)
        ]
        self.table = namespace.table(name, partition_by=BATCH_COLUMN)
        self.table.create(StructType([*_to_struct_type(schema), *internal_fields]))
        self.max_batches = max_batches

    def batches(self) -> list[int]:
        """Return the stored batch numbers in ascending order."""
        return sorted(int(value) for value in self.table.partitions())

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def read(
        self, *, before: int | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        """Read rows, optionally limited to batches below ``before`` and matches in ``within``."""
        return self._stored(before, within).drop(BATCH_COLUMN, CLUSTER_COLUMN)

    def batch(self, batch_no: int) -> DataFrame:
        """Return the rows written in the given batch."""
        return (
            self.table.read()
            .filter(F.col(BATCH_COLUMN) == batch_no)
            .drop(BATCH_COLUMN, CLUSTER_COLUMN)
        )

    def written_since(self, batch_no: int) -> DataFrame:
        """Return the rows written in the given batch and all later batches."""
        return (
            self.table.read()
            .filter(F.col(BATCH_COLUMN) >= batch_no)
            .drop(BATCH_COLUMN, CLUSTER_COLUMN)
        )

    def write(self, batch_no: int, df: DataFrame) -> None:
        """Write a new batch or overwrite the latest one."""
        existing_batches = self.batches()
        if existing_batches and batch_no < existing_batches[-1]:
            raise ValueError(
                f"{self.table.identifier} is already past batch {batch_no}"
            )
        if (
            len(existing_batches) >= self.max_batches
            and batch_no > existing_batches[-1]
        ):
            self.compact()
        batch_df = df.withColumns(
            {BATCH_COLUMN: F.lit(batch_no).cast("long"), **self._cluster}
        )
        sorted_df = batch_df.sortWithinPartitions(BATCH_COLUMN, *self._cluster)
        self.table.replace_partitions(sorted_df, [batch_no])

    def compact(self) -> None:
        """Compact all batches into one. The latest must be final, as it cannot be retried later."""
        self.reset(self.read())

    def reset(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, using the latest batch number or -1 if there is none."""
        df = df.withColumns(
            {BATCH_COLUMN: F.lit(self.next_batch() - 1).cast("long"), **self._cluster}
        )
        if self._cluster:
            df = df.hint("rebalance", CLUSTER_COLUMN).sortWithinPartitions(
                BATCH_COLUMN, CLUSTER_COLUMN
            )
        self.table.overwrite(df)

    def _stored(self, before: int | None, within: DataFrame | None) -> DataFrame:
        df = self.table.read()
        if before is not None:
            df = df.filter(F.col(BATCH_COLUMN) < before)
        if within is None:
            return df
        if self._cluster:
            cluster_values = (
                within.select(self._cluster[CLUSTER_COLUMN]).distinct().collect()
            )
            df = df.filter(
                _build_range_predicate(sorted(value for (value,) in cluster_values))
            )
        return lookup(df, within.distinct(), within.columns, "left_semi").select(
            df.columns
        )


class KeyedTable(BatchTable):
    """A merge-on-read table where each key's current row comes from the latest batch containing it.

    Upserts append only the changed rows to the ``<name>_changes`` changelog. ``<name>`` is a view
    of the current rows that exposes only the columns in ``schema``. Keys must not be null.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_batches: int = DEFAULT_MAX_BATCHES,
        cluster_by: Column | None = None,
    ):
        self.keys = list(keys)
        self._columns = _to_struct_type(schema).names
        changelog_schema = StructType(
            [*_to_struct_type(schema), StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        super().__init__(
            namespace, f"{name}_changes", changelog_schema, max_batches, cluster_by
        )
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {BATCH_COLUMN} DESC)"
        self.current = namespace.table(name)
        self.current.show(
            self.table,
            f"SELECT {', '.join(self._columns)} FROM (SELECT *, {row_number_sql} AS age FROM {{table}}) "
            f"WHERE age = 1 AND NOT {TOMBSTONE_COLUMN}",
        )

    def read(
        self, *, before: int | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        latest_df = latest_per_key(
            self._stored(before, within), self.keys, [BATCH_COLUMN]
        )
        return latest_df.filter(~F.col(TOMBSTONE_COLUMN)).select(self._columns)

    def upsert(self, batch_no: int, df: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self.write(batch_no, df.withColumn(TOMBSTONE_COLUMN, F.lit(False)))

    def replace_groups(
        self, batch_no: int, df: DataFrame, groups_df: DataFrame | None = None
    ) -> None:
        """Replace rows matching ``groups_df`` (default: all) with ``df``, writing only the diff."""
        value_struct = F.struct(
            *(column for column in df.columns if column not in self.keys)
        )
        existing_df = self.read(before=batch_no, within=groups_df).select(
            *self.keys, value_struct.alias("old")
        )
        changes_df = (
            df.select(*self.keys, value_struct.alias("new"))
            .join(existing_df, self.keys, "full")
            .filter(~F.col("new").eqNullSafe(F.col("old")))
            .select(*self.keys, "new.*", F.isnull("new").alias(TOMBSTONE_COLUMN))
        )
        self.write(batch_no, changes_df)

    def reset(self, df: DataFrame) -> None:
        super().reset(df.withColumn(TOMBSTONE_COLUMN, F.lit(False)))
