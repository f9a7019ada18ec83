"""Review tables partitioned by month, so that individual months can be reloaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ludolake.functions.measures import month_start
from ludolake.sources.tables import Namespace, PartitionValue, Table

MONTH_COLUMN = "month_start"


class MonthlyTable(Table):
    """A table partitioned by the month of ``posted_date``.

    Data is stored in ``<name>_by_month``. ``<name>`` is a view that omits the partition column.
    """

    def __init__(self, namespace: Namespace, name: str):
        super().__init__(namespace, name)
        self._view = namespace.table(name)
        self._months = namespace.table(f"{name}_by_month", partition_by=MONTH_COLUMN)

    def is_divided(self) -> bool:
        return self._months.exists() and self.is_view()

    def append(self, rows: DataFrame) -> None:
        self._months.append(_rebalance_by_month(rows))

    def append_once(self, rows: DataFrame, load_id: str) -> None:
        self._months.append_once(_rebalance_by_month(rows), load_id)

    def overwrite(self, rows: DataFrame) -> None:
        self._months.overwrite(_rebalance_by_month(rows))

    def replace(self, rows: DataFrame) -> None:
        self._months.replace(_rebalance_by_month(rows))
        self._view.show(
            self._months, f"SELECT * EXCEPT ({MONTH_COLUMN}) FROM {{table}}"
        )

    def replace_partitions(
        self, rows: DataFrame, partition_values: Sequence[PartitionValue]
    ) -> None:
        self._months.replace_partitions(_rebalance_by_month(rows), partition_values)

    def drop(self) -> None:
        self._view.drop()
        self._months.drop()

    def purge_superseded(self) -> list[str]:
        return self._view.purge_superseded() + self._months.purge_superseded()


def _rebalance_by_month(rows: DataFrame) -> DataFrame:
    # Rebalancing writes a small partition as one file and splits a large one across many tasks.
    return rows.withColumn(MONTH_COLUMN, month_start("posted_date")).hint(
        "rebalance", MONTH_COLUMN
    )


def resolve_target_table(namespace: Namespace, name: str) -> Table:
    """Return the write target for ``name``, preserving any existing monthly partitioning."""
    monthly_table = MonthlyTable(namespace, name)
    return monthly_table if monthly_table.is_divided() else namespace.table(name)
