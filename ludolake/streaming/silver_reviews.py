"""Streaming job that cleans incoming reviews for the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludolake.cleaning.tables import REVIEWS_L
from ludolake.schemas import raw_schema
from ludolake.sources.batch_tables import BatchTable
from ludolake.sources.monthly import resolve_target_table
from ludolake.sources.tables import Namespace
from ludolake.streaming.job import StreamJob


class SilverReviews(StreamJob):
    """Appends cleaned reviews to silver ``reviews_l`` and quarantines malformed rows.

    Also populates ``row_id`` if the table was created with that column.
    """

    name = "streamed_reviews"

    def __init__(self, namespace: Namespace):
        super().__init__(namespace)
        self._silver = namespace
        namespace.table(REVIEWS_L.name).create(REVIEWS_L.schema)
        self.quarantine = BatchTable(
            namespace, f"{self.name}_unreadable", raw_schema(self.raw_table)
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return raw_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(batch_id, REVIEWS_L.unreadable_rows(batch_df))
        cleaned_df = REVIEWS_L.clean(batch_df, on_unreadable="skip", keep=["row_id"])
        resolve_target_table(self._silver, REVIEWS_L.name).append_once(
            cleaned_df, f"stream-{batch_id}"
        )

    def read(self) -> DataFrame:
        return self._silver.table(REVIEWS_L.name).read()
