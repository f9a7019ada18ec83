"""Base class for streaming jobs, covering the file source, checkpointing and trigger."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ludolake.schemas import raw_schema
from ludolake.sources.tables import Namespace


class StreamJob(ABC):
    """Streams Parquet files from a directory using the schema of one raw table.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. Every job keys
    its writes by that ID, so no data is lost or duplicated.
    """

    name: str
    raw_table = "reviews_l"
    output_mode = "append"

    def __init__(self, namespace: Namespace):
        self.spark = namespace.spark
        self.progress_folder = f"{namespace.location}/_streams/{self.name}"

    @abstractmethod
    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Implementations should drop unneeded columns."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last written micro-batch."""

    def start(
        self,
        source_dir: str,
        *,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start from the checkpoint. Without an interval, process the available files and stop."""
        reader = self.spark.readStream.schema(raw_schema(self.raw_table))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(reader.parquet(source_dir))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
            .start()
        )

    def catch_up(self, source_dir: str, *, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(source_dir, files_per_batch=files_per_batch).awaitTermination()
