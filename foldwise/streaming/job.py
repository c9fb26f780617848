"""Base class for streaming jobs, with helpers for tables, checkpoints and sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foldwise.sources.tables import VersionedTable


class StreamJob(ABC):
    """A restartable streaming job that stores its output and checkpoints under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def _sinks(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Return the job's stream writers, configured but not yet started."""

    def start(self, stream: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the job's queries with the given trigger, such as ``processingTime="1 minute"``."""
        return [sink.trigger(**trigger).start() for sink in self._sinks(stream)]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _table(self, name: str, schema: str, *key: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def _writer(self, rows: DataFrame, name: str) -> DataStreamWriter:
        return rows.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )

    def _append_to(self, rows: DataFrame, name: str) -> DataStreamWriter:
        """Build a Parquet file sink that appends rows with exactly-once semantics."""
        return (
            self._writer(rows, name)
            .format("parquet")
            .option("path", f"{self.folder}/{name}")
        )

    def _on_update(
        self, rows: DataFrame, name: str, batch_fn: Callable[[DataFrame, int], object]
    ) -> DataStreamWriter:
        """Pass each micro-batch's updated rows to ``batch_fn``. A restart may replay a batch."""
        return self._writer(rows, name).outputMode("update").foreachBatch(batch_fn)
