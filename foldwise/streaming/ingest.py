"""Incrementally ingest CSV files from a landing folder into a typed table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, regexp_extract, trim
from pyspark.sql.streaming import DataStreamWriter

from foldwise.sources.csv_tables import csv_options
from foldwise.sources.line_archive import FILE_ID_PATTERN
from foldwise.spec import FeatureSpec
from foldwise.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Ingests each CSV file exactly once, even across restarts."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        super().__init__(spark, folder)
        self.schema = schema

    def watch(
        self,
        landing_path: str,
        *,
        header: bool,
        file_id_pattern: str = FILE_ID_PATTERN,
        **options: str,
    ) -> DataFrame:
        """Read the CSV files under ``landing_path`` as a stream, adding a ``file_id`` column.

        The ID is the first capture group of ``file_id_pattern`` in the file path. ``options``,
        such as ``maxFilesPerTrigger``, are passed to the stream reader.
        """
        file_id = regexp_extract("_metadata.file_path", file_id_pattern, 1).try_cast(
            "bigint"
        )
        reader = self.spark.readStream.options(
            **{**csv_options(header=header), **options}
        )
        return (
            reader.schema(self.schema)
            .csv(landing_path)
            .select(file_id.alias("file_id"), "*")
        )

    def _sinks(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [self._append_to(stream, "rows")]

    def rows(self) -> DataFrame:
        """Return the typed rows ingested so far."""
        reader = self.spark.read.schema(f"file_id BIGINT, {self.schema}")
        return reader.parquet(f"{self.folder}/rows")

    def file_report(self, spec: FeatureSpec) -> DataFrame:
        """Count the total, incomplete (null label or feature) and positive rows per file."""
        is_incomplete = reduce(
            or_, (col(name).isNull() for name in [spec.label, *spec.features])
        )
        return (
            self.rows()
            .groupBy("file_id")
            .agg(
                count("*").alias("n_rows"),
                count_if(is_incomplete).alias("n_incomplete"),
                count_if(trim(spec.label) == spec.classes[1]).alias("n_positive"),
            )
        )
