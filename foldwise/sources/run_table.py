"""The run table, stored as materialized rows plus a log of subsequent tracking calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.frames import local_frame
from foldwise.operators.calls import apply_changes, aggregate_run_changes
from foldwise.sources import filesystem
from foldwise.sources.datasets import SCHEMAS
from foldwise.sources.tables import VERSION, VersionedTable
from foldwise.sources.versions import PendingVersion

CALL_SCHEMA = SCHEMAS["tracking_calls"]

_CALLS_FOLDER = "calls"


class RunTable(VersionedTable):
    """A merge-on-read table of runs, backed by a log of tracking calls.

    The log is append-only, so clients never overwrite each other, even within the same run.
    Reads apply pending calls in commit order. As calls accumulate they are materialized into
    rows, and their files are retained as the history read by ``calls`` and ``call_stream``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, SCHEMAS["runs"], ["run_id"])

    def append_calls(self, calls: DataFrame) -> None:
        """Append calls atomically. They are treated as newer than all previous commits."""
        self.commit(
            PendingVersion(
                self.log, calls.write.parquet, f"{_CALLS_FOLDER}/version=calls"
            )
        )

    def settle(self) -> None:
        """Materialize pending calls into rows, writing only the affected runs."""
        materialized, pending = self._split(self.log.live())
        if pending:
            self.stage(self._apply(pending, materialized, "left")).publish_instead_of(
                pending
            )

    def upsert(self, rows: DataFrame) -> PendingVersion:
        self.settle()
        return super().upsert(rows)

    def read(self) -> DataFrame:
        materialized, pending = self._split(self.log.live())
        if not pending:
            return self._newest_rows(materialized, self._scan)
        return self._apply(pending, materialized, "full")

    def read_groups(self, keys_df: DataFrame) -> DataFrame:
        return self.read().join(keys_df, keys_df.columns, "left_semi")

    def calls(self) -> DataFrame:
        """Return the full history of tracking calls."""
        if not filesystem.exists(self.spark, f"{self.path}/{_CALLS_FOLDER}"):
            return local_frame(self.spark, [], CALL_SCHEMA)
        return self.spark.read.schema(CALL_SCHEMA).parquet(
            f"{self.path}/{_CALLS_FOLDER}/*"
        )

    def call_stream(self) -> DataFrame:
        """Return a streaming DataFrame of all existing and future tracking calls."""
        return self.spark.readStream.schema(CALL_SCHEMA).parquet(
            f"{self.path}/{_CALLS_FOLDER}/*"
        )

    def _row_versions(self) -> list[str]:
        self.settle()
        return self._split(self.log.live())[0]

    def _split(self, folders: Sequence[str]) -> tuple[list[str], list[str]]:
        pending = [
            folder
            for folder in folders
            if folder.startswith(f"{self.path}/{_CALLS_FOLDER}/")
        ]
        return [folder for folder in folders if folder not in pending], pending

    def _apply(
        self, pending: Sequence[str], materialized: Sequence[str], how: str
    ) -> DataFrame:
        changes_df = aggregate_run_changes(
            self._scan(pending, CALL_SCHEMA), batch=col(VERSION)
        )
        merged_df = apply_changes(
            changes_df, self._newest_rows(materialized, self._scan), how
        )
        return merged_df.filter("is_known").drop("is_known")
