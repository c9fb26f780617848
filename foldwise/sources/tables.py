"""Parquet tables that support full overwrites and upserts by key, built on ``versions``."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, substring_index

from foldwise.frames import local_frame
from foldwise.functions.literals import nested_literal
from foldwise.operators.joins import LookupTable
from foldwise.sources import filesystem
from foldwise.sources.versions import PendingVersion, VersionLog

# Column holding the 1-based position of a row's version among the versions in a scan.
VERSION = "_version"


class VersionedTable:
    """A merge-on-read table whose upserts write only changed rows and are compacted over time.

    Args:
        schema: Table schema as a DDL string. Reads never infer the schema.
        key: Non-null key columns that ``upsert`` matches on. Compacted files are sorted by them.
        spread_by: Columns that distinguish the rows within a key, used to handle skewed keys.
        max_versions: Number of live versions above which small, recent versions are compacted.
        retention_seconds: How long versions superseded by compaction remain readable. After
            that, a later compaction deletes them, but only those written by this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        spread_by: Sequence[str] = (),
        max_versions: int = 30,
        retention_seconds: float = 24 * 3_600,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.spread_by = list(spread_by)
        self.max_versions = max_versions
        self.retention_seconds = retention_seconds
        self.log = VersionLog(spark, path)
        self._written: dict[str, PendingVersion] = {}
        self._retired_at: dict[str, float] = {}

    def stage(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> PendingVersion:
        """Write a staged version that is invisible to readers until it is passed to ``commit``."""
        version = PendingVersion(
            self.log, rows.write.partitionBy(*partition_by).parquet
        )
        self._written[version.folder] = version
        return version

    def commit(self, staged: PendingVersion) -> PendingVersion:
        """Commit a staged version as the latest, compacting if ``max_versions`` is exceeded."""
        staged.publish()
        if len(self.log.live()) > self.max_versions:
            self._merge_newest()
        return staged

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> PendingVersion:
        """Overwrite the entire table with ``rows``."""
        return self.stage(rows, partition_by).publish(alone=True)

    def upsert(self, rows: DataFrame) -> PendingVersion:
        """Insert ``rows``, replacing all stored rows with a matching key. Writes only ``rows``."""
        if not self.key:
            raise ValueError(f"the table at {self.path} has no key to upsert by")
        return self.commit(self.stage(rows))

    def compact(self) -> None:
        """Compact all versions into one, preserving concurrent upserts."""
        self._merge(self._row_versions())

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written."""
        return self._newest_rows(self.log.live(), self._scan)

    def read_version(self, version: PendingVersion) -> DataFrame:
        """Return the rows written in a single version."""
        return self._scan([version.folder]).drop(VERSION)

    def read_groups(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which has a subset of the key columns."""
        join_keys = keys_df.columns
        folders = self.log.live()
        if not folders:
            return self.read()
        lookup = LookupTable(keys_df.distinct(), join_keys)
        # Push down the min/max of the requested keys so Parquet can skip files, such as old dates.
        ranges = lookup.table.agg(
            *(array(F.min(c), F.max(c)) for c in join_keys)
        ).first()
        in_range = reduce(
            and_, (col(c).between(*bounds) for c, bounds in zip(join_keys, ranges))
        )

        def scan_matching_rows(folders: Sequence[str]) -> DataFrame:
            df = self._scan(folders).filter(in_range)
            return lookup.join_to(df, "left_semi", spread_by=self.key).select(
                df.columns
            )

        return self._newest_rows(folders, scan_matching_rows)

    def _row_versions(self) -> list[str]:
        return self.log.live()

    def _merge_newest(self) -> None:
        """Compact from the first version that is no larger than all later versions combined.

        A row is rewritten only when its version doubles in size, which keeps write amplification
        logarithmic.
        """
        folders = self._row_versions()
        sizes = [filesystem.total_size(self.spark, folder) for folder in folders]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        self._merge(folders[next(start_indices, len(folders)) :])

    def _merge(self, folders: Sequence[str]) -> None:
        if len(folders) < 2:
            return
        self._remove_expired()
        sort_columns = [*self.key, *self.spread_by]
        merged_df = self._newest_rows(folders, self._scan).repartitionByRange(
            *sort_columns
        )
        if self.stage(merged_df.sortWithinPartitions(sort_columns)).publish_instead_of(
            folders
        ):
            self._retired_at |= {
                f: time.monotonic() for f in folders if f in self._written
            }

    def _remove_expired(self) -> None:
        for folder, retired_at in list(self._retired_at.items()):
            is_expired = time.monotonic() - retired_at >= self.retention_seconds
            if is_expired and self._retired_at.pop(folder, None):
                self._written.pop(folder).discard()

    def _scan(self, folders: Sequence[str], schema: str | None = None) -> DataFrame:
        names = nested_literal(
            [folder.rpartition("=")[2] for folder in folders], "ARRAY<STRING>"
        )
        path_suffix = substring_index("_metadata.file_path", "/version=", -1)
        df = self.spark.read.schema(schema or self.schema).parquet(*folders)
        version_number = array_position(names, substring_index(path_suffix, "/", 1))
        return df.withColumn(VERSION, version_number)

    def _newest_rows(
        self, folders: Sequence[str], scan_fn: Callable[[Sequence[str]], DataFrame]
    ) -> DataFrame:
        """Return each key's rows from the latest version that contains the key."""
        if not folders:
            return local_frame(self.spark, [], self.schema)
        base_df = scan_fn(folders[:1]).drop(VERSION)
        if len(folders) == 1:
            return base_df
        changes_df = scan_fn(folders[1:])
        unchanged_df = self._join(
            base_df, changes_df.select(self.key).distinct(), "left_anti"
        )
        if len(folders) > 2:
            latest_versions_df = changes_df.groupBy(self.key).agg(
                F.max(VERSION).alias(VERSION)
            )
            changes_df = self._join(changes_df, latest_versions_df, "left_semi")
        return unchanged_df.unionByName(changes_df.drop(VERSION)).select(
            base_df.columns
        )

    def _join(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        if self.spread_by:
            return LookupTable(keys, keys.columns).join_to(
                rows, how, spread_by=self.spread_by
            )
        return rows.join(keys, keys.columns, how)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return them, read back from storage."""
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
    table = VersionedTable(rows.sparkSession, path, schema)
    return table.read_version(table.replace(rows, partition_by))


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows most recently written to ``path`` by ``replace_table``."""
    folders = VersionLog(spark, path).live()
    if len(folders) != 1:
        raise ValueError(
            f"{path} holds {len(folders)} versions of a table instead of one"
        )
    return spark.read.parquet(*folders)
