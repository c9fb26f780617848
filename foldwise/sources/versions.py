"""Versioned outputs, stored as immutable folders tracked by a commit log.

Each write goes to a new subfolder that becomes visible once a commit lists it. Readers therefore
never see partial output, a failed job leaves the previous state intact, and DataFrames that
reference an earlier snapshot keep working.

A commit is a numbered folder with a manifest of all live versions. Only the latest commit is
read, and it is found by binary search, so reads and writes stay fast as the history grows.
Writers use optimistic concurrency, claiming the next commit ID by renaming a folder. Concurrent
writers are supported on file systems with atomic renames, such as HDFS or a mounted file system.
On other stores, only one process may write to a path.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from foldwise.sources import filesystem

COMMITS = "_commits"
VERSION_LIST = "versions"

_commit_lock = threading.Lock()


class VersionLog:
    """The commit log for the versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._known = 0

    def live(self) -> list[str]:
        """Return the folders of the live versions, oldest first."""
        return self._folders_of(self._newest())

    def commit(self, update_fn: Callable[[list[str]], list[str] | None]) -> bool:
        """Commit ``update_fn(live)`` as the new list of live folders, retrying on write conflicts.

        Returns ``False`` without committing if ``update_fn`` returns ``None``.
        """
        with _commit_lock:
            while True:
                latest_id = self._newest()
                folders = update_fn(self._folders_of(latest_id))
                if folders is None:
                    return False
                manifest = "\n".join(
                    folder.removeprefix(f"{self.path}/") for folder in folders
                )
                if filesystem.try_create_folder(
                    self.spark, self._commit(latest_id + 1), VERSION_LIST, manifest
                ):
                    return True

    def _commit(self, commit_id: int) -> str:
        return f"{self.path}/{COMMITS}/{commit_id:010d}"

    def _folders_of(self, commit_id: int) -> list[str]:
        if not commit_id:
            return []
        manifest = filesystem.read_text(
            self.spark, f"{self._commit(commit_id)}/{VERSION_LIST}"
        )
        return [f"{self.path}/{name}" for name in manifest.split()]

    def _newest(self) -> int:
        latest_id, step = self._known, 1
        while filesystem.exists(self.spark, self._commit(latest_id + step)):
            latest_id, step = latest_id + step, 2 * step
        while step := step // 2:
            if filesystem.exists(self.spark, self._commit(latest_id + step)):
                latest_id += step
        self._known = latest_id
        return latest_id


class PendingVersion:
    """A single write, staged in an auto-named folder and invisible to readers until published."""

    def __init__(
        self,
        log: VersionLog,
        write_fn: Callable[[str], None],
        prefix: str = "version=data",
    ) -> None:
        self._log = log
        self._name = filesystem.GeneratedName(prefix)
        self.folder = self._name.under(log.path)
        try:
            write_fn(self.folder)
        except Exception:
            self.discard()
            raise

    def publish(self, *, alone: bool = False) -> PendingVersion:
        """Append this version to the live versions, or replace them all if ``alone`` is set."""
        self._log.commit(lambda live: [self.folder] if alone else [*live, self.folder])
        return self

    def publish_instead_of(self, replaced: Sequence[str]) -> bool:
        """Replace the given consecutive versions with this one, preserving concurrent commits.

        If another writer has already replaced any of them, this version is discarded.
        """

        def replace_versions(live: list[str]) -> list[str] | None:
            if not set(replaced) <= set(live):
                return None
            return [
                self.folder if f == replaced[0] else f
                for f in live
                if f not in replaced[1:]
            ]

        is_published = self._log.commit(replace_versions)
        if not is_published:
            self.discard()
        return is_published

    def discard(self) -> None:
        """Roll back this write and delete its files."""
        self._log.commit(
            lambda live: (
                [f for f in live if f != self.folder] if self.folder in live else None
            )
        )
        self._name.remove_from(self._log.spark, self._log.path)
