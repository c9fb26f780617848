"""File operations missing from the DataFrame API, for any filesystem that Spark supports."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, *parts: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(*parts)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def absolute_uri(spark: SparkSession, path: str, base: str | None = None) -> str:
    """Resolve ``path`` against ``base`` or the working directory to a fully qualified URI."""
    filesystem, hadoop_path = (
        _get_fs_and_path(spark, base, path) if base else _get_fs_and_path(spark, path)
    )
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    filesystem, hadoop_path = _get_fs_and_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, failing if ``target`` already exists."""
    filesystem, target_path = _get_fs_and_path(spark, target)
    if filesystem.exists(target_path) or not filesystem.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"cannot create {target}")


def try_create_folder(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Atomically create ``folder`` with one file. Return False if another writer created it."""
    parent = folder.rpartition("/")[0]
    staging_name = GeneratedName("draft")
    filesystem, staging_file = _get_fs_and_path(
        spark, f"{staging_name.under(parent)}/{name}"
    )
    with closing(filesystem.create(staging_file, False)) as stream:
        stream.write(text.encode())
    try:
        # Renaming onto an existing folder either fails or moves the staging folder inside it.
        is_renamed = filesystem.rename(
            staging_file.getParent(), _get_fs_and_path(spark, folder)[1]
        )
        if not exists(spark, folder):
            raise OSError(f"cannot create {folder}")
        return is_renamed and not exists(spark, staging_name.under(folder))
    finally:
        for staging_parent in (parent, folder):
            staging_name.remove_from(spark, staging_parent)


class GeneratedName:
    """A unique file or folder name generated by this process.

    The library only deletes paths with generated names, so it never deletes data it did not write.
    """

    def __init__(self, prefix: str) -> None:
        self._name = f"{prefix}-{uuid.uuid4().hex}"

    def under(self, folder: str) -> str:
        """Return the path of this name inside ``folder``."""
        return f"{folder}/{self._name}"

    def remove_from(self, spark: SparkSession, folder: str) -> None:
        """Recursively delete the generated path inside ``folder``, if it exists."""
        filesystem, hadoop_path = _get_fs_and_path(spark, self.under(folder))
        filesystem.delete(hadoop_path, True)

    def remove_at_exit(self, spark: SparkSession, folder: str) -> None:
        """Mark the generated path inside ``folder`` for deletion when the application exits."""
        filesystem, hadoop_path = _get_fs_and_path(spark, self.under(folder))
        filesystem.deleteOnExit(hadoop_path)
