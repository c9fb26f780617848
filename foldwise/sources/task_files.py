"""File access for Python tasks, which cannot use the Hadoop FileSystem API."""

from __future__ import annotations

import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or a Hadoop-style URI to a PyArrow file system and path."""
    if folder.startswith("/"):
        return FileSystem.from_uri(folder)
    # Hadoop does not percent-encode URIs, and uses the s3a:// scheme for S3.
    return FileSystem.from_uri(quote(folder, safe="/:@").replace("s3a://", "s3://", 1))
