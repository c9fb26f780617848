"""List saved model files for many runs in parallel on the executors.

Spark's file sources skip marker files and empty files, both of which the audit needs.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.operators.artifacts import MODEL_FOLDER
from foldwise.sources.datasets import SCHEMAS
from foldwise.sources.task_files import resolve_filesystem
from foldwise.sources.versions import COMMITS, VERSION_LIST

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_model_files(run_ids: DataFrame, folder: str) -> DataFrame:
    """List files under ``folder/<run_id>`` as ``(run_id, file_path, size_bytes, modified_at)``.

    The current model version is reported under ``model/``, falling back to the latest uncommitted
    version if none is committed. Other versions and commit files keep their actual relative paths.
    """
    output_schema = StructType.fromDDL(SCHEMAS["artifact_files"])
    num_partitions = run_ids.sparkSession.sparkContext.defaultParallelism
    list_runs = partial(
        _list_runs, folder=folder, schema=to_arrow_schema(output_schema)
    )
    return run_ids.repartition(num_partitions, "run_id").mapInArrow(
        list_runs, output_schema
    )


def _list_runs(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    for batch in batches:
        for run_id in batch["run_id"].to_pylist():
            files = _list_model(filesystem, f"{root}/{run_id}")
            yield pa.RecordBatch.from_pylist(
                [{"run_id": run_id, **f} for f in files], schema
            )


def _list_model(filesystem: FileSystem, root: str) -> Iterator[dict]:
    file_infos = filesystem.get_file_info(
        FileSelector(root, allow_not_found=True, recursive=True)
    )
    files = {info.path[len(root) + 1 :]: info for info in file_infos if info.is_file}
    paths_by_mtime = sorted(files, key=lambda path: files[path].mtime_ns)
    versions = [
        path.partition("/")[0]
        for path in paths_by_mtime
        if not path.startswith(COMMITS)
    ]
    if commits := [
        path for path in files if re.fullmatch(rf"{COMMITS}/\d+/{VERSION_LIST}", path)
    ]:
        with filesystem.open_input_stream(f"{root}/{max(commits)}") as latest_commit:
            versions += latest_commit.read().decode().split()
    for path, info in files.items():
        version, _, subpath = path.partition("/")
        yield {
            "file_path": MODEL_FOLDER + subpath if [version] == versions[-1:] else path,
            "size_bytes": info.size,
            "modified_at": info.mtime_ns // 1_000,
        }
