"""Save, load and list fitted pipelines in Spark's native format."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from foldwise.sources import filesystem
from foldwise.sources.versions import PendingVersion, VersionLog


def save_model(
    spark: SparkSession, model: PipelineModel, path: str, *, overwrite: bool = False
) -> PendingVersion:
    """Save a pipeline, including its encoders, as a new version under ``path``.

    An existing model is replaced only if ``overwrite`` is set, and stays loadable until the
    new one is complete. ``PipelineModel.load`` can read the returned version's folder without
    this library.
    """
    if not overwrite and model_folder(spark, path):
        raise FileExistsError(
            f"a model is already saved at {path}; pass overwrite=True"
        )
    return PendingVersion(
        VersionLog(spark, path), model.write().session(spark).save
    ).publish()


def model_folder(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the current model at ``path``, or ``None`` if no save has completed.

    Also finds unversioned pipelines saved directly to ``path`` with Spark's native writer.
    """
    versions = VersionLog(spark, path).live()
    if versions:
        return versions[-1]
    return path if filesystem.exists(spark, f"{path}/metadata") else None


def load_model(
    spark: SparkSession, path: str, base: str | None = None
) -> PipelineModel:
    """Load a pipeline, resolving a relative ``path`` against ``base`` or the working directory."""
    folder = model_folder(spark, filesystem.absolute_uri(spark, path, base))
    if folder is None:
        raise FileNotFoundError(f"no complete model is saved at {path}")
    return PipelineModel.read().session(spark).load(folder)


def list_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the non-empty files under ``folder`` as ``(file_path, size_bytes)``.

    Paths are relative to ``folder``. Marker and checksum files, whose names start with ``_`` or
    ``.``, are excluded. File contents are not read.
    """
    root = filesystem.absolute_uri(spark, folder)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    return files_df.select(
        substr(col("path"), lit(len(root) + 2)).alias("file_path"),
        col("length").alias("size_bytes"),
    )
