"""Reports on an inventory of run artifacts: ``(run_id, file_path, size_bytes, modified_at)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    size,
    split,
    when,
)

from foldwise.operators.joins import LookupTable
from foldwise.operators.runs import FAILED, FINISHED

# The path prefix of a run's model in the inventory, and the success marker that is written last.
MODEL_FOLDER = "model/"
MODEL_SUCCESS_MARKER = "model/metadata/_SUCCESS"

_HIDDEN_PATH_PATTERN = r"(?:\A|/)[_.]"


def compute_folder_sizes(files: DataFrame) -> DataFrame:
    """Compute file count, total size and last modified time per run and folder, recursively.

    A run's root folder is the empty string. Markers, checksums and hidden folders are excluded.
    """
    path, depth = col("file_path"), col("depth")
    is_duplicate_root = (depth == 1) & path.startswith("/")
    return (
        files.filter(~path.rlike(_HIDDEN_PATH_PATTERN))
        .withColumn("depth", explode(sequence(lit(0), size(split(path, "/")) - 1)))
        .filter(~is_duplicate_root)
        .groupBy(
            "run_id", expr("substring_index(file_path, '/', depth)").alias("folder")
        )
        .agg(
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def audit_models(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Report models that cannot be safely reloaded, with one row per run and problem.

    Finished runs may be flagged ``no_model`` or ``incomplete``, failed runs with model files
    ``leftover``, and any run ``shared_path`` if another run has the same model path.
    """
    path = col("file_path")
    models = (
        files.filter(path.startswith(MODEL_FOLDER))
        .groupBy("run_id")
        .agg(
            count("*").alias("n_files"),
            bool_or(path == MODEL_SUCCESS_MARKER).alias("complete"),
        )
    )
    shared_paths = LookupTable(
        runs.groupBy("model_path").count().filter("count > 1"), ["model_path"]
    )
    shared_path_runs = shared_paths.join_to(
        runs, "left_semi", spread_by=["run_id"]
    ).select("run_id", lit(True).alias("shares_path"))
    status = col("status")
    has_files = col("n_files").isNotNull()
    problems = array(
        when((status == FINISHED) & ~has_files, "no_model")
        .when((status == FINISHED) & ~col("complete"), "incomplete")
        .when((status == FAILED) & has_files, "leftover"),
        when(col("shares_path"), "shared_path"),
    )
    return (
        runs.join(models, "run_id", "left")
        .join(shared_path_runs, "run_id", "left")
        .select(
            "run_id",
            explode(problems).alias("problem"),
            coalesce("n_files", lit(0)).alias("n_model_files"),
        )
        .filter(col("problem").isNotNull())
    )
