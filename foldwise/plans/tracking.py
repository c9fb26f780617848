"""Build, search and audit the run table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from foldwise.functions.numbers import SHORT_INTEGER_PATTERN, parse_number
from foldwise.learning.algorithms import ALGORITHMS
from foldwise.operators import artifacts, runs
from foldwise.plans.tuning import column_name
from foldwise.sources.datasets import load
from foldwise.sources.run_store import RunStore
from foldwise.workspace import output_folder


def runs_from_calls(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build a run table from the raw tracking calls and summarize each stored run."""
    store = RunStore(spark, output_folder(spark, output, "run-store"))
    store.apply_calls(load(spark, data_dir, "tracking_calls"))
    return store.runs.read().select(
        "run_id",
        "experiment",
        "status",
        "start_time",
        "end_time",
        "algorithm",
        runs.tag("version").alias("version"),
        runs.metric("auc").alias("auc"),
        *(
            size(column).cast("bigint").alias(f"n_{column}")
            for column in runs.LOGGED_COLUMN_BY_KIND.values()
        ),
    )


def run_store_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert new tracking calls into the run table and return all resulting entries."""
    store = RunStore(spark, output_folder(spark, output, "run-store"))
    store.runs.replace(load(spark, data_dir, "runs"))
    store.apply_calls(load(spark, data_dir, "tracking_calls"))
    return runs.run_entries(store.runs.read())


def run_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in the default experiment with version 0.0.1, max depth >= 4 and AUC > 0.7."""
    depth = parse_number(
        runs.param("maxDepth", "Max Depth"), SHORT_INTEGER_PATTERN, "int"
    )
    auc = runs.finite_metric("auc")
    run_filter = (runs.tag("version") == "0.0.1") & (depth >= 4) & (auc > 0.7)
    matching_runs = runs.search_runs(
        load(spark, data_dir, "runs"), runs.DEFAULT_EXPERIMENT, run_filter
    )
    return matching_runs.select(
        "run_id",
        "algorithm",
        "status",
        "start_time",
        depth.alias("max_depth"),
        auc.alias("auc"),
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank finished runs by holdout AUC within each experiment."""
    return runs.leaderboard(load(spark, data_dir, "runs"))


def run_params_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot run parameters into one numeric column per hyperparameter in the default grids."""
    param_columns = dict.fromkeys(
        column_name(name) for algorithm in ALGORITHMS for name in algorithm.axes
    )
    return runs.pivot_run_params(load(spark, data_dir, "runs"), list(param_columns))


def algorithm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare algorithm performance within each experiment and version."""
    return runs.compare_algorithms(load(spark, data_dir, "runs"))


def best_auc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that set a new best holdout AUC in their experiment."""
    return runs.best_auc_improvements(load(spark, data_dir, "runs"))


def artifact_folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file count, total size and last modified time per run and artifact folder."""
    return artifacts.compute_folder_sizes(load(spark, data_dir, "artifact_files"))


def saved_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose model is missing, incomplete, orphaned by a failure or at a shared path."""
    files = load(spark, data_dir, "artifact_files")
    return artifacts.audit_models(load(spark, data_dir, "runs"), files)
