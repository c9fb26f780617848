"""Search, rank and compare the rows of a run table."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    get,
    inline,
    lit,
    struct,
    transform,
    translate,
    when,
)

from foldwise.functions.entries import get_entry_value, has_entry
from foldwise.functions.numbers import (
    UNSIGNED_DECIMAL_PATTERN,
    finite_or_null,
    parse_number,
)
from foldwise.operators.ordering import (
    preceding_max,
    row_position,
    rank_groups,
    scan_groups,
)

DEFAULT_EXPERIMENT = "default"

# The parameter that holds a run's algorithm name.
ALGORITHM_PARAM = "Algorithm"

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"

# Maps each kind of logged entry to its column in the run table.
LOGGED_COLUMN_BY_KIND = {"tag": "tags", "param": "params", "metric": "metrics"}


def tag(name: str) -> Column:
    """Return a run's tag value as a string, or null if absent."""
    return get_entry_value("tags", name)


def param(name: str, *fallback_names: str) -> Column:
    """Return the string value of the first of the named parameters that the run has logged."""
    value = get_entry_value("params", name)
    if not fallback_names:
        return value
    return when(has_entry("params", name), value).otherwise(param(*fallback_names))


def metric(name: str) -> Column:
    """Return a run's raw metric value, or null if absent."""
    return get_entry_value("metrics", name)


def finite_metric(name: str) -> Column:
    """Return a run's metric value, or null if it is not finite.

    Use this for comparisons and ranking, because Spark sorts NaN above all other values.
    """
    return finite_or_null(metric(name))


def search_runs(
    runs: DataFrame, experiment: str | None = None, where: Column | None = None
) -> DataFrame:
    """Filter runs by experiment and by a predicate built from ``tag``, ``param``, etc."""
    if experiment is not None:
        runs = runs.filter(col("experiment") == experiment)
    return runs if where is None else runs.filter(where)


def finished_runs(runs: DataFrame, by: str = "auc") -> DataFrame:
    """Return finished runs, adding the metric ``by`` as a column (null if not finite)."""
    return runs.filter(col("status") == FINISHED).withColumn(by, finite_metric(by))


def scored_runs(runs: DataFrame) -> DataFrame:
    """Return finished runs that logged a finite ``auc``, adding that metric as a column."""
    return finished_runs(runs).filter(col("auc").isNotNull())


def best_run_id() -> Column:
    """Aggregate to the run id with the highest non-null ``auc``, breaking ties by smallest id."""
    auc = col("auc")
    return F.min(when(auc.isNotNull(), struct(-auc, "run_id")))["run_id"]


def leaderboard(runs: DataFrame, by: str = "auc", top: int | None = None) -> DataFrame:
    """Rank each experiment's finished runs by descending metric, then algorithm, then run id.

    Runs without a finite metric rank last. If set, ``top`` limits the runs per experiment.
    """
    finished = finished_runs(runs, by).select(
        "run_id", "experiment", "algorithm", by, "model_path"
    )
    order = [desc_nulls_last(by), asc_nulls_first("algorithm"), asc("run_id")]
    ranked = rank_groups(finished, ["experiment"], order, top=top)
    return ranked.select("run_id", "experiment", "place", "algorithm", by, "model_path")


def pivot_run_params(runs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per run with its version, its AUC and a numeric column per hyperparameter.

    Name matching ignores case, spaces and underscores, so ``Max Depth`` and ``maxDepth`` both
    map to ``max_depth``. The first match is used; values other than unsigned decimals become null.
    """
    normalized_names = transform(
        "params.name",
        lambda name: translate(
            name, string.ascii_uppercase + " _", string.ascii_lowercase
        ),
    )

    def parse_param(column: str) -> Column:
        index = array_position("_names", column.replace("_", "")).cast("int") - 1
        return parse_number(get("params.val", index), UNSIGNED_DECIMAL_PATTERN).alias(
            column
        )

    return runs.withColumn("_names", normalized_names).select(
        "run_id",
        "experiment",
        "algorithm",
        tag("version").alias("version"),
        metric("auc").alias("auc"),
        *map(parse_param, columns),
    )


def compare_algorithms(runs: DataFrame) -> DataFrame:
    """Summarize run counts, failures, AUC and best run per experiment, version and algorithm."""
    status = col("status")
    return (
        runs.withColumn("auc", when(status == FINISHED, finite_metric("auc")))
        .groupBy("experiment", tag("version").alias("version"), "algorithm")
        .agg(
            count("*").alias("n_runs"),
            count_if(status == FAILED).alias("n_failed"),
            count("auc").alias("n_scored"),
            avg("auc").alias("mean_auc"),
            F.max("auc").alias("best_auc"),
            best_run_id().alias("best_run_id"),
        )
    )


def best_auc_improvements(runs: DataFrame) -> DataFrame:
    """Return runs that set a new best AUC in their experiment, with their ``attempt`` number."""
    auc = col("auc")
    previous_best = col("previous_best")
    return (
        scan_groups(
            scored_runs(runs).select("run_id", "experiment", "start_time", "auc"),
            ["experiment"],
            ["start_time", "run_id"],
            attempt=row_position(),
            previous_best=preceding_max(auc),
        )
        .filter(previous_best.isNull() | (auc > previous_best))
        .select("run_id", "experiment", "start_time", "attempt", auc, previous_best)
    )


def run_entries(runs: DataFrame) -> DataFrame:
    """Explode each run into one row for its status and one per tag, parameter and metric."""
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")

    def build_entry(kind: str, name: Column, value: Column) -> Column:
        text, number = (
            (null_string, value) if kind == "metric" else (value, null_double)
        )
        return struct(
            lit(kind).alias("kind"),
            name.alias("name"),
            text.alias("text_value"),
            number.alias("number_value"),
        )

    def build_entries(kind: str, column: str) -> Column:
        entries = transform(
            column, lambda item: build_entry(kind, item["name"], item["val"])
        )
        return coalesce(entries, array())

    status = array(build_entry("status", lit("status"), col("status")))
    logged_entries = [
        build_entries(kind, column) for kind, column in LOGGED_COLUMN_BY_KIND.items()
    ]
    return runs.select("run_id", inline(concat(status, *logged_entries)))
