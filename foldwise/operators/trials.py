"""Analyse cross-validation results: one *trial* per run, grid point and fold.

Duplicate trial records are counted once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    floor,
    inline,
    lit,
    sequence,
    stddev_pop,
    struct,
    try_element_at,
    when,
)

from foldwise.functions.literals import nested_literal
from foldwise.functions.numbers import finite_or_null
from foldwise.operators.joins import LookupTable
from foldwise.operators.ordering import rank_groups
from foldwise.operators.runs import FAILED, RUNNING, scored_runs
from foldwise.operators.sampling import FOLDS
from foldwise.workspace import materialize

# Mean AUCs are compared at this precision, so floating-point summation order never breaks a tie.
AUC_DECIMALS = 12


def summarize_trials(trials: DataFrame) -> DataFrame:
    """Compute each grid point's fold count and the mean, stddev and range of its finite AUCs."""
    min_auc, max_auc = F.min("auc"), F.max("auc")
    return (
        trials.withColumn("auc", finite_or_null(col("auc")))
        .select("run_id", "param_index", "fold", "auc", "n_dropped")
        .distinct()
        .groupBy("run_id", "param_index")
        .agg(
            F.count("*").alias("n_folds"),
            F.count("auc").alias("n_valid"),
            avg("auc").alias("mean_auc"),
            when(min_auc == max_auc, 0.0).otherwise(stddev_pop("auc")).alias("std_auc"),
            min_auc.alias("min_auc"),
            max_auc.alias("max_auc"),
            F.sum("n_dropped").alias("n_dropped"),
        )
    )


def _value_in_fold(fold: int, value: Column) -> Column:
    """Aggregate to the given fold's ``value``, collapsing duplicate trials."""
    return F.max(when(col("fold") == fold, value))


def aggregate_grid_points(
    trials: DataFrame,
    by: Sequence[str] = ("run_id",),
    folds: int = FOLDS,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate the trials of folds ``0`` to ``folds - 1`` into one row per grid point.

    ``cv_auc`` is the unweighted mean AUC, and is null unless every fold has a finite AUC.
    ``extra_aggs`` adds named aggregates. Deduplication needs no extra shuffle, and ``trials``
    may be a streaming DataFrame.
    """
    aucs = [finite_or_null(_value_in_fold(fold, col("auc"))) for fold in range(folds)]
    dropped_counts = [_value_in_fold(fold, col("n_dropped")) for fold in range(folds)]
    logged_flags = [
        coalesce(_value_in_fold(fold, lit(1)), lit(0)) for fold in range(folds)
    ]
    return (
        trials.filter(col("fold").between(0, folds - 1))
        .groupBy(*by, "param_index")
        .agg(
            reduce(add, logged_flags).alias("n_trials"),
            (reduce(add, aucs) / folds).alias("cv_auc"),
            reduce(add, dropped_counts).alias("n_dropped"),
            reduce(or_, (count != 0 for count in dropped_counts)).alias("dropped_rows"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def point_sort_key(*keep: str) -> Column:
    """Build a best-first struct sort key for complete rows of ``aggregate_grid_points``.

    Points that dropped no rows sort first, so that none benefits from dropping hard examples.
    Points are then ordered by descending ``cv_auc`` and ascending ``param_index``.
    """
    negated_auc = (-F.round("cv_auc", AUC_DECIMALS)).alias("shortfall")
    return struct(
        "dropped_rows", negated_auc, "param_index", "cv_auc", "n_dropped", *keep
    )


def best_point_agg(*keep: str) -> Column:
    """Aggregate ``aggregate_grid_points`` rows to the best complete point's ``point_sort_key``.

    The result is null if no point is complete.
    """
    return F.min(when(col("cv_auc").isNotNull(), point_sort_key(*keep)))


def best_points(
    trials: DataFrame, by: Sequence[str] = ("run_id",), folds: int = FOLDS
) -> DataFrame:
    """Return each run's best grid point, per ``best_point_agg``, and its eligible point count.

    Runs with no eligible points are excluded.
    """
    return (
        aggregate_grid_points(trials, by, folds)
        .groupBy(*by)
        .agg(best_point_agg().alias("best"), F.count("cv_auc").alias("n_eligible"))
        .filter("n_eligible > 0")
        .select(*by, "best.param_index", "best.cv_auc", "best.n_dropped", "n_eligible")
    )


def _eligible_points_with_params(trials: DataFrame, folds: int) -> DataFrame:
    points = aggregate_grid_points(
        trials, folds=folds, params=_value_in_fold(0, col("params"))
    )
    return points.filter(col("cv_auc").isNotNull())


def best_point_params(trials: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Return each run's best hyperparameters as ``(run_id, param_name, param_value)`` rows."""
    return (
        _eligible_points_with_params(trials, folds)
        .groupBy("run_id")
        .agg(best_point_agg("params").alias("best"))
        .select("run_id", inline("best.params").alias("param_name", "param_value"))
    )


def param_value_effects(
    trials: DataFrame, runs: DataFrame, folds: int = FOLDS
) -> DataFrame:
    """Compute the mean gap to each run's top ``cv_auc``, per algorithm and hyperparameter value."""
    points = materialize(_eligible_points_with_params(trials, folds))
    tuned_runs = (
        points.groupBy("run_id")
        .agg(F.max("cv_auc").alias("top_auc"))
        .join(runs.select("run_id", "algorithm"), "run_id", "left")
    )
    return (
        LookupTable(tuned_runs, ["run_id"])
        .join_to(points, spread_by=["param_index"])
        .withColumn("gap", F.round(col("top_auc") - col("cv_auc"), AUC_DECIMALS))
        .select("*", inline("params").alias("param_name", "param_value"))
        .groupBy("algorithm", "param_name", "param_value")
        .agg(
            F.count("*").alias("n_points"),
            count_distinct("run_id").alias("n_runs"),
            avg("cv_auc").alias("mean_cv_auc"),
            avg("gap").alias("mean_gap"),
        )
    )


def pending_trials(
    trials: DataFrame,
    runs: DataFrame,
    grid_sizes: Mapping[str, int],
    folds: int = FOLDS,
) -> DataFrame:
    """Return the planned trials missing from failed or running runs that logged at least one.

    ``grid_sizes`` maps algorithm names to grid point counts; runs of other algorithms are excluded.
    """
    index, fold = col("param_index"), col("fold")
    in_range = index.between(0, max(grid_sizes.values()) - 1) & fold.between(
        0, folds - 1
    )
    # The set holds at most one entry per planned trial, regardless of the run's row count.
    completed = trials.groupBy("run_id").agg(
        collect_set(when(in_range, index * folds + fold)).alias("done")
    )
    size_map = nested_literal(dict(grid_sizes), "MAP<STRING, INT>")
    planned = sequence(lit(0), try_element_at(size_map, "algorithm") * folds - 1)
    trial = col("trial")
    return (
        runs.filter(col("status").isin(FAILED, RUNNING))
        .join(completed, "run_id")
        .withColumn("trial", explode(array_except(planned, "done")))
        .select(
            "run_id",
            floor(trial / folds).cast("int").alias("param_index"),
            (trial % folds).alias("fold"),
            "algorithm",
        )
    )


def rank_by_cv_and_holdout(
    trials: DataFrame, runs: DataFrame, folds: int = FOLDS
) -> DataFrame:
    """Rank finished, tuned runs within each experiment by ``cv_auc`` and by holdout ``auc``."""
    tuned_runs = (
        scored_runs(runs)
        .join(best_points(trials, folds=folds), "run_id")
        .select("run_id", "experiment", "cv_auc", "auc")
        .withColumn("_compared", F.round("cv_auc", AUC_DECIMALS))
    )
    cv_ranked = rank_groups(
        tuned_runs, ["experiment"], [desc("_compared"), "run_id"], "cv_place"
    )
    ranked = rank_groups(
        cv_ranked, ["experiment"], [desc("auc"), "run_id"], "holdout_place"
    )
    return ranked.drop("_compared")
