"""Cross-validate the default grids on the census records, and analyse stored trials."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from foldwise.learning.algorithms import (
    ALGORITHMS,
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
)
from foldwise.learning.algorithms.base import PROBABILITY, RAW, Algorithm
from foldwise.learning.tuning import cross_validate
from foldwise.operators import trials
from foldwise.operators.runs import param
from foldwise.plans.preparation import census_sets
from foldwise.sources.datasets import load


def column_name(param_name: str) -> str:
    """Convert a Spark ML parameter name to snake case, e.g. ``maxDepth`` to ``max_depth``."""
    return re.sub("(?=[A-Z])", "_", param_name).lower()


def typed_params(algorithm: Algorithm) -> list[Column]:
    """Extract the algorithm's grid hyperparameters from ``params`` as numeric columns."""
    return [
        param(name)
        .cast("int" if isinstance(values[0], int) else "double")
        .alias(column_name(name))
        for name, values in algorithm.axes.items()
    ]


def _default_grid_trials(
    spark: SparkSession,
    data_dir: str,
    algorithm: Algorithm,
    metric_columns: Sequence[str] = ("auc",),
    scores: Sequence[str] = (RAW,),
) -> DataFrame:
    training, _ = census_sets(spark, data_dir)
    return cross_validate(training, algorithm.grid(), scores).select(
        "param_index",
        "fold",
        *typed_params(algorithm),
        "n_fit",
        "n_scored",
        *metric_columns,
    )


def cv_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of 27 logistic regression grid points in each of three folds."""
    return _default_grid_trials(spark, data_dir, LOGISTIC_REGRESSION)


def cv_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold AUCs for 12 tree grid points, by leaf positive count and by probability."""
    metric_columns = ["auc", "auc_probability"]
    return _default_grid_trials(
        spark, data_dir, DECISION_TREE, metric_columns, [RAW, PROBABILITY]
    )


def cv_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold AUCs for seven smoothing values and count rows with no finite score."""
    return _default_grid_trials(spark, data_dir, NAIVE_BAYES, ["n_dropped", "auc"])


def cv_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of 12 random forest grid points in each of three folds."""
    return _default_grid_trials(spark, data_dir, RANDOM_FOREST)


def trial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored fold results by run and grid point."""
    return trials.summarize_trials(load(spark, data_dir, "trials"))


def best_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best grid point for each stored run.

    Points that dropped rows rank last, since excluding hard examples can inflate the AUC.
    """
    return trials.best_points(load(spark, data_dir, "trials"))


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters for each tuned run as name/value rows."""
    return trials.best_point_params(load(spark, data_dir, "trials"))


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the AUC gap to each run's best by hyperparameter value, to narrow future grids."""
    runs = load(spark, data_dir, "runs")
    return trials.param_value_effects(load(spark, data_dir, "trials"), runs)


def missing_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the default grid trials missing from interrupted runs, so they can be resumed."""
    grid_sizes = {algorithm.name: len(algorithm.grid()) for algorithm in ALGORITHMS}
    runs = load(spark, data_dir, "runs")
    return trials.pending_trials(load(spark, data_dir, "trials"), runs, grid_sizes)


def cv_holdout_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by cross-validation AUC and by holdout AUC to check whether the rankings agree."""
    runs = load(spark, data_dir, "runs")
    return trials.rank_by_cv_and_holdout(load(spark, data_dir, "trials"), runs)
