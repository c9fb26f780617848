"""Grid search with k-fold cross-validation and per-trial results.

Spark's ``CrossValidator`` refits the encoders and rescans the fold for every grid point, and
returns only mean metrics. Here each fold is encoded once, all grid points are scored in one pass,
and a single grouped job computes their exact AUCs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from foldwise.concurrency import run_in_parallel
from foldwise.frames import local_frame, union_all
from foldwise.functions.entries import to_string_entries
from foldwise.learning.algorithms.base import (
    PROBABILITY,
    RAW,
    Algorithm,
    Candidate,
    Params,
    ParamGrid,
    count_solver_runs,
)
from foldwise.learning.grid_scores import BLOCK_KEY_SCHEMA, blocks_from_rows
from foldwise.learning.training_set import TrainingSet
from foldwise.operators.auc import COUNT_COLUMNS, block_auc
from foldwise.operators.runs import ALGORITHM_PARAM
from foldwise.operators.trials import aggregate_grid_points, point_sort_key
from foldwise.sources.datasets import TEXT_ENTRIES

_EMPTY_METRICS = {**dict.fromkeys(COUNT_COLUMNS, 0), "auc": None}


def cross_validate(
    training_set: TrainingSet,
    grid: Sequence[Candidate],
    scores: Sequence[str] = (RAW,),
    *,
    only_folds: Sequence[int] | None = None,
    on_fold: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Fit and evaluate each candidate on each fold, fitting encoders on the training folds only.

    Args:
        grid: Candidates for one or more algorithms; ``param_index`` is the index into this grid.
        scores: The scores to rank rows by: ``RAW``, ``PROBABILITY`` or both. The first produces
            ``auc`` and ``n_dropped``; a second adds the same columns with a ``_<score>`` suffix.
            For decision trees and naive Bayes, raw score and probability rank rows differently.
        only_folds: Restrict validation to these folds.
        on_fold: Callback invoked with a fold's trials as soon as the fold completes.

    Returns:
        One ``(param_index, fold, params, n_fit, n_scored, n_dropped, auc)`` row per trial.
    """
    if training_set.folds is None:
        raise ValueError("the training set was made without folds")
    folds = range(training_set.folds) if only_folds is None else only_folds
    if not grid or not folds:
        raise ValueError("cross-validation needs at least one candidate and one fold")
    training_set.check_policy()

    def run_fold(shared_set: TrainingSet, fold: int) -> DataFrame:
        trials = _evaluate_fold(shared_set, fold, grid, scores)
        if on_fold:
            on_fold(trials)
        return trials

    with training_set.cached(count_solver_runs(grid) > 0) as cached_set:
        tasks = [partial(run_fold, cached_set, fold) for fold in folds]
        return union_all(
            run_in_parallel(training_set.spark, tasks, training_set.workers)
        )


def rank_candidates(
    trials: DataFrame, grid: Sequence[Candidate], folds: int
) -> list[tuple[Candidate, float]]:
    """Return ``(candidate, mean AUC)`` pairs, best first according to ``point_sort_key``.

    Only candidates with an AUC in every fold are included.
    """
    eligible = aggregate_grid_points(trials, by=(), folds=folds).filter(
        col("cv_auc").isNotNull()
    )
    ranked_points = sorted(
        point for (point,) in eligible.select(point_sort_key()).collect()
    )
    return [(grid[point.param_index], point.cv_auc) for point in ranked_points]


def _evaluate_fold(
    training_set: TrainingSet,
    fold: int,
    grid: Sequence[Candidate],
    scores: Sequence[str],
) -> DataFrame:
    train_split, validation_df = training_set.split_fold(fold)
    by_algorithm: dict[Algorithm, dict[int, Params]] = defaultdict(dict)
    for index, (algorithm, params) in enumerate(grid):
        by_algorithm[algorithm][index] = params
    score_names = list(dict.fromkeys(scores))
    with train_split.vectors(count_solver_runs(grid)) as vectors:
        score_fn = partial(
            _score_grid,
            fitting=train_split,
            vectors=vectors,
            rows=validation_df,
            scores=score_names,
        )
        tasks = [
            partial(score_fn, *algorithm_grid)
            for algorithm_grid in by_algorithm.items()
        ]
        blocks = union_all(
            run_in_parallel(training_set.spark, tasks, training_set.workers)
        )
    auc_rows = block_auc(blocks, BLOCK_KEY_SCHEMA.names).collect()
    metrics_by_key = {(row.param_index, row.score_name): row for row in auc_rows}

    def build_trial_row(index: int) -> tuple:
        primary, *others = (
            metrics_by_key.get((index, name), _EMPTY_METRICS) for name in scores
        )
        counts = train_split.profile.n_rows, sum(
            primary[name] for name in COUNT_COLUMNS
        )
        results = [
            metrics[name]
            for metrics in (primary, *others)
            for name in ("n_dropped", "auc")
        ]
        algorithm, params = grid[index]
        trial_params = (
            {ALGORITHM_PARAM: algorithm.name, **params}
            if len(by_algorithm) > 1
            else params
        )
        return index, fold, to_string_entries(trial_params), *counts, *results

    schema = f"""param_index INT, fold INT, params {TEXT_ENTRIES},
        n_fit BIGINT, n_scored BIGINT, n_dropped BIGINT, auc DOUBLE"""
    schema += "".join(
        f", n_dropped_{score} BIGINT, auc_{score} DOUBLE" for score in scores[1:]
    )
    return local_frame(
        training_set.spark, map(build_trial_row, range(len(grid))), schema
    )


def _score_grid(
    algorithm: Algorithm,
    points: ParamGrid,
    fitting: TrainingSet,
    vectors: DataFrame | None,
    rows: DataFrame,
    scores: Sequence[str],
) -> DataFrame:
    """Return score blocks per grid point. All rows count as dropped if no model can be fitted."""
    if algorithm.can_fit(fitting):
        return algorithm.pack_grid(points, fitting, vectors, rows, scores)
    null_cols = [
        lit(None).cast("double").alias(name) for name in ("label", RAW, PROBABILITY)
    ]
    unscored_df = rows.select(
        explode(lit(list(points))).alias("param_index"), *null_cols
    )
    return blocks_from_rows(unscored_df, scores)
