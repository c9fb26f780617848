"""Model selection studies that compare tuning scores and naive Bayes model types."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from foldwise.concurrency import run_in_parallel
from foldwise.frames import local_frame, union_all
from foldwise.learning.algorithms import NAIVE_BAYES
from foldwise.learning.algorithms.base import PROBABILITY, RAW, Candidate
from foldwise.learning.fitting import fit, fit_candidates
from foldwise.learning.training_set import TrainingSet
from foldwise.learning.tuning import cross_validate, rank_candidates
from foldwise.operators.auc import COUNT_COLUMNS, auc_per_score, roc_auc
from foldwise.workspace import persisted

_SCORE_COMPARISON_SCHEMA = """algorithm STRING, tuned_by STRING, param_index INT, cv_auc DOUBLE,
    n_test BIGINT, auc_raw DOUBLE, auc_probability DOUBLE"""
_TYPE_COMPARISON_SCHEMA = """model_type STRING, fold INT, n_fit BIGINT, n_scored BIGINT,
    n_predicted BIGINT, auc DOUBLE"""

# Round margins to this many decimals so that floating-point summation order never breaks a tie.
_MARGIN_DECIMALS = 6


def compare_tuning_scores(
    training: TrainingSet, test_df: DataFrame, grids: Sequence[Sequence[Candidate]]
) -> DataFrame:
    """Return each grid's best candidates by raw score and by probability, with both test AUCs.

    Each candidate is fitted once per fold and evaluated on both scores. A score produces no row
    if no candidate has an AUC for it in every fold.
    """
    holdout_df = test_df.filter(training.can_score())

    def evaluate_best(
        dataset: TrainingSet,
        grid: Sequence[Candidate],
        tuned_by: str,
        trials_df: DataFrame,
    ) -> list:
        ranking = rank_candidates(trials_df, grid, dataset.folds)
        if not ranking:
            return []
        best, cv_auc = ranking[0]
        scores_df = best.algorithm.score_model(fit(dataset, best), dataset, holdout_df)
        raw, probability = auc_per_score(scores_df, [RAW, PROBABILITY]).first()
        test_metrics = (
            (sum(raw[c] for c in COUNT_COLUMNS), raw.auc, probability.auc)
            if raw
            else (0, None, None)
        )
        return [
            (best.algorithm.name, tuned_by, grid.index(best), cv_auc, *test_metrics)
        ]

    def evaluate_grid(dataset: TrainingSet, grid: Sequence[Candidate]) -> list:
        raw_trials_df = cross_validate(dataset, grid, [RAW, PROBABILITY])
        probability_cols = {
            name: col(f"{name}_{PROBABILITY}") for name in ("auc", "n_dropped")
        }
        trials = {
            RAW: raw_trials_df,
            PROBABILITY: raw_trials_df.withColumns(probability_cols),
        }
        tasks = [
            partial(evaluate_best, dataset, grid, *item) for item in trials.items()
        ]
        return sum(run_in_parallel(dataset.spark, tasks, dataset.workers), [])

    with training.cached() as cached:
        tasks = [partial(evaluate_grid, cached, grid) for grid in grids]
        rows = sum(run_in_parallel(training.spark, tasks, training.workers), [])
    return local_frame(training.spark, rows, _SCORE_COMPARISON_SCHEMA)


def compare_bayes_types(training: TrainingSet) -> DataFrame:
    """Cross-validate the four naive Bayes model types, scoring by the margin between classes.

    Returns one row per model type and fold whose training split has both classes. ``n_predicted``
    counts the positive margins. The Bernoulli model uses only one-hot features and needs at least
    one.
    """

    def evaluate_fold(dataset: TrainingSet, fold: int) -> list:
        train_split, validation_df = dataset.split_fold(fold)
        if not train_split.has_both_classes:
            return []
        categorical_split = replace(
            train_split, spec=replace(train_split.spec, numeric=())
        )
        model_groups = [
            (train_split, ["multinomial", "complement", "gaussian"]),
            (categorical_split, ["bernoulli"]),
        ]
        tasks = [
            partial(_compute_margins, *group, validation_df) for group in model_groups
        ]
        with persisted(union_all(run_in_parallel(dataset.spark, tasks))) as margins_df:
            counts_df = margins_df.groupBy("kind").agg(
                count("*"), count_if(col("score") > 0)
            )
            metric_rows = counts_df.join(
                roc_auc(margins_df, ["kind"]).drop(*COUNT_COLUMNS), "kind"
            ).collect()
        metrics_by_kind = {kind: metrics for kind, *metrics in metric_rows}
        return [
            (
                kind,
                fold,
                train_split.profile.n_rows,
                *metrics_by_kind.get(kind, (0, 0, None)),
            )
            for _, kinds in model_groups
            for kind in kinds
        ]

    with training.cached() as cached:
        tasks = [partial(evaluate_fold, cached, fold) for fold in range(training.folds)]
        rows = sum(run_in_parallel(training.spark, tasks, training.workers), [])
    return local_frame(training.spark, rows, _TYPE_COMPARISON_SCHEMA)


def _compute_margins(
    fitting: TrainingSet, kinds: Sequence[str], rows: DataFrame
) -> DataFrame:
    models = fit_candidates(
        fitting, [NAIVE_BAYES.candidate(modelType=kind) for kind in kinds]
    )
    margin = F.round(col(RAW) - col("raw_0"), _MARGIN_DECIMALS).alias("score")
    scored_dfs = {
        kind: NAIVE_BAYES.score_model(m, fitting, rows)
        for kind, m in zip(kinds, models)
    }
    return union_all(
        scored_dfs[k].select(lit(k).alias("kind"), "label", margin) for k in kinds
    )
