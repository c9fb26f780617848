"""Partition-local scoring of parameter grids and worker pool sharing across tuning runs."""

import threading
from dataclasses import replace

import pytest
from pyspark.ml.classification import LogisticRegression

from foldwise.learning.algorithms import (
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
)
from foldwise.learning.algorithms.base import PROBABILITY, RAW, count_solver_runs
from foldwise.learning.experiment import RunSettings, run_experiments
from foldwise.learning.training_set import TrainingSet
from foldwise.learning.tuning import cross_validate
from foldwise.operators.auc import auc_per_score
from foldwise.sources.run_store import RunStore
from tests.support import assert_rows
from tests.toy_problem import SPEC, make_toy_df

# Without smoothing, naive Bayes assigns an infinite weight to a colour seen only in negative rows.
NEGATIVE_ONLY_ROWS = [(-10 - key, "no", 0.0, 1.0, "grey", "box") for key in range(12)]
BAYES_GRID = NAIVE_BAYES.grid(smoothing=[0.0, 1.0])


@pytest.mark.parametrize(
    ("grid", "spec", "policy"),
    [
        (
            LOGISTIC_REGRESSION.grid(regParam=[2], elasticNetParam=[0, 1], maxIter=[2]),
            SPEC,
            "skip",
        ),
        (DECISION_TREE.grid(maxDepth=[1, 3]), SPEC, "skip"),
        (RANDOM_FOREST.grid(maxDepth=[1, 3], numTrees=[3]), SPEC, "keep"),
        (BAYES_GRID, SPEC, "keep"),
        (BAYES_GRID, replace(SPEC, numeric=()), "skip"),
        (BAYES_GRID, replace(SPEC, categorical=()), "skip"),
    ],
    ids=["logistic", "tree", "forest", "bayes", "no numerics", "no categoricals"],
)
def test_grid_aucs_match_row_level_aucs_without_materializing_score_rows(
    spark, monkeypatch, grid, spec, policy
):
    training = TrainingSet.from_rows(
        make_toy_df(spark, extra=NEGATIVE_ONLY_ROWS), spec, policy
    )
    train_split, validation_split = training.split_fold(0)
    params_by_index = {index: candidate.params for index, candidate in enumerate(grid)}
    with train_split.vectors(count_solver_runs(grid)) as vectors:
        scores_df = grid[0].algorithm.score_grid(
            params_by_index, train_split, vectors, validation_split
        )
    metric_cols = [
        f"{score}.{name}"
        for score in (RAW, PROBABILITY)
        for name in ("n_dropped", "auc")
    ]
    auc_df = auc_per_score(scores_df, [RAW, PROBABILITY], ["param_index"])
    expected = auc_df.select("param_index", *metric_cols).collect()

    monkeypatch.delattr("foldwise.operators.auc.pack_scores")
    trials = cross_validate(training, grid, [RAW, PROBABILITY], only_folds=[0])
    assert_rows(trials.drop("fold", "params", "n_fit", "n_scored"), expected)


def test_larger_grid_uses_idle_workers_from_other_runs(spark, tmp_path, monkeypatch):
    original_fit = LogisticRegression.fit
    active_fits = []
    active_counts = []
    overlap_event = threading.Event()

    def fit_spy(estimator, vectors):
        active_fits.append(estimator)
        active_counts.append(len(active_fits))
        if len(active_fits) == 1:
            overlap_event.wait(timeout=30)
        overlap_event.set()
        model = original_fit(estimator, vectors)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    training = TrainingSet.from_rows(make_toy_df(spark), SPEC, folds=2, workers=2)
    grids = LOGISTIC_REGRESSION.grid(regParam=[0.1, 0.2], maxIter=[1]), [
        NAIVE_BAYES.candidate()
    ]
    run_experiments(
        RunStore(spark, str(tmp_path)), training, None, list(map(RunSettings, grids))
    )
    assert max(active_counts) == 2 and len(active_counts) == 5


@pytest.mark.parametrize("policy", ["skip", "keep"])
def test_cached_folds_remap_category_codes_without_string_comparison(
    spark, monkeypatch, policy
):
    rare_rows = [(-10 - key, "yes", 1.0, 1.0, f"rare {key}", "box") for key in range(6)]
    training = TrainingSet.from_rows(make_toy_df(spark, extra=rare_rows), SPEC, policy)
    expected = training.split_fold(1)[0].coded(training.rows).collect()
    with training.cached() as cached:
        monkeypatch.delattr("foldwise.learning.batches.category_code")
        train_split, _ = cached.split_fold(1)
        assert train_split.slots != training.slots
        assert sorted(train_split.coded(cached.rows).collect()) == sorted(expected)
