"""Tests comparing cross-validation with independent fits of each grid point."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator

from foldwise.learning.algorithms import (
    ALGORITHMS,
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
)
from foldwise.learning.algorithms.base import PROBABILITY, RAW
from foldwise.learning.fitting import fit_candidates
from foldwise.learning.prediction import predict
from foldwise.learning.profile import TrainingDataError
from foldwise.learning.training_set import TrainingSet
from foldwise.learning.tuning import cross_validate, rank_candidates
from foldwise.operators.score_blocks import count_pairs
from tests.support import assert_rows, pairwise_auc
from tests.toy_problem import SPEC, INVALID_ROWS, make_toy_df

RARE_CATEGORY_ROWS = [
    (-10 - key, "yes", 1.0, 1.0, f"rare {key}", "box") for key in range(6)
]


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.from_rows(
        make_toy_df(spark, extra=INVALID_ROWS + RARE_CATEGORY_ROWS), SPEC, "skip"
    )


def test_default_grids_vary_last_parameter_fastest():
    assert [len(algorithm.grid()) for algorithm in ALGORITHMS] == [27, 12, 7, 12]
    param_values = [
        tuple(candidate.params.values()) for candidate in DECISION_TREE.grid()
    ]
    assert param_values[:4] == [(1, 20), (1, 40), (1, 80), (2, 20)]


@pytest.mark.parametrize(
    "grid",
    [
        LOGISTIC_REGRESSION.grid(
            regParam=[0.05, 0.5, 2], elasticNetParam=[0, 1], maxIter=[1, 5]
        ),
        DECISION_TREE.grid(maxDepth=[0, 1, 2, 3, 6, 10], maxBins=[4, 40]),
        NAIVE_BAYES.grid(
            smoothing=[0.5, 20], modelType=["multinomial", "complement", "gaussian"]
        ),
        RANDOM_FOREST.grid(maxDepth=[1, 2, 4], numTrees=[1, 5, 20]),
        [algorithm.candidate() for algorithm in ALGORITHMS],
    ],
    ids=["logistic", "tree", "bayes", "forest", "mixed"],
)
def test_cross_validation_matches_independent_fits(training, grid):
    train_split = TrainingSet.from_rows(training.rows.where("fold != 2"), SPEC, "skip")
    expected = []
    for index, model in enumerate(fit_candidates(train_split, grid)):
        scored_pdf = predict(
            model, training.rows.where("fold = 2"), ["label"]
        ).toPandas()
        # Round to restore ties lost to floating-point error. Skip Gaussian models, whose
        # probabilities have real differences at that scale.
        if grid[index].params.get("modelType") != "gaussian":
            scored_pdf = scored_pdf.round(12)
        aucs = [
            pairwise_auc(scored_pdf.label, scored_pdf[name])
            for name in ("raw_1", "probability")
        ]
        expected.append(
            (
                index,
                2,
                train_split.profile.n_rows,
                len(scored_pdf),
                0,
                aucs[0],
                0,
                aucs[1],
            )
        )
    trials_df = cross_validate(training, grid, [RAW, PROBABILITY], only_folds=[2])
    assert_rows(trials_df.drop("params"), expected)


def test_grid_point_auc_is_independent_of_other_points(training):
    grid = RANDOM_FOREST.grid(maxDepth=[3, 6], numTrees=[5, 20])
    single_point_df, full_grid_df = (
        cross_validate(training, g, only_folds=[0]) for g in (grid[:1], grid)
    )
    assert_rows(full_grid_df.where("param_index = 0"), single_point_df.collect())


def test_ranking_matches_spark_cross_validator(spark):
    training = TrainingSet.from_rows(make_toy_df(spark), SPEC, "keep")
    grid = NAIVE_BAYES.grid(smoothing=[1.0, 50.0, 500.0])
    estimator = NAIVE_BAYES.classifier()
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=[{estimator.smoothing: c.params["smoothing"]} for c in grid],
        evaluator=BinaryClassificationEvaluator(numBins=0),
        foldCol="fold",
    ).fit(training.encoder.transform(training.rows))
    ranking = rank_candidates(cross_validate(training, grid), grid, folds=3)
    assert [auc for _, auc in ranking] == pytest.approx(
        sorted(cv_model.avgMetrics, reverse=True)
    )
    assert ranking[0][0].params["smoothing"] == cv_model.bestModel.getSmoothing()


def test_ranking_handles_ties_dropped_rows_and_incomplete_candidates(frame):
    aucs = {
        "dropped rows": [0.9, 0.9],
        "incomplete": [0.99, None],
        "first of a tie": [0.1, 0.7],
        "second of a tie": [0.3, 0.5 + 1e-15],
        "best": [0.5, 0.5],
    }
    trials_df = frame(
        [
            (index, fold, auc, int(name == "dropped rows"))
            for index, name in enumerate(aucs)
            for fold, auc in enumerate(aucs[name])
        ],
        "param_index INT, fold INT, auc DOUBLE, n_dropped BIGINT",
    )
    ranking = [name for name, _ in rank_candidates(trials_df, list(aucs), folds=2)]
    assert ranking == ["best", "first of a tie", "second of a tie", "dropped rows"]


def test_strict_tuning_raises_when_category_is_in_only_one_fold(spark):
    training = TrainingSet.from_rows(make_toy_df(spark, extra=RARE_CATEGORY_ROWS), SPEC)
    with pytest.raises(TrainingDataError, match="only fold . has the colour 'rare"):
        cross_validate(training, NAIVE_BAYES.grid())


@pytest.mark.parametrize("kept", ["y = 'no'", "false"])
def test_missing_class_returns_all_trials_with_null_auc(spark, kept):
    training = TrainingSet.from_rows(make_toy_df(spark).where(kept), SPEC, "skip")
    trials = cross_validate(
        training, [algorithm.candidate() for algorithm in ALGORITHMS]
    ).collect()
    assert [trial.auc for trial in trials] == [None] * 12
    assert sum(trial.n_scored for trial in trials) == 4 * training.profile.n_rows


def test_fold_scores_are_shuffled_as_one_block_per_grid_point_and_task(
    training, monkeypatch
):
    block_counts = []

    def count_pairs_spy(blocks_df, by):
        block_counts.append(blocks_df.count())
        return count_pairs(blocks_df, by)

    monkeypatch.setattr("foldwise.operators.auc.count_pairs", count_pairs_spy)
    cross_validate(training, LOGISTIC_REGRESSION.grid(maxIter=[1, 2]), only_folds=[0])
    assert block_counts == [2]
