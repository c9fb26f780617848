"""Tests that logistic regression grid points share a solver run only if the results would match."""

from foldwise.learning.algorithms import LOGISTIC_REGRESSION
from foldwise.learning.algorithms.linear import LogisticAlgorithm
from foldwise.learning.training_set import TrainingSet
from foldwise.learning.weights import extract_classifier_weights
from tests.toy_problem import SPEC, make_toy_df


def test_fit_is_reused_when_converged_within_lower_max_iter(spark, monkeypatch):
    training = TrainingSet.from_rows(make_toy_df(spark), SPEC)
    grid = LOGISTIC_REGRESSION.grid(
        regParam=[0.45], elasticNetParam=[0, 1], maxIter=[1, 50, 100]
    )
    grid_points = [c.params for c in grid]
    original_fit = LOGISTIC_REGRESSION.fit
    max_iters = []

    def fit_spy(_, params, *args):
        max_iters.append(params["maxIter"])
        return original_fit(params, *args)

    monkeypatch.setattr(LogisticAlgorithm, "fit", fit_spy)
    with training.vectors(len(grid_points)) as vectors:
        expected_weights = [
            extract_classifier_weights(
                original_fit(p, training, vectors), training.slots
            )
            for p in grid_points
        ]
        assert (
            LOGISTIC_REGRESSION._fit_weights(grid_points, training, vectors)
            == expected_weights
        )
    assert sorted(max_iters) == [1, 100, 100]
