"""Regularization paths for converged logistic regression, showing the fit/sparsity trade-off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldwise.frames import local_frame
from foldwise.learning.algorithms import LOGISTIC_REGRESSION
from foldwise.learning.algorithms.base import RAW, Candidate
from foldwise.learning.fitting import fit_candidates
from foldwise.learning.training_set import TrainingSet
from foldwise.learning.weights import extract_classifier_weights
from foldwise.operators.auc import roc_auc

PATH_SCHEMA = "reg_param DOUBLE, elastic_net_param DOUBLE, objective DOUBLE, n_nonzero INT, auc DOUBLE"


def build_converged_candidate(reg_param: float, elastic_net_param: float) -> Candidate:
    """Build a logistic regression candidate configured to run to convergence."""
    return LOGISTIC_REGRESSION.candidate(
        regParam=reg_param, elasticNetParam=elastic_net_param, maxIter=1_000, tol=1e-10
    )


def compute_regularization_path(
    training: TrainingSet, test_df: DataFrame, penalties: Sequence[tuple[float, float]]
) -> DataFrame:
    """Return the final objective, non-zero coefficient count and test AUC for each penalty.

    Penalties are ``(reg_param, elastic_net_param)`` pairs. The result is empty if the training
    set is missing a class.
    """
    if not training.has_both_classes:
        return local_frame(training.spark, [], PATH_SCHEMA)
    models = fit_candidates(
        training, [build_converged_candidate(*penalty) for penalty in penalties]
    )
    classifiers = [model.stages[-1] for model in models]
    weights = [
        extract_classifier_weights(classifier, training.slots)
        for classifier in classifiers
    ]
    holdout_df = test_df.filter(training.can_score())
    scores_df = LOGISTIC_REGRESSION.score_weights(weights, training.spec, holdout_df)
    auc_df = roc_auc(scores_df.withColumnRenamed(RAW, "score"), ["model"])
    auc_by_model = dict(auc_df.select("model", "auc").collect())
    rows = [
        (
            *penalty,
            classifier.summary.objectiveHistory[-1],
            int(classifier.coefficients.numNonzeros()),
            auc_by_model.get(model_index),
        )
        for model_index, (penalty, classifier) in enumerate(zip(penalties, classifiers))
    ]
    return local_frame(training.spark, rows, PATH_SCHEMA)
