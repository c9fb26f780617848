"""Extract and compute per-feature weights for linear models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession

from foldwise.frames import local_frame
from foldwise.learning.encoding import get_slot_layout
from foldwise.learning.training_set import TrainingSet
from foldwise.operators.linear_scoring import LinearModel
from foldwise.spec import INTERCEPT_SLOT, Slot

WEIGHT_SCHEMA = "input_column STRING, category STRING, weight_0 DOUBLE, weight_1 DOUBLE"


def extract_classifier_weights(
    classifier: LogisticRegressionModel | NaiveBayesModel, slots: Sequence[Slot]
) -> LinearModel:
    """Return the weights that reproduce a fitted classifier's raw scores from unscaled inputs."""
    if isinstance(classifier, NaiveBayesModel):
        if classifier.getModelType() != "multinomial":
            raise ValueError(
                f"{classifier.getModelType()} naive Bayes is not a table of weights"
            )
        weights = np.column_stack([classifier.pi.toArray(), classifier.theta.toArray()])
    else:
        log_odds = np.append(classifier.intercept, classifier.coefficients.toArray())
        weights = np.array([-log_odds, log_odds])
    return _to_linear_model(weights, slots)


def compute_class_sums(training_set: TrainingSet) -> np.ndarray:
    """Return the row count followed by the sum of each feature slot, for classes 0 and 1."""
    slots = [INTERCEPT_SLOT, *training_set.slots]
    class_totals = [
        training_set.profile.totals(label) for label in training_set.spec.classes
    ]
    return np.array(
        [[totals[slot] for slot in slots] for totals in class_totals], float
    )


def compute_naive_bayes_weights(
    training_set: TrainingSet, smoothing: float
) -> LinearModel:
    """Compute multinomial naive Bayes log priors and log likelihoods from the profile alone.

    The prior is smoothed too, as in Spark ML. Without smoothing, weights can be infinite.
    """
    counts, sums = np.hsplit(compute_class_sums(training_set) + smoothing, [1])
    with np.errstate(divide="ignore", invalid="ignore"):
        probabilities = np.hstack(
            [counts / counts.sum(), sums / sums.sum(axis=1, keepdims=True)]
        )
        return _to_linear_model(np.log(probabilities), training_set.slots)


def weight_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a linear pipeline's weights, one row per slot. The intercept has a null input column."""
    weights = extract_classifier_weights(model.stages[-1], get_slot_layout(model))
    return local_frame(
        spark, [(*slot, *pair) for slot, pair in weights.items()], WEIGHT_SCHEMA
    )


def _to_linear_model(weights: np.ndarray, slots: Sequence[Slot]) -> LinearModel:
    return dict(
        zip([INTERCEPT_SLOT, *slots], map(tuple, weights.T.tolist()), strict=True)
    )
