"""Fit classifiers together with their encoders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Model, PipelineModel

from foldwise.concurrency import run_in_parallel
from foldwise.learning.algorithms.base import Candidate, count_solver_runs
from foldwise.learning.prediction import PIPELINE_OUTPUTS
from foldwise.learning.profile import TrainingDataError
from foldwise.learning.training_set import TrainingSet


def fit(training: TrainingSet, candidate: Candidate) -> PipelineModel:
    """Fit a candidate and return a standard Spark ML pipeline that encodes and scores raw rows."""
    return fit_candidates(training, [candidate])[0]


def fit_candidates(
    training: TrainingSet, candidates: Sequence[Candidate]
) -> list[PipelineModel]:
    """Fit several candidates in parallel, encoding the training data only once."""
    training.check_policy()
    for algorithm, _ in candidates:
        if not algorithm.can_fit(training):
            counts = dict(training.profile.class_counts)
            raise TrainingDataError(
                f"{algorithm.name} cannot be fitted on the classes {counts}"
            )
    with training.vectors(count_solver_runs(candidates)) as vectors:
        tasks = [
            partial(c.algorithm.fit, c.params, training, vectors) for c in candidates
        ]
        classifiers = run_in_parallel(training.spark, tasks, training.workers)
    return [_build_pipeline_model(training, classifier) for classifier in classifiers]


def _build_pipeline_model(training: TrainingSet, classifier: Model) -> PipelineModel:
    for name in PIPELINE_OUTPUTS:
        classifier.set(
            classifier.getParam(f"{name}Col"), training.spec.output_name(name)
        )
    return PipelineModel([*training.encoder.stages, classifier])
