"""Logistic regression and naive Bayes, with single-pass grid scoring from model weights."""

from __future__ import annotations

import math
import sys
from abc import abstractmethod
from collections import ChainMap, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from foldwise.concurrency import run_in_parallel
from foldwise.frames import local_frame, union_all
from foldwise.functions.literals import nested_literal
from foldwise.learning.algorithms.base import (
    PROBABILITY,
    RAW,
    Algorithm,
    Params,
    ParamGrid,
)
from foldwise.learning.grid_scores import GridScorer, blocks_from_scorer
from foldwise.learning.profile import TrainingDataError
from foldwise.learning.training_set import TrainingSet
from foldwise.learning.weights import (
    compute_class_sums,
    extract_classifier_weights,
    compute_naive_bayes_weights,
)
from foldwise.operators.auc import positive_score
from foldwise.operators.linear_scoring import LinearModel, score_linear
from foldwise.operators.vocabulary import encode_binary_label
from foldwise.spec import INTERCEPT_SLOT, FeatureSpec


class LinearAlgorithm(Algorithm):
    """Base class for algorithms that score unencoded rows with ``score_linear``."""

    # Whether the raw score of class 1 is the log-odds. If not, the log-odds are raw_1 - raw_0.
    _raw_is_log_odds = False

    @abstractmethod
    def _fit_weights(
        self,
        param_sets: Sequence[Params],
        fitting: TrainingSet,
        vectors: DataFrame | None,
    ) -> list[LinearModel]:
        """Fit one linear model per parameter set."""

    def score_grid(
        self,
        grid: ParamGrid,
        fitting: TrainingSet,
        vectors: DataFrame | None,
        rows: DataFrame,
    ) -> DataFrame:
        models = self._fit_weights(list(grid.values()), fitting, vectors)
        param_index = nested_literal(list(grid), "ARRAY<INT>")[col("model")]
        scored_df = self.score_weights(models, fitting.spec, rows)
        return scored_df.select(
            param_index.alias("param_index"), "label", RAW, PROBABILITY
        )

    def pack_grid(
        self,
        grid: ParamGrid,
        fitting: TrainingSet,
        vectors: DataFrame | None,
        rows: DataFrame,
        scores: Sequence[str],
    ) -> DataFrame:
        models = dict(
            zip(grid, self._fit_weights(list(grid.values()), fitting, vectors))
        )
        scorer = _build_linear_scorer(models, fitting, self._raw_is_log_odds, scores)
        return blocks_from_scorer(fitting.coded(rows), scorer, scores)

    def score_model(
        self, model: PipelineModel, fitting: TrainingSet, rows: DataFrame
    ) -> DataFrame:
        weights = extract_classifier_weights(model.stages[-1], fitting.slots)
        return self.score_weights([weights], fitting.spec, rows).drop("model")

    def score_weights(
        self, models: Sequence[LinearModel], spec: FeatureSpec, rows: DataFrame
    ) -> DataFrame:
        """Score ``rows`` per model, returning a ``model`` index and the ``score_model`` columns."""
        keep_cols = {"_key": col(spec.key)} if spec.key in rows.columns else {}
        keep_cols["_label"] = encode_binary_label(spec.label, spec.classes)
        log_odds = (
            col("raw_1") if self._raw_is_log_odds else col("raw_1") - col("raw_0")
        )
        return score_linear(
            rows.withColumns(keep_cols), spec, models, keep=list(keep_cols)
        ).select(
            "model",
            *(col(name).alias(name.lstrip("_")) for name in keep_cols),
            "raw_0",
            col("raw_1").alias(RAW),
            (1 / (1 + exp(-log_odds))).alias(PROBABILITY),
        )


def _build_linear_scorer(
    models: Mapping[int, LinearModel],
    fitting: TrainingSet,
    raw_is_log_odds: bool,
    scores: Sequence[str],
) -> GridScorer:
    """Build a batch scorer that matches the summation order of ``score_linear``, so ties agree."""
    n_numeric = len(fitting.spec.numeric)
    n_slots = len(fitting.slots)
    # A category without a slot is encoded as -1, which indexes the trailing zero weight.
    layout = [*fitting.slots, INTERCEPT_SLOT, None]
    weight_matrices = {
        index: np.array([model.get(slot, (0.0, 0.0)) for slot in layout]).T
        for index, model in models.items()
    }

    def compute_raw(weights: np.ndarray, inputs: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(inputs[0]), weights[n_slots])
        for slot_indices in inputs[n_numeric:]:
            total += weights.take(slot_indices)
        for values, weight in zip(inputs, weights[n_slots - n_numeric : n_slots]):
            total += np.where(values == 0, 0.0, values * weight)
        return total

    def score_batch(
        inputs: list[np.ndarray],
    ) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
        for index, (weights_0, weights_1) in weight_matrices.items():
            # Unsmoothed naive Bayes has infinite weights, and large margins overflow ``exp``.
            with np.errstate(invalid="ignore", over="ignore"):
                raw = compute_raw(weights_1, inputs)
                batch_scores = {RAW: raw}
                if PROBABILITY in scores:
                    log_odds = (
                        raw if raw_is_log_odds else raw - compute_raw(weights_0, inputs)
                    )
                    batch_scores[PROBABILITY] = 1 / (1 + np.exp(-log_odds))
            yield index, batch_scores

    return score_batch


class LogisticAlgorithm(LinearAlgorithm):
    """Logistic regression with at most one solver run per grid point.

    The solver is skipped when regularization is guaranteed to zero every coefficient, or when a
    run with a higher ``maxIter`` already converged within this point's iteration limit.
    """

    _raw_is_log_odds = True

    def can_fit(self, fitting: TrainingSet) -> bool:
        # With one class the loss has no minimum, and Spark's fallback always predicts class 1.
        return fitting.has_both_classes

    def fit(
        self, params: Params, fitting: TrainingSet, vectors: DataFrame | None
    ) -> Model:
        return fitting.solve(self.classifier(**params), vectors)

    def _fit_weights(
        self,
        param_sets: Sequence[Params],
        fitting: TrainingSet,
        vectors: DataFrame | None,
    ) -> list[LinearModel]:
        default_max_iter = self.classifier().getMaxIter()
        groups: dict[str, dict[int, Params]] = defaultdict(dict)
        for index, params in enumerate(param_sets):
            shared_params = sorted(
                item for item in params.items() if item[0] != "maxIter"
            )
            groups[repr(shared_params)][index] = {"maxIter": default_max_iter, **params}
        tasks = [
            partial(self._fit_family, group, fitting, vectors)
            for group in groups.values()
        ]
        models = ChainMap(*run_in_parallel(fitting.spark, tasks, fitting.workers))
        return [models[index] for index in range(len(param_sets))]

    def _fit_family(
        self, group: ParamGrid, fitting: TrainingSet, vectors: DataFrame | None
    ) -> dict[int, LinearModel]:
        """Fit grid points that differ only in ``maxIter``, in descending ``maxIter`` order."""
        models, iterations = {}, math.inf
        for index, params in sorted(
            group.items(), key=lambda item: -item[1]["maxIter"]
        ):
            if _zeroes_every_coefficient(params):
                n_negative, n_positive = compute_class_sums(fitting)[:, 0]
                log_odds = math.log(n_positive / n_negative)
                weights = {INTERCEPT_SLOT: (-log_odds, log_odds)}
            elif params["maxIter"] < iterations:
                classifier = self.fit(params, fitting, vectors)
                weights = extract_classifier_weights(classifier, fitting.slots)
                iterations = classifier.summary.totalIterations
            models[index] = weights
        return models


def _zeroes_every_coefficient(params: Params) -> bool:
    """Check whether ``params`` are guaranteed to produce an intercept-only model.

    At the intercept-only solution, the loss gradient for a standardized feature is its covariance
    with the 0/1 label, which is below 0.5 in magnitude. An L1 penalty of at least 0.5 therefore
    keeps every coefficient at zero.
    """
    is_supported = params.keys() <= {"regParam", "elasticNetParam", "maxIter", "tol"}
    return (
        is_supported
        and params.get("regParam", 0) * params.get("elasticNetParam", 0) >= 0.5
    )


class NaiveBayesAlgorithm(LinearAlgorithm):
    """Naive Bayes fitted from the per-class sums already stored in the training profile.

    These are sufficient statistics for the multinomial model, so Spark's estimator is fitted on
    one mean vector per class, weighted by class size. Parameters other than ``smoothing``, such as
    a different ``modelType``, require fitting on the full training data.
    """

    def needs_vectors(self, params: Params) -> bool:
        extra_params = {
            name: value for name, value in params.items() if name != "smoothing"
        }
        return extra_params not in ({}, {"modelType": "multinomial"})

    def score_grid(
        self,
        grid: ParamGrid,
        fitting: TrainingSet,
        vectors: DataFrame | None,
        rows: DataFrame,
    ) -> DataFrame:
        def fit_and_score(index: int) -> DataFrame:
            scored_df = self.fit(grid[index], fitting, vectors).transform(
                fitting.encode(rows)
            )
            return scored_df.select(
                lit(index).alias("param_index"),
                "label",
                positive_score(scored_df, "rawPrediction").alias(RAW),
                positive_score(scored_df, "probability").alias(PROBABILITY),
            )

        closed_form_grid = {
            index: p for index, p in grid.items() if not self.needs_vectors(p)
        }
        tasks = [
            partial(fit_and_score, index)
            for index in grid
            if index not in closed_form_grid
        ]
        if closed_form_grid:
            tasks.append(
                partial(super().score_grid, closed_form_grid, fitting, vectors, rows)
            )
        return union_all(run_in_parallel(fitting.spark, tasks, fitting.workers))

    def pack_grid(
        self,
        grid: ParamGrid,
        fitting: TrainingSet,
        vectors: DataFrame | None,
        rows: DataFrame,
        scores: Sequence[str],
    ) -> DataFrame:
        base_cls = (
            Algorithm
            if any(map(self.needs_vectors, grid.values()))
            else LinearAlgorithm
        )
        return base_cls.pack_grid(self, grid, fitting, vectors, rows, scores)

    def score_model(
        self, model: PipelineModel, fitting: TrainingSet, rows: DataFrame
    ) -> DataFrame:
        is_linear = model.stages[-1].getModelType() == "multinomial"
        base_cls = LinearAlgorithm if is_linear else Algorithm
        return base_cls.score_model(self, model, fitting, rows)

    def fit(
        self, params: Params, fitting: TrainingSet, vectors: DataFrame | None
    ) -> Model:
        if self.needs_vectors(params):
            return fitting.solve(self.classifier(**params), vectors)
        estimator = self.classifier(
            smoothing=_validate_smoothing(params, fitting), weightCol="n"
        )
        # Spark requires positive weights, so an empty class gets the minimum positive float.
        means = [
            (
                float(label),
                n_rows or sys.float_info.min,
                [total / (n_rows or 1) for total in sums],
            )
            for label, (n_rows, *sums) in enumerate(
                compute_class_sums(fitting).tolist()
            )
        ]
        means_df = local_frame(
            fitting.spark, means, "label DOUBLE, n DOUBLE, mean ARRAY<DOUBLE>"
        )
        return estimator.fit(
            means_df.withColumn("features", array_to_vector(col("mean")))
        )

    def _fit_weights(
        self,
        param_sets: Sequence[Params],
        fitting: TrainingSet,
        vectors: DataFrame | None,
    ) -> list[LinearModel]:
        return [
            compute_naive_bayes_weights(fitting, _validate_smoothing(p, fitting))
            for p in param_sets
        ]


def _validate_smoothing(params: Params, fitting: TrainingSet) -> float:
    smoothing = params.get("smoothing", 1.0)
    if smoothing < 0:
        raise ValueError(f"naive Bayes needs a smoothing of 0 or more, not {smoothing}")
    if fitting.spec.numeric and fitting.profile.has_negative_values:
        raise TrainingDataError("naive Bayes cannot be fitted on negative values")
    return smoothing
