"""The algorithm interface used by hyperparameter tuning and experiments."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame

from foldwise.learning.grid_scores import blocks_from_rows
from foldwise.learning.prediction import predict
from foldwise.learning.training_set import TrainingSet

# The two positive-class score types, also used as column names.
RAW = "raw"
PROBABILITY = "probability"

# Hyperparameter values keyed by Spark ML parameter name, and parameter sets keyed by index.
Params = Mapping[str, object]
ParamGrid = Mapping[int, Params]


class Candidate(NamedTuple):
    """An algorithm paired with one set of hyperparameters."""

    algorithm: Algorithm
    params: Params


def count_solver_runs(candidates: Sequence[Candidate]) -> int:
    """Count the candidates that need a Spark solver, and therefore feature vectors."""
    return sum(algorithm.needs_vectors(params) for algorithm, params in candidates)


@dataclass(frozen=True, eq=False)
class Algorithm(ABC):
    """A Spark ML classifier with default hyperparameters and an optimized grid search strategy.

    Attributes:
        axes: The values of each hyperparameter in the default grid.
        untuned: The hyperparameters to use without tuning.
    """

    name: str
    classifier: type[Estimator]
    axes: Mapping[str, Sequence]
    untuned: Params

    def grid(self, **axes: Sequence) -> list[Candidate]:
        """Build the Cartesian product of the given or default axes; the last varies fastest."""
        axes = axes or self.axes
        return [
            Candidate(self, dict(zip(axes, values)))
            for values in product(*axes.values())
        ]

    def candidate(self, **overrides: object) -> Candidate:
        """Build a candidate from the untuned hyperparameters and any ``overrides``."""
        return Candidate(self, {**self.untuned, **overrides})

    def needs_vectors(self, params: Params) -> bool:
        """Check whether fitting with ``params`` requires ``TrainingSet.vectors``."""
        return True

    def can_fit(self, fitting: TrainingSet) -> bool:
        """Check whether the training set has enough data to fit a model."""
        return fitting.profile.n_rows > 0

    @abstractmethod
    def fit(
        self, params: Params, fitting: TrainingSet, vectors: DataFrame | None
    ) -> Model:
        """Fit a standard Spark ML classification model with the given hyperparameters."""

    @abstractmethod
    def score_grid(
        self,
        grid: ParamGrid,
        fitting: TrainingSet,
        vectors: DataFrame | None,
        rows: DataFrame,
    ) -> DataFrame:
        """Fit every grid point and score ``rows`` as ``(param_index, label, raw, probability)``."""

    def pack_grid(
        self,
        grid: ParamGrid,
        fitting: TrainingSet,
        vectors: DataFrame | None,
        rows: DataFrame,
        scores: Sequence[str],
    ) -> DataFrame:
        """Return the requested ``scores`` from ``score_grid`` as sorted blocks.

        Expects ``rows`` that satisfy ``can_score``.
        """
        return blocks_from_rows(self.score_grid(grid, fitting, vectors, rows), scores)

    def score_model(
        self, model: PipelineModel, fitting: TrainingSet, rows: DataFrame
    ) -> DataFrame:
        """Score labelled ``rows`` with a pipeline fitted on ``fitting``.

        Returns ``(label, raw_0, raw, probability)``, preceded by ``key`` if the input has one.
        """
        spec = fitting.spec
        key_cols = [spec.key] if spec.key in rows.columns else []
        rows = rows.select(*key_cols, spec.label, *spec.features)
        scored_df = predict(model, rows, [*key_cols, spec.output_name("label")]).drop(
            "prediction"
        )
        return scored_df.toDF(
            *["key"] * len(key_cols), "label", "raw_0", RAW, PROBABILITY
        )
