"""A quality classifier based on a generalized additive model with pairwise interactions (GA2M).

Following Lou, Caruana, Gehrke and Hooker, cyclic boosting fits a depth-two tree to one feature at a
time. Each feature's trees are summed into a lookup table over its bins. The feature pairs that best
explain the residuals are then fitted the same way, producing two-dimensional tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, explode, struct

from foldwise.llm.arrays import sigmoid
from foldwise.llm.documents import text_or_empty
from foldwise.llm.labelled import MAX_EXAMPLES, collect_labelled_features
from foldwise.llm.text_statistics import feature_array

_FEATURE_BINS = 128
_PAIR_BINS = 8
_TREE_DEPTH = 2
# Added to each leaf's Hessian sum to shrink leaves with few examples toward zero.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds contributions over the bins of a feature or feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        axes = zip(self.features, self.edges, strict=True)
        bins = [np.searchsorted(edges, values[:, feature]) for feature, edges in axes]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and additive ``terms`` over the columns of a feature matrix."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``values``."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return sigmoid(log_odds)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> AdditiveModel:
    """Fit a classifier for ``label`` 1 on the text statistics of up to ``max_examples`` documents.

    See ``sample_labelled_docs`` for label edge cases. With no examples, every text scores 0.5.
    """
    return fit_additive_model(*collect_labelled_features(docs, labels, max_examples))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each input row as a ``row`` struct with ``score``, its probability of being good.

    Scoring requires no shuffle. Null text is treated as empty, and texts are never truncated.
    Only ``text`` is read, so null ids and duplicate rows pass through.
    """

    @arrow_udf("double")
    def predict_proba(features: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy().reshape(len(features), -1)
        return pa.array(model.probabilities(values))

    # A Python UDF argument cannot contain nested lambdas; explode forces separate evaluation.
    features = explode(array(feature_array(text_or_empty()))).alias("features")
    featurized = docs.select(struct("*").alias("row"), features)
    return featurized.select("row", predict_proba("features").alias("score"))


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    n_pairs: int = 6,
    cycles: int = 50,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Boost one main effect per column of ``values``, then the top ``n_pairs`` interactions."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if labels.all() or not labels.any():
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    def build_histograms(term: Term, cells: np.ndarray) -> np.ndarray:
        predictions = sigmoid(log_odds)
        derivatives = (labels - predictions, predictions * (1 - predictions))
        histograms = [
            np.bincount(cells, derivative, term.table.size)
            for derivative in derivatives
        ]
        return np.reshape(histograms, (2, *term.table.shape))

    def boost(terms: list[Term]) -> None:
        term_cells = [(term, term.cells(values)) for term in terms]
        for term, cells in term_cells * cycles:
            step = learning_rate * _fit_tree(build_histograms(term, cells), _TREE_DEPTH)
            term.table[...] += step
            log_odds[...] += step.ravel()[cells]

    def estimate_gain(term: Term) -> float:
        histograms = build_histograms(term, term.cells(values))
        return (histograms[0] * _fit_tree(histograms, _TREE_DEPTH)).sum()

    columns = range(values.shape[1])
    main_effects = [_init_term(values, (column,), _FEATURE_BINS) for column in columns]
    boost(main_effects)
    candidates = [
        _init_term(values, pair, _PAIR_BINS) for pair in combinations(columns, 2)
    ]
    interactions = sorted(candidates, key=estimate_gain, reverse=True)[:n_pairs]
    boost(interactions)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _init_term(values: np.ndarray, features: tuple[int, ...], n_bins: int) -> Term:
    edges = tuple(
        _compute_bin_edges(values[:, feature], n_bins) for feature in features
    )
    return Term(features, edges, np.zeros([len(axis) + 1 for axis in edges]))


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints of observed values at quantiles, and at equal steps to resolve the tails."""
    unique_values = np.unique(column)
    q = np.arange(n_bins) / n_bins
    cuts = np.concatenate(
        [np.quantile(column, q), unique_values[0] + q * np.ptp(unique_values)]
    )
    upper_indices = np.unique(np.searchsorted(unique_values, cuts, side="right"))
    upper_indices = upper_indices[upper_indices < len(unique_values)]
    return (unique_values[upper_indices - 1] + unique_values[upper_indices]) / 2


def _fit_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree to residual and Hessian histograms and return each cell's Newton step."""
    total = histograms.reshape(2, -1).sum(axis=1)
    best_gain, best_split = _leaf_gain(total), None
    for axis in range(1, histograms.ndim if depth else 0):
        marginals = (
            np.moveaxis(histograms, axis, 1)
            .reshape(2, histograms.shape[axis], -1)
            .sum(axis=2)
        )
        left = marginals.cumsum(axis=1)[:, :-1]
        gains = _leaf_gain(left) + _leaf_gain(total[:, None] - left)
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.argmax() + 1)
    if best_split is None:
        return np.full(histograms.shape[1:], total[0] / (total[1] + _L2_REGULARIZATION))
    axis, split_index = best_split
    subtrees = [
        _fit_tree(child, depth - 1)
        for child in np.split(histograms, [split_index], axis)
    ]
    return np.concatenate(subtrees, axis - 1)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)
