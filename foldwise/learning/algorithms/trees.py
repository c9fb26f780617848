"""Decision trees and random forests that reuse the deepest model for shallower grid points."""

from __future__ import annotations

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.concurrency import run_in_parallel
from foldwise.learning.algorithms.base import (
    PROBABILITY,
    RAW,
    Algorithm,
    Params,
    ParamGrid,
)
from foldwise.learning.grid_scores import GridScorer, blocks_from_scorer
from foldwise.learning.nodes import ClassCounts, Node, TreeModel, read_trees
from foldwise.learning.training_set import TrainingSet
from foldwise.spec import FeatureSpec, Slot

# A leaf index (left to right), or a split on a column of ``index_features``:
# ``(column, lower bound, upper bound, child if within bounds, child otherwise)``.
_CompiledNode = int | tuple

# One grid point's model: each leaf's raw score and positive fraction, keyed by global tree index.
_LeafValues = dict[int, np.ndarray]


class TreeAlgorithm(Algorithm):
    """Base class that fits one model per group of grid points differing only in ``maxDepth``.

    Trees are grown greedily, so a shallower model is an exact truncation of the group's deepest
    model. Its scores are looked up from the leaves that a row reaches in the deepest model.
    """

    @abstractmethod
    def _raw_score(self, counts: ClassCounts) -> float:
        """Return a leaf's contribution to the raw score of class 1."""

    def fit(
        self, params: Params, fitting: TrainingSet, vectors: DataFrame | None
    ) -> TreeModel:
        return fitting.solve(
            self.classifier(**{"seed": fitting.seed, **params}), vectors
        )

    def score_grid(
        self,
        grid: ParamGrid,
        fitting: TrainingSet,
        vectors: DataFrame | None,
        rows: DataFrame,
    ) -> DataFrame:
        indexed_df = fitting.coded(rows.filter(fitting.can_score()))
        return _score_rows(indexed_df, self._grow_grid(grid, fitting, vectors))

    def pack_grid(
        self,
        grid: ParamGrid,
        fitting: TrainingSet,
        vectors: DataFrame | None,
        rows: DataFrame,
        scores: Sequence[str],
    ) -> DataFrame:
        scorer = self._grow_grid(grid, fitting, vectors)
        return blocks_from_scorer(fitting.coded(rows), scorer, scores)

    def _grow_grid(
        self, grid: ParamGrid, fitting: TrainingSet, vectors: DataFrame
    ) -> GridScorer:
        groups = self._families(grid)
        tasks = [
            partial(self._grow_deepest, group, fitting, vectors) for group in groups
        ]
        roots_by_group = run_in_parallel(fitting.spark, tasks, fitting.workers)

        spec, slots = fitting.spec, fitting.slots
        trees: list[_CompiledNode] = []
        models: dict[int, _LeafValues] = {}
        for group, roots in zip(groups, roots_by_group):
            for index, params in group.items():
                indexed_roots = enumerate(roots, start=len(trees))
                models[index] = {
                    i: self._leaf_values(root, params) for i, root in indexed_roots
                }
            trees += [_compile_node(root, spec, slots, count()) for root in roots]
        return _build_tree_scorer(trees, models)

    def _leaf_values(self, root: Node, params: Params) -> np.ndarray:
        leaves = root.leaf_counts(params["maxDepth"])
        return np.array(
            [(self._raw_score(leaf), _positive_fraction(leaf)) for leaf in leaves],
            float,
        )

    def _families(self, grid: ParamGrid) -> list[ParamGrid]:
        default_depth = self.classifier().getMaxDepth()
        groups: dict[str, dict[int, Params]] = defaultdict(dict)
        for index, params in grid.items():
            shared_params = sorted(
                item for item in params.items() if item[0] != "maxDepth"
            )
            groups[repr(shared_params)][index] = {"maxDepth": default_depth, **params}
        return list(groups.values())

    def _grow_deepest(
        self, group: ParamGrid, fitting: TrainingSet, vectors: DataFrame
    ) -> list[Node]:
        deepest_params = max(group.values(), key=lambda params: params["maxDepth"])
        return read_trees(fitting.spark, self.fit(deepest_params, fitting, vectors))


def _compile_node(
    node: Node, spec: FeatureSpec, slots: Sequence[Slot], leaf_ids: Iterator[int]
) -> _CompiledNode:
    if not node.children:
        return next(leaf_ids)
    left, right = (
        _compile_node(child, spec, slots, leaf_ids) for child in node.children
    )
    name, category = slots[node.slot]
    col_index = spec.features.index(name)
    if category is None:
        return col_index, -np.inf, node.left_value, left, right
    true_child, false_child = (left, right) if node.left_value == 1 else (right, left)
    return col_index, node.slot, node.slot, true_child, false_child


def _build_tree_scorer(
    trees: Sequence[_CompiledNode], models: dict[int, _LeafValues]
) -> GridScorer:
    """Build a scorer that traverses each tree once per batch and sums leaf values per model."""

    def predict_leaves(root: _CompiledNode, inputs: list[np.ndarray]) -> np.ndarray:
        leaf_ids = np.empty(len(inputs[0]), np.int32)
        stack = [(root, np.arange(len(leaf_ids)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaf_ids[rows] = node
            elif len(rows):
                col_index, lower_bound, upper_bound, true_child, false_child = node
                values = inputs[col_index].take(rows)
                mask = (values >= lower_bound) & (values <= upper_bound)
                stack += [
                    (true_child, rows.compress(mask)),
                    (false_child, rows.compress(~mask)),
                ]
        return leaf_ids

    def score_batch(
        inputs: list[np.ndarray],
    ) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
        leaf_ids_by_tree = [predict_leaves(tree, inputs) for tree in trees]
        for index, model in models.items():
            totals = sum(
                values.take(leaf_ids_by_tree[i], axis=0) for i, values in model.items()
            )
            yield index, {RAW: totals[:, 0], PROBABILITY: totals[:, 1] / len(model)}

    return score_batch


def _score_rows(indexed_df: DataFrame, scorer: GridScorer) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, scores in scorer(
                [column.to_numpy() for column in batch.columns[:-1]]
            ):
                indices = np.full(batch.num_rows, index, np.int32)
                yield pa.record_batch(
                    {"param_index": indices, "label": batch["label"], **scores}
                )

    schema = f"param_index INT, label DOUBLE, {RAW} DOUBLE, {PROBABILITY} DOUBLE"
    return indexed_df.mapInArrow(score_batches, schema)


def _positive_fraction(counts: ClassCounts) -> float:
    return counts[1] / sum(counts) if any(counts) else 0.0


class DecisionTreeAlgorithm(TreeAlgorithm):
    """A single decision tree. The raw score is the leaf's positive-class count."""

    def _raw_score(self, counts: ClassCounts) -> float:
        return counts[1]


class RandomForestAlgorithm(TreeAlgorithm):
    """An ensemble of bootstrapped trees. The raw score sums the leaves' positive fractions."""

    def _raw_score(self, counts: ClassCounts) -> float:
        return _positive_fraction(counts)
