"""Connected components using union-find within each partition and iterative shuffles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from foldwise.llm.arrays import group_start_mask, mix64, rebatch_by_key
from foldwise.llm.skew import spread_join
from foldwise.workspace import materialize

EDGE_SCHEMA = "node BIGINT, parent BIGINT"

_EDGES_PER_BATCH = 500_000
_ROUNDS_PER_CHECKPOINT = 3


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the root of its connected component.

    Nodes are ordered by hash to avoid long parent chains, regardless of how ids are assigned.
    """
    endpoints = np.concatenate([left, right])
    _, first_indices, node_indices = np.unique(
        mix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = np.arange(len(nodes))
    src = node_indices[: len(left)]
    dst = node_indices[len(left) :]
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in ``edges``.

    ``edges`` is the output of ``build_star_edges`` for any partitioning of a graph's edges. Edges
    are shuffled by child node, which has at most one edge per upstream batch, so a giant component
    never lands in a single task. The expected number of iterations is logarithmic.
    """
    return _compress_paths(_merge_into_forest(edges)).withColumnRenamed(
        "parent", "root"
    )


def _merge_into_forest(edges: DataFrame) -> DataFrame:
    while True:
        for _ in range(_ROUNDS_PER_CHECKPOINT):
            by_child = (
                edges.drop("merged").repartition("node").sortWithinPartitions("node")
            )
            edges = by_child.mapInArrow(
                _merge_parents, f"{EDGE_SCHEMA}, merged BOOLEAN"
            )
        edges = materialize(edges)
        if edges.filter("merged").isEmpty():
            return edges.drop("merged")


def _merge_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", _EDGES_PER_BATCH):
        children = edges["node"].to_numpy()
        nodes, parents = build_star_edges(children, edges["parent"].to_numpy())
        merged = np.full(len(nodes), not group_start_mask(children).all())
        yield pa.record_batch({"node": nodes, "parent": parents, "merged": merged})


def _compress_paths(forest: DataFrame) -> DataFrame:
    while True:
        grandparents = forest.select(
            col("node").alias("parent"), col("parent").alias("grandparent")
        )
        if grandparents.join(forest.select("parent").distinct(), "parent").isEmpty():
            return forest
        joined = spread_join(forest, grandparents, "parent", "left", spread_by=["node"])
        ancestor = coalesce("grandparent", "parent").alias("parent")
        forest = materialize(joined.select("node", ancestor))
