"""Extract nodes and class counts from fitted trees, and derive shallower trees by pruning."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwise.frames import local_frame
from foldwise.learning.encoding import get_slot_layout
from foldwise.sources.filesystem import GeneratedName
from foldwise.spec import Slot
from foldwise.workspace import shared_folder

TreeModel = DecisionTreeClassificationModel | RandomForestClassificationModel
ClassCounts = tuple[int, int]

NODE_SCHEMA = """tree_no INT, node_no BIGINT, input_column STRING, threshold DOUBLE,
    category STRING, count_0 BIGINT, count_1 BIGINT"""


@dataclass(frozen=True)
class Node:
    """A tree node with its training class counts and, for internal nodes, its split and children.

    A row goes to the left child if a numeric slot is at most ``left_value``, or if an
    indicator slot equals it.
    """

    counts: ClassCounts
    slot: int | None = None
    left_value: float | None = None
    children: tuple[Node, ...] = ()

    def leaf_counts(self, max_depth: int) -> list[ClassCounts]:
        """Return the counts each original leaf maps to when pruned to ``max_depth``, left to right.

        Trees are grown greedily from the root, so a shallower tree equals a truncated deeper one
        after collapsing, as Spark does, every subtree whose leaves all predict the same class.
        """
        child_counts = [
            counts
            for child in self.children
            for counts in child.leaf_counts(max_depth - 1)
        ]
        predictions = {positives > negatives for negatives, positives in child_counts}
        if max_depth > 0 and len(predictions) == 2:
            return child_counts
        return [self.counts] * max(len(child_counts), 1)

    def rules(self, slots: Sequence[Slot], node_no: int = 1) -> Iterator[tuple]:
        """Yield ``(node_no, input_column, threshold, category, count_0, count_1)`` per node."""
        if not self.children:
            yield node_no, None, None, None, *self.counts
            return
        column, category = slots[self.slot]
        is_numeric = category is None
        yield node_no, column, (
            self.left_value if is_numeric else None
        ), category, *self.counts
        matches_go_left = not is_numeric and self.left_value == 1
        false_child, true_child = (
            reversed(self.children) if matches_go_left else self.children
        )
        yield from false_child.rules(slots, 2 * node_no)
        yield from true_child.rules(slots, 2 * node_no + 1)


def read_trees(spark: SparkSession, classifier: TreeModel) -> list[Node]:
    """Return the root node of each tree in the classifier.

    PySpark exposes class counts only in a saved model, so the model is saved and read back. This
    collects only one row per node of a model that is already in memory.
    """
    shared_dir = shared_folder(spark)
    temp_name = GeneratedName("tree-nodes")
    try:
        classifier.write().session(spark).save(temp_name.under(shared_dir))
        nodes_df = spark.read.parquet(f"{temp_name.under(shared_dir)}/data")
        if isinstance(classifier, RandomForestClassificationModel):
            nodes_df = nodes_df.select("treeID", "nodeData.*")
        else:
            nodes_df = nodes_df.withColumn("treeID", lit(0))
        nodes = {(row.treeID, row.id): row for row in nodes_df.collect()}
    finally:
        temp_name.remove_from(spark, shared_dir)

    def build_node(tree_id: int, node_id: int) -> Node:
        row = nodes[tree_id, node_id]
        counts = tuple(map(round, row.impurityStats))
        if row.leftChild < 0:
            return Node(counts)
        split = row["split"]
        children = build_node(tree_id, row.leftChild), build_node(
            tree_id, row.rightChild
        )
        return Node(
            counts, split.featureIndex, split.leftCategoriesOrThreshold[0], children
        )

    return [
        build_node(tree_id, 0) for tree_id in sorted({tree_id for tree_id, _ in nodes})
    ]


def node_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Export a fitted tree or forest pipeline as readable rules over the unencoded columns.

    For a forest, the class counts come from each tree's bootstrap sample.
    """
    slots = get_slot_layout(model)
    roots = read_trees(spark, model.stages[-1])
    rules = [
        (tree_no, *rule)
        for tree_no, root in enumerate(roots)
        for rule in root.rules(slots)
    ]
    return local_frame(spark, rules, NODE_SCHEMA)
