"""Score rows with decision trees and forests that are stored as a table of nodes.

A node is ``(run_id, tree_no, node_no, input_column, threshold, category, count_0, count_1)``.
The root is node 1. From node n a row goes to 2n+1 if its numeric feature exceeds the threshold or
its categorical feature equals the category, and otherwise to 2n. Traversal ends at a leaf, whose
input column is null, or at a node whose selected child is missing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    inline,
    left,
    length,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from foldwise.frames import collect_at_most, union_all
from foldwise.functions.literals import nested_literal
from foldwise.functions.vectors import category_code
from foldwise.operators.copies import (
    DEDUP_COLUMNS,
    deduplicate_with_counts,
    restore_duplicates,
)
from foldwise.operators.ordering import row_position, scan_groups
from foldwise.spec import FeatureSpec
from foldwise.workspace import materialize

MAX_INLINE_NODES = 50_000

# A batch needs at most one ancestor and one child from other batches on each of 64 levels.
_MAX_CONTEXT_NODES = 128

# The smallest probability that rounds above 0.5 at 12 decimals, so that floating-point
# summation order never breaks a tie.
_POSITIVE_THRESHOLD = 0.500_000_000_000_5

_TRANSITION_SCHEMA = (
    "STRUCT<input: INT, above: DOUBLE, up_to: DOUBLE, yes: INT, no: INT>"
)


def score_node_table(
    rows: DataFrame,
    spec: FeatureSpec,
    nodes: DataFrame,
    keep: Sequence[str] = (),
    max_inline: int = MAX_INLINE_NODES,
) -> DataFrame:
    """Return one ``(run_id, <key>, *keep, probability, prediction)`` row per input row and model.

    The probability is the positive class fraction at the row's terminal node, averaged over the
    model's trees. Up to ``max_inline`` nodes are inlined in the query plan; a larger table is
    applied in batches of about that size, whose votes are summed. Rows with duplicate keys are
    scored independently.
    """
    rows, keep = deduplicate_with_counts(rows, [spec.key, *keep], spec.features), [
        spec.key,
        *keep,
        *DEDUP_COLUMNS,
    ]
    positives = col("count_1").cast("double")
    positive_rate = coalesce(
        try_divide(positives, positives + col("count_0")), lit(0.0)
    )
    nodes = (
        nodes.filter("node_no > 0")
        .withColumn("share", positive_rate)
        .drop("count_0", "count_1")
    )

    def sum_votes(df: DataFrame, batch: list[Row]) -> DataFrame:
        grouped = _traverse_trees(df, spec, batch, keep).groupBy("run_id", *keep)
        return grouped.agg(
            F.sum("share").alias("_total"), count("share").alias("_n_trees")
        )

    inline_nodes = collect_at_most(nodes, max_inline)
    if inline_nodes is None:
        rows, batches = materialize(rows), _batch_nodes(
            nodes, max(max_inline, _MAX_CONTEXT_NODES)
        )
        partial_votes = union_all(
            materialize(sum_votes(rows, batch)) for batch in batches
        )
        sums = [F.sum(name).alias(name) for name in ("_total", "_n_trees")]
        votes = partial_votes.groupBy("run_id", *keep).agg(*sums)
    else:
        votes = sum_votes(rows, inline_nodes)
    probability = (col("_total") / col("_n_trees")).alias("probability")
    scores = restore_duplicates(votes.select("run_id", *keep, probability))
    return scores.withColumn(
        "prediction", (col("probability") >= _POSITIVE_THRESHOLD).cast("double")
    )


def _traverse_trees(
    rows: DataFrame, spec: FeatureSpec, nodes: list[Row], keep: Sequence[str]
) -> DataFrame:
    """Traverse all trees level by level, using a single literal array of transitions."""
    categories = {
        column: sorted(
            {node.category for node in nodes if node.input_column == column} - {None}
        )
        for column in spec.categorical
    }
    inputs = [
        *map(col, spec.numeric),
        *(category_code(name, categories[name]) for name in categories),
    ]
    roots = [
        {"run_id": n.run_id, "_at": i} for i, n in enumerate(nodes) if n.node_no == 1
    ]
    transitions = [
        [transition] for transition in _build_transitions(nodes, spec, categories)
    ]
    traversal = (
        rows.select(*keep, array(*inputs).cast("array<double>").alias("_inputs"))
        # Emit the literal from a generator so it appears in the plan once, not once per level.
        .withColumn(
            "_steps",
            explode(
                nested_literal(
                    [transitions], f"ARRAY<ARRAY<ARRAY<{_TRANSITION_SCHEMA}>>>"
                )
            ),
        ).select(
            "*",
            inline(nested_literal(roots, "ARRAY<STRUCT<run_id: STRING, _at: INT>>")),
        )
    )
    in_range = "_inputs[input] > above AND _inputs[input] <= up_to"
    next_state = [
        *keep,
        "run_id",
        "_inputs",
        "_steps",
        f"nvl(if({in_range}, yes, no), _at) AS _at",
    ]
    for _ in range(max((node.node_no.bit_length() for node in nodes), default=0)):
        # Codegen gives each generator its own method. Plain projections would be fused into one
        # method that is too large to JIT-compile from about ten levels, and ten times slower.
        traversal = traversal.selectExpr(
            "*", "inline_outer(get(_steps, _at))"
        ).selectExpr(*next_state)
    positive_rates = nested_literal([node.share for node in nodes], "ARRAY<DOUBLE>")
    return traversal.withColumn("share", positive_rates[bitwise_not("_at")])


def _build_transitions(
    nodes: list[Row], spec: FeatureSpec, categories: dict[str, list[str]]
) -> list[dict]:
    """Encode each node as a range test on one input and the next node index for each outcome.

    An index of ``~i`` ends the traversal at node ``i``.
    """
    node_index = {
        (node.run_id, node.tree_no, node.node_no): i for i, node in enumerate(nodes)
    }
    codes = {
        (name, value): i
        for name in categories
        for i, value in enumerate(categories[name], start=1)
    }
    transitions = []
    for i, node in enumerate(nodes):
        column = node.input_column
        transition = {
            "input": 0,
            "above": math.inf,
            "up_to": math.inf,
            "yes": ~i,
            "no": ~i,
        }
        if column in spec.numeric and node.threshold is not None:
            transition.update(input=spec.features.index(column), above=node.threshold)
        elif code := codes.get((column, node.category)):
            transition.update(
                input=spec.features.index(column), above=code - 1, up_to=code
            )
        if column is not None:
            transition["no"] = node_index.get(
                (node.run_id, node.tree_no, 2 * node.node_no), ~i
            )
            transition["yes"] = node_index.get(
                (node.run_id, node.tree_no, 2 * node.node_no + 1), ~i
            )
        transitions.append(transition)
    return transitions


def _batch_nodes(nodes: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Split the nodes, in depth-first order, into batches that can be traversed independently.

    Each batch includes the ancestors and children of its ``batch_size`` nodes as context, with a
    null ``share``. A row therefore gets a tree's vote only from the batch that owns its terminal
    node in the full tree.
    """
    # A node number in binary encodes the path from the root, so these paths sort depth-first.
    paths = nodes.withColumns(
        {"_tree": struct("run_id", "tree_no"), "_path": F.bin("node_no")}
    )
    indexed = scan_groups(
        paths, [], ["run_id", "tree_no", "_path"], _place=row_position()
    )
    assignments = materialize(
        indexed.withColumn("_owner", floor((col("_place") - 1) / batch_size))
    )
    path = col("_path")
    prefixes = transform(
        sequence(lit(1), length(path)), lambda depth: left(path, depth)
    )
    children = array(*(concat(path, lit(bit)) for bit in "01"))
    required_paths = assignments.select(
        col("_owner").alias("_batch"),
        "_tree",
        explode(concat(prefixes, children)).alias("_path"),
    )
    batched = materialize(
        required_paths.distinct()
        .join(assignments, ["_tree", "_path"])
        .withColumn("share", when(col("_batch") == col("_owner"), col("share")))
    )
    for batch_id in range(math.ceil(assignments.count() / batch_size)):
        yield batched.filter(col("_batch") == batch_id).select(nodes.columns).collect()
