"""Evaluate saved models on labelled rows for champion selection and feature importance.

Models are stored in a weight table and a node table. A run id in both is treated as linear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    md5,
    min_by,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
)

from foldwise.frames import get_num_tasks
from foldwise.functions.literals import nested_literal
from foldwise.operators.auc import packed_auc
from foldwise.operators.linear_scoring import score_weight_table
from foldwise.operators.ordering import next_value, scan_groups
from foldwise.operators.sampling import SEED
from foldwise.operators.tree_scoring import score_node_table
from foldwise.operators.trials import AUC_DECIMALS
from foldwise.operators.vocabulary import encode_binary_label
from foldwise.spec import FeatureSpec
from foldwise.workspace import materialize

# Scores are rounded to this many decimals before ranking, so summation order never breaks a tie.
SCORE_DECIMALS = 9


def saved_model_ids(weights: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``run_id`` of every linear model and every model with at least one tree."""
    return (
        weights.select("run_id")
        .union(nodes.filter("node_no = 1").select("run_id"))
        .distinct()
    )


def repartition_for_scoring(
    rows: DataFrame, spec: FeatureSpec, scores_per_row: int
) -> DataFrame:
    """Repartition rows by key so that each task computes a bounded number of scores."""
    return rows.repartition(
        get_num_tasks(rows.sparkSession, rows.count() * scores_per_row), spec.key
    )


def saved_model_aucs(
    rows: DataFrame,
    spec: FeatureSpec,
    weights: DataFrame,
    nodes: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact AUC per model and group, from log-odds (linear) or probability (trees)."""
    labelled = rows.withColumn("_label", encode_binary_label(spec.label, spec.classes))
    trees = nodes.join(weights.select("run_id").distinct(), "run_id", "left_anti")
    keep = [*by, "_label"]
    linear_scores = score_weight_table(labelled, spec, weights, keep)
    tree_scores = score_node_table(labelled, spec, trees, keep)
    combined = linear_scores.select("run_id", *keep, col("raw_1") - col("raw_0")).union(
        tree_scores.select("run_id", *keep, "probability")
    )
    scores = combined.toDF("run_id", *by, "label", "score")
    return packed_auc(
        scores.withColumn("score", F.round("score", SCORE_DECIMALS)), ["run_id", *by]
    )


def select_champion(candidates: DataFrame) -> DataFrame:
    """Select the best ``(model_id, n_dropped, auc, is_new)`` row; empty if no model has an AUC.

    Models that scored every row rank first, and existing models win ties against new ones.
    """
    order = (
        col("n_dropped") > 0,
        F.round("auc", AUC_DECIMALS).desc(),
        "is_new",
        "model_id",
    )
    return candidates.filter(isnotnull("auc")).orderBy(*order).limit(1)


def permutation_importance(
    rows: DataFrame,
    spec: FeatureSpec,
    weights: DataFrame,
    nodes: DataFrame,
    seed: int = SEED,
) -> DataFrame:
    """Return ``(run_id, column_name, n_rows, auc, shuffled_auc)`` for every model and feature.

    Rows are ordered by a seeded hash of their keys, and a column is permuted by a circular shift
    that gives each row the next row's value. All columns share one distributed sort, and all
    models are scored in one pass.
    """
    features = struct(*spec.features)
    key_hash = md5(concat(lit(f"shuffle:{seed}:"), col(spec.key).cast("string")))
    hashed = rows.select(*spec.columns, key_hash.alias("_draw"))
    sort_key = struct("_draw", spec.key)
    shifted = materialize(
        scan_groups(
            hashed, [], ["_draw", spec.key], _next=next_value(features, rising=sort_key)
        ).withColumn(
            "_next", coalesce("_next", hashed.agg(min_by(features, sort_key)).scalar())
        )
    )

    # Variant -1 is the unpermuted baseline; variant i takes feature i from the next row.
    variant = col("_variant")
    permuted_features = {
        name: when(variant == position, col("_next")[name]).otherwise(col(name))
        for position, name in enumerate(spec.features)
    }
    variant_ids = explode(sequence(lit(-1), lit(len(spec.features) - 1)))
    model_ids = saved_model_ids(weights, nodes)
    repartitioned = repartition_for_scoring(
        shifted, spec, model_ids.count() * (len(spec.features) + 1)
    )
    variants = repartitioned.withColumn("_variant", variant_ids).withColumns(
        permuted_features
    )
    aucs = (
        saved_model_aucs(variants, spec, weights, nodes, ["_variant"])
        .groupBy("run_id")
        .agg(map_from_entries(collect_list(struct(variant, "auc"))).alias("aucs"))
    )
    feature_names = posexplode(nested_literal(spec.features, "ARRAY<STRING>"))
    return (
        model_ids.join(aucs, "run_id", "left")
        .select("*", feature_names.alias("_variant", "column_name"))
        .select(
            "run_id",
            "column_name",
            lit(shifted.count()).cast("bigint").alias("n_rows"),
            try_element_at("aucs", lit(-1)).alias("auc"),
            try_element_at("aucs", variant).alias("shuffled_auc"),
        )
    )
