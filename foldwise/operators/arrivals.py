"""Batch-score a feed of forms with saved models.

A form has an ``arrival_id``, a ``person_id`` and a ``sent_at`` time, and may be delivered twice.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from foldwise.operators.linear_scoring import score_weight_table
from foldwise.operators.runs import scored_runs
from foldwise.operators.tree_scoring import score_node_table
from foldwise.operators.validation import is_usable
from foldwise.spec import FeatureSpec


def is_scorable(spec: FeatureSpec) -> Column:
    """Check that a form's numeric features are valid. Null or unseen categories encode as zeros."""
    return is_usable(replace(spec, categorical=())) if spec.numeric else lit(True)


def get_scorable_forms(arrivals: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the key and features of scorable forms, deduplicated by key."""
    return (
        arrivals.filter(is_scorable(spec))
        .select(spec.columns)
        .dropDuplicates([spec.key])
    )


def get_latest_forms(arrivals: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return each person's latest scorable form, by ``sent_at`` (nulls first), then ``arrival_id``.

    Uses an aggregation rather than a window, so skewed keys are partially aggregated before the
    shuffle and ``arrivals`` can be a streaming DataFrame.
    """
    form = struct("sent_at", *spec.columns)
    latest = (
        arrivals.filter(is_scorable(spec))
        .groupBy("person_id")
        .agg(F.max(form).alias("form"))
    )
    return latest.select("person_id", "form.*")


def find_champion(runs: DataFrame, weights: DataFrame, nodes: DataFrame) -> str | None:
    """Return the id of the highest-AUC finished run with a model in either table, or None."""
    saved_run_ids = weights.select("run_id").union(nodes.select("run_id")).distinct()
    candidates = (
        scored_runs(runs)
        .join(saved_run_ids, "run_id", "left_semi")
        .select("run_id", "auc")
    )
    best_run = candidates.orderBy(desc("auc"), "run_id").first()
    return best_run["run_id"] if best_run else None


def classify_persons(
    arrivals: DataFrame,
    spec: FeatureSpec,
    run_id: str | None,
    weights: DataFrame,
    nodes: DataFrame,
) -> DataFrame:
    """Classify each person's latest form with the run's linear model, or else its tree model."""
    run_filter = col("run_id") == lit(run_id)
    forms = get_latest_forms(arrivals, spec)
    if weights.filter(run_filter).isEmpty():
        scored = score_node_table(
            forms, spec, nodes.filter(run_filter), keep=["person_id"]
        )
    else:
        scored = score_weight_table(
            forms, spec, weights.filter(run_filter), keep=["person_id"]
        )
    return scored.select("person_id", spec.key, "run_id", "prediction")
