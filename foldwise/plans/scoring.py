"""Score new census forms with saved models, without refitting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.arrivals import classify_persons, find_champion
from foldwise.operators.linear_scoring import score_weight_table
from foldwise.operators.tree_scoring import score_node_table
from foldwise.sources.census import ARRIVALS
from foldwise.sources.datasets import load
from foldwise.sources.quarantine import score_to_table
from foldwise.workspace import output_folder


def score_saved_linear(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute each form's raw scores with every saved logistic regression and naive Bayes model."""
    score_fn = partial(
        score_weight_table, weights=load(spark, data_dir, "model_weights")
    )
    arrivals = load(spark, data_dir, "census_arrivals")
    return score_to_table(
        arrivals, ARRIVALS, score_fn, output_folder(spark, output, "linear-scores")
    )


def score_saved_trees(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute each form's probability with every saved decision tree and random forest."""
    score_fn = partial(score_node_table, nodes=load(spark, data_dir, "model_nodes"))
    arrivals = load(spark, data_dir, "census_arrivals")
    return score_to_table(
        arrivals, ARRIVALS, score_fn, output_folder(spark, output, "tree-scores")
    )


def score_with_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each person's latest form with the saved model that has the best logged AUC."""
    weights = load(spark, data_dir, "model_weights")
    nodes = load(spark, data_dir, "model_nodes")
    champion = find_champion(load(spark, data_dir, "runs"), weights, nodes)
    arrivals = load(spark, data_dir, "census_arrivals")
    return classify_persons(arrivals, ARRIVALS, champion, weights, nodes)
