"""Evaluate census models on the holdout set: thresholds, champions and feature importance."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from foldwise.functions.numbers import finite_or_null
from foldwise.learning.algorithms import (
    ALGORITHMS,
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
)
from foldwise.learning.comparisons import compare_bayes_types, compare_tuning_scores
from foldwise.learning.experiment import run_experiments
from foldwise.operators import model_review
from foldwise.operators.auc import (
    COUNT_COLUMNS,
    label_scores,
    packed_auc,
    positive_score,
)
from foldwise.operators.joins import LookupTable
from foldwise.operators.roc import best_operating_point
from foldwise.operators.runs import metric
from foldwise.operators.sampling import TEST, filter_split
from foldwise.operators.validation import filter_valid_rows
from foldwise.plans.experiments import default_run, belongs_to_runs, open_store
from foldwise.plans.preparation import census_sets, keyed_split
from foldwise.sources.census import CENSUS
from foldwise.sources.datasets import load
from foldwise.workspace import materialize

RETRAINED = "retrained"


def experiment_holdout_review(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Tune all four classifiers and select thresholds from their stored holdout predictions.

    Returns every stored prediction with its run's AUC and threshold, and whether it is flagged.
    """
    store = open_store(spark, output)
    run_configs = [
        replace(default_run(algorithm), keep_predictions=True)
        for algorithm in ALGORITHMS
    ]
    run_filter = belongs_to_runs(
        run_experiments(store, *census_sets(spark, data_dir), run_configs)
    )
    predictions = store.predictions.read().filter(run_filter)
    scores = label_scores(
        predictions, "raw_prediction", keep=["run_id", "record_id", "probability"]
    )
    runs = (
        store.runs.read()
        .filter(run_filter)
        .select("run_id", "algorithm", metric("auc").alias("auc"))
    )
    thresholds = best_operating_point(scores, ["run_id"]).select("run_id", "threshold")
    run_lookup = LookupTable(runs.join(thresholds, "run_id", "left"), ["run_id"])
    return run_lookup.join_to(scores, spread_by=["record_id"]).select(
        "algorithm",
        "record_id",
        "label",
        col("score").alias("raw_score"),
        positive_score(predictions, "probability").alias("probability"),
        col("auc").alias("logged_auc"),
        "threshold",
        (finite_or_null(col("score")) >= col("threshold")).alias("flagged"),
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Retrain a logistic regression and evaluate it and all saved models on the same holdout set.

    The new run is recorded whether or not it is promoted. The store's ``champion`` table is then
    overwritten with the run ID of the best model.
    """
    store, (training, test) = open_store(spark, output), census_sets(spark, data_dir)
    run_config = replace(default_run(LOGISTIC_REGRESSION), keep_predictions=True)
    (run,) = run_experiments(store, training, test, [run_config])
    is_new = belongs_to_runs([run])

    new_scores = label_scores(
        store.predictions.read().filter(is_new), "raw_prediction", keep=["run_id"]
    )
    new_scores = new_scores.withColumn(
        "score", F.round("score", model_review.SCORE_DECIMALS)
    )
    model_tables = load(spark, data_dir, "model_weights"), load(
        spark, data_dir, "model_nodes"
    )
    model_ids = model_review.saved_model_ids(*model_tables)
    holdout = model_review.repartition_for_scoring(
        test.filter(training.can_score()), CENSUS, model_ids.count()
    )
    aucs = model_review.saved_model_aucs(holdout, CENSUS, *model_tables)
    model_metrics = materialize(
        model_ids.union(spark.range(1).select(lit(run.run_id)))
        .join(aucs.union(packed_auc(new_scores, ["run_id"])), "run_id", "left")
        .fillna(0, COUNT_COLUMNS)
        .withColumns({"model_id": col("run_id"), "is_new": is_new})
    )
    store.champion.replace(
        model_review.select_champion(model_metrics).select("model_id", "auc")
    )
    champion_id = store.champion.read().select("model_id").scalar()
    return model_metrics.select(
        when(is_new, RETRAINED).otherwise(col("run_id")).alias("model_id"),
        sum(map(col, COUNT_COLUMNS)).alias("n_test"),
        "n_dropped",
        "auc",
        col("run_id").eqNullSafe(champion_id).alias("is_champion"),
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's holdout AUC before and after permuting each feature column."""
    holdout = filter_valid_rows(
        filter_split(keyed_split(spark, data_dir), TEST), CENSUS
    )
    model_tables = load(spark, data_dir, "model_weights"), load(
        spark, data_dir, "model_nodes"
    )
    return model_review.permutation_importance(holdout, CENSUS, *model_tables)


def tuning_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout results for a tree and naive Bayes tuned by raw score vs. probability."""
    grids = [DECISION_TREE.grid(), NAIVE_BAYES.grid()]
    return compare_tuning_scores(*census_sets(spark, data_dir), grids)


def naive_bayes_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multinomial, complement, Gaussian and Bernoulli AUCs in each of three folds."""
    training, _ = census_sets(spark, data_dir)
    return compare_bayes_types(training)
