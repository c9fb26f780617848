"""Fit individual models on the census training set, then inspect, save and apply them.

Test rows with a category unseen during training are not scored.
"""

from __future__ import annotations

from functools import partial
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foldwise.concurrency import run_in_parallel
from foldwise.frames import local_frame, union_all
from foldwise.learning.algorithms import (
    ALGORITHMS,
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
)
from foldwise.learning.algorithms.base import Algorithm, Candidate
from foldwise.learning.encoding import OnInvalid
from foldwise.learning.fitting import fit, fit_candidates
from foldwise.learning.nodes import node_table
from foldwise.learning.penalties import (
    build_converged_candidate,
    compute_regularization_path,
)
from foldwise.learning.prediction import predict
from foldwise.learning.publishing import ModelTables
from foldwise.learning.weights import (
    extract_classifier_weights,
    compute_naive_bayes_weights,
)
from foldwise.operators.arrivals import get_scorable_forms
from foldwise.plans.preparation import census_sets
from foldwise.sources import filesystem
from foldwise.sources.census import ARRIVALS, CENSUS
from foldwise.sources.datasets import load
from foldwise.sources.model_files import list_artifacts, load_model, save_model
from foldwise.spec import INTERCEPT_SLOT
from foldwise.workspace import output_folder

TREE = DECISION_TREE.candidate(maxBins=40)
FOREST = RANDOM_FOREST.candidate(maxBins=60)

_PASSTHROUGH_COLUMNS = [CENSUS.key, "label"]


def _fit_census(
    spark: SparkSession, data_dir: str, candidate: Candidate
) -> tuple[PipelineModel, DataFrame]:
    """Fit ``candidate`` and return the model and the test rows it can score."""
    training, test = census_sets(spark, data_dir, folds=None)
    return fit(training, candidate), test.filter(training.can_score())


def _positive_class_scores(
    spark: SparkSession, data_dir: str, candidate: Candidate
) -> DataFrame:
    predictions = predict(
        *_fit_census(spark, data_dir, candidate), keep=_PASSTHROUGH_COLUMNS
    )
    return predictions.drop("raw_0").withColumnRenamed("raw_1", "raw_score")


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converged elastic-net coefficients, or no rows if the training set lacks a class."""
    training, _ = census_sets(spark, data_dir, folds=None)
    weights = {}
    if training.has_both_classes:
        model = fit(
            training, build_converged_candidate(reg_param=0.01, elastic_net_param=0.5)
        )
        weights = extract_classifier_weights(model.stages[-1], training.slots)
    return local_frame(
        spark,
        [
            (slot.column or "intercept", slot.category, slot_weights[1])
            for slot, slot_weights in weights.items()
        ],
        "column_name STRING, category STRING, coefficient DOUBLE",
    )


def logistic_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the objective, sparsity and test AUC at convergence for nine default penalties."""
    axes = LOGISTIC_REGRESSION.axes
    penalties = list(product(axes["regParam"], axes["elasticNetParam"]))
    return compute_regularization_path(
        *census_sets(spark, data_dir, folds=None), penalties
    )


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set log-odds, probabilities and classes with an untuned logistic regression."""
    return _positive_class_scores(spark, data_dir, LOGISTIC_REGRESSION.candidate())


def decision_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-6 Gini tree and return its nodes as readable split rules with class counts."""
    model, _ = _fit_census(spark, data_dir, TREE)
    return (
        node_table(spark, model)
        .drop("tree_no")
        .withColumnRenamed("input_column", "column_name")
    )


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's leaf counts, probability and class from a depth-6 Gini tree."""
    return predict(*_fit_census(spark, data_dir, TREE), keep=_PASSTHROUGH_COLUMNS)


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multinomial naive Bayes log prior and log likelihoods for each observed class."""
    training, _ = census_sets(spark, data_dir, folds=None)
    weights = compute_naive_bayes_weights(training, smoothing=1.0)
    rows = [
        (float(label), *slot, weights[INTERCEPT_SLOT][label], weights[slot][label])
        for label, class_name in enumerate(CENSUS.classes)
        if class_name in training.profile.class_counts
        for slot in training.slots
    ]
    schema = """label DOUBLE, column_name STRING, category STRING,
        log_prior DOUBLE, log_likelihood DOUBLE"""
    return local_frame(spark, rows, schema)


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 depth-6 Gini trees and return their nodes with bootstrap sample class counts."""
    model, _ = _fit_census(spark, data_dir, FOREST)
    return node_table(spark, model).withColumnRenamed("input_column", "column_name")


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set raw scores, probabilities and classes with a 20-tree random forest.

    The raw score is the sum of the per-tree positive class probabilities.
    """
    return _positive_class_scores(spark, data_dir, FOREST)


def naive_bayes_reload_scores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save a naive Bayes model, load it by absolute and relative path, and score the test rows."""
    model, test = _fit_census(spark, data_dir, NAIVE_BAYES.candidate())
    base = output_folder(spark, output, "models")
    relative_path = f"model/{NAIVE_BAYES.name}"
    absolute_path = filesystem.absolute_uri(spark, relative_path, base)
    save_model(spark, model, absolute_path, overwrite=True)
    model_from_absolute, model_from_relative = run_in_parallel(
        spark,
        [
            partial(load_model, spark, absolute_path),
            partial(load_model, spark, relative_path, base),
        ],
    )
    if model_from_absolute.uid != model_from_relative.uid:
        raise RuntimeError(f"{absolute_path} and {relative_path} hold different models")
    return predict(model_from_relative, test, keep=_PASSTHROUGH_COLUMNS).drop(
        "probability"
    )


def saved_model_listing(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save a naive Bayes model, and list its files with relative paths and sizes."""
    model, _ = _fit_census(spark, data_dir, NAIVE_BAYES.candidate())
    saved_model = save_model(
        spark, model, output_folder(spark, output, "model"), overwrite=True
    )
    return list_artifacts(spark, saved_model.folder)


def model_round_trip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return each algorithm's test probabilities before and after a save/load round trip."""
    training, test = census_sets(spark, data_dir, folds=None)
    test = test.filter(training.can_score())
    models = fit_candidates(
        training, [algorithm.candidate() for algorithm in ALGORITHMS]
    )
    folder = output_folder(spark, output, "models")

    def score_round_trip(algorithm: Algorithm, model: PipelineModel) -> DataFrame:
        save_model(spark, model, f"{folder}/{algorithm.name}", overwrite=True)
        loaded_model = load_model(spark, algorithm.name, base=folder)
        original_scores = predict(model, test, keep=test.columns).select(
            *test.columns, col("probability").alias("probability_before")
        )
        return predict(
            loaded_model,
            original_scores,
            keep=[*_PASSTHROUGH_COLUMNS, "probability_before"],
        ).select(
            lit(algorithm.name).alias("algorithm"),
            *_PASSTHROUGH_COLUMNS,
            "probability_before",
            col("probability").alias("probability_after"),
        )

    tasks = [partial(score_round_trip, *args) for args in zip(ALGORITHMS, models)]
    return union_all(run_in_parallel(spark, tasks))


def published_model_classes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish one model per algorithm to weight and node tables; use them to classify new forms."""
    training, _ = census_sets(spark, data_dir, OnInvalid.KEEP, folds=None)
    models = fit_candidates(
        training, [algorithm.candidate() for algorithm in ALGORITHMS]
    )
    tables = ModelTables(spark, output_folder(spark, output, "model-tables"))
    tables.publish(
        {algorithm.name: model for algorithm, model in zip(ALGORITHMS, models)}
    )
    forms = get_scorable_forms(load(spark, data_dir, "census_arrivals"), ARRIVALS)
    return tables.classify(forms, ARRIVALS).withColumnRenamed("run_id", "algorithm")
