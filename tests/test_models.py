"""Tests for fitting, saving and exporting the four classifiers."""

from dataclasses import replace
from math import log
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.sql.functions import col, lit

from foldwise.learning import training_set
from foldwise.learning.algorithms import (
    ALGORITHMS,
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
)
from foldwise.learning.fitting import fit, fit_candidates
from foldwise.learning.nodes import node_table
from foldwise.learning.prediction import predict
from foldwise.learning.profile import TrainingDataError
from foldwise.learning.publishing import ModelTables
from foldwise.learning.training_set import TrainingSet
from foldwise.learning.weights import (
    extract_classifier_weights,
    compute_naive_bayes_weights,
    weight_table,
)
from foldwise.operators.auc import auc_per_score
from foldwise.operators.linear_scoring import score_weight_table
from foldwise.operators.tree_scoring import score_node_table
from foldwise.sources import filesystem
from foldwise.sources.model_files import list_artifacts, load_model, save_model
from foldwise.spec import FeatureSpec
from tests.support import assert_rows
from tests.toy_problem import SPEC, INVALID_ROWS, make_toy_df

NUMERIC_SPEC = FeatureSpec(
    "y", ("a", "b"), (), classes=("no", "yes"), non_negative=True
)


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.from_rows(make_toy_df(spark, extra=INVALID_ROWS), SPEC, "skip")


@pytest.fixture(scope="module")
def models(training):
    fitted = fit_candidates(
        training, [algorithm.candidate() for algorithm in ALGORITHMS]
    )
    return {algorithm.name: model for algorithm, model in zip(ALGORITHMS, fitted)}


@pytest.fixture(scope="module")
def new_rows(spark):
    return make_toy_df(spark, range(1_000, 1_100)).drop("y")


def test_naive_bayes_matches_hand_computed_values(frame):
    rows = [("no", 2.0, 0.0), ("no", 1.0, 1.0), ("yes", 0.0, 3.0)]
    training = TrainingSet.from_rows(
        frame(rows, "y STRING, a DOUBLE, b DOUBLE"), NUMERIC_SPEC
    )
    weights = np.exp(list(compute_naive_bayes_weights(training, smoothing=1).values()))
    np.testing.assert_allclose(weights, [[0.6, 0.4], [2 / 3, 0.2], [1 / 3, 0.8]])

    unsmoothed_model = fit(training, NAIVE_BAYES.candidate(smoothing=0.0))
    scores_df = NAIVE_BAYES.score_model(
        unsmoothed_model, training, training.rows
    ).select("label", "raw")
    assert_rows(scores_df, [(0.0, -np.inf), (0.0, -np.inf), (1.0, log(1 / 3))])


def test_naive_bayes_from_aggregates_matches_mllib(training, models):
    with training.vectors(fits=1) as vectors:
        mllib_weights = extract_classifier_weights(
            NaiveBayes().fit(vectors), training.slots
        )
    fitted_weights = extract_classifier_weights(
        models["Naive Bayes"].stages[-1], training.slots
    )
    for weights in (fitted_weights, compute_naive_bayes_weights(training, smoothing=1)):
        np.testing.assert_allclose(
            list(weights.values()), list(mllib_weights.values()), rtol=1e-12
        )


def test_naive_bayes_rejects_negative_values(spark):
    df = make_toy_df(spark, extra=INVALID_ROWS)
    signed_training = TrainingSet.from_rows(
        df, replace(SPEC, non_negative=False), "skip"
    )
    with pytest.raises(TrainingDataError, match="negative values"):
        fit(signed_training, NAIVE_BAYES.candidate())


def test_decision_tree_raw_counts_can_misrank_rows(frame):
    rows = [("yes", 0.0, 0.0)] * 3 + [("no", 0.0, 0.0)] * 7 + [("yes", 1.0, 0.0)] * 2
    training = TrainingSet.from_rows(
        frame(rows, "y STRING, a DOUBLE, b DOUBLE"), NUMERIC_SPEC
    )
    model = fit(training, DECISION_TREE.candidate(maxDepth=1))
    scores_df = DECISION_TREE.score_model(model, training, training.rows)
    raw, probability = auc_per_score(scores_df, ["raw", "probability"]).first()
    assert (raw.auc, probability.auc) == pytest.approx((0.3, 0.7))


def test_fit_rejects_invalid_rows_by_default_and_empty_training_set(spark):
    with pytest.raises(TrainingDataError, match="5 training rows"):
        fit(
            TrainingSet.from_rows(make_toy_df(spark, extra=INVALID_ROWS), SPEC),
            NAIVE_BAYES.candidate(),
        )
    empty_training = TrainingSet.from_rows(
        make_toy_df(spark, ids=(), extra=INVALID_ROWS), SPEC, "skip"
    )
    with pytest.raises(TrainingDataError, match="cannot be fitted"):
        fit(empty_training, DECISION_TREE.candidate())


@pytest.mark.parametrize("label", [0, 1])
def test_only_logistic_regression_requires_both_declared_classes(
    spark, new_rows, label
):
    df = make_toy_df(spark).filter(col("y") == SPEC.classes[label])
    training = TrainingSet.from_rows(df, SPEC)
    logistic, *other_candidates = (algorithm.candidate() for algorithm in ALGORITHMS)
    with pytest.raises(TrainingDataError, match="Logistic Regression cannot be fitted"):
        fit(training, logistic)
    tree, naive_bayes, forest = fit_candidates(training, other_candidates)
    for model in (tree, forest):
        assert_rows(
            predict(model, new_rows, []).select("prediction").distinct(),
            [(float(label),)],
        )
    np.testing.assert_allclose(
        list(
            extract_classifier_weights(naive_bayes.stages[-1], training.slots).values()
        ),
        list(compute_naive_bayes_weights(training, smoothing=1).values()),
    )


def test_logistic_regression_fits_on_all_partitions(training, models, monkeypatch):
    monkeypatch.setattr(training_set, "_MIN_PARTITION_ROWS", 25)
    partitioned_model = fit(training, LOGISTIC_REGRESSION.candidate()).stages[-1]
    assert partitioned_model.summary.predictions.rdd.getNumPartitions() == 4
    baseline_model = models["Logistic Regression"].stages[-1]
    np.testing.assert_allclose(
        partitioned_model.coefficients, baseline_model.coefficients, rtol=1e-6
    )


def test_random_forest_is_independent_of_partitioning_and_row_order(spark, models):
    shuffled_df = make_toy_df(spark).repartition(7).sortWithinPartitions("u")
    refitted_model = fit(
        TrainingSet.from_rows(shuffled_df, SPEC), RANDOM_FOREST.candidate()
    )
    assert_rows(
        node_table(spark, refitted_model),
        node_table(spark, models["Random Forest"]).collect(),
    )


@pytest.mark.parametrize("name", ["Logistic Regression", "Naive Bayes"])
def test_exported_weights_reproduce_model_scores(spark, models, new_rows, name):
    weights_df = weight_table(spark, models[name]).withColumn("run_id", lit("r"))
    expected = predict(models[name], new_rows, ["id"]).drop("probability").collect()
    assert_rows(score_weight_table(new_rows, SPEC, weights_df).drop("run_id"), expected)


@pytest.mark.parametrize("name", ["Decision Tree", "Random Forest"])
def test_exported_nodes_reproduce_model_scores(spark, models, new_rows, name):
    nodes_df = node_table(spark, models[name]).withColumn("run_id", lit("r"))
    expected = predict(models[name], new_rows, ["id"]).drop("raw_0", "raw_1").collect()
    assert_rows(score_node_table(new_rows, SPEC, nodes_df).drop("run_id"), expected)


def test_republishing_run_replaces_its_rows(spark, models, new_rows, tmp_path):
    tables = ModelTables(spark, str(tmp_path))
    tables.publish({"linear": models["Naive Bayes"], "trees": models["Random Forest"]})
    latest_models = {
        "linear": models["Logistic Regression"],
        "trees": models["Decision Tree"],
    }
    tables.publish(latest_models)
    expected = [
        (run_id, row.id, row.prediction)
        for run_id, model in latest_models.items()
        for row in predict(model, new_rows, ["id"]).collect()
    ]
    assert_rows(tables.classify(new_rows, SPEC), expected)


def test_save_model_overwrites_only_when_requested(spark, models, tmp_path):
    first = models["Naive Bayes"]
    second = models["Decision Tree"]
    path = str(tmp_path / "m")
    save_model(spark, first, path)
    with pytest.raises(FileExistsError):
        save_model(spark, second, path)
    assert load_model(spark, path).stages[-1].uid == first.stages[-1].uid
    save_model(spark, second, path, overwrite=True)
    assert load_model(spark, path).stages[-1].uid == second.stages[-1].uid


def test_model_loads_from_any_path_form_and_with_plain_mllib(
    spark, models, new_rows, tmp_path
):
    model = models["Logistic Regression"]
    saved = save_model(spark, model, f"{tmp_path}/a b")
    to_root = "../" * filesystem.absolute_uri(spark, "x").count("/")
    loaded_models = [
        load_model(spark, "a b", base=str(tmp_path)),
        load_model(spark, f"{to_root[3:]}{str(tmp_path)[1:]}/a b"),
        load_model(spark, saved.folder),
        PipelineModel.load(saved.folder),
    ]
    for loaded_model in loaded_models:
        assert (
            predict(loaded_model, new_rows, []).collect()
            == predict(model, new_rows, []).collect()
        )


def test_partially_saved_model_is_not_loaded(spark, models, tmp_path):
    models["Naive Bayes"].save(f"{tmp_path}/version=0000000000-full-0")
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


def test_list_artifacts_matches_files_on_disk(spark, models, tmp_path):
    folder = Path(save_model(spark, models["Naive Bayes"], f"{tmp_path}/é 100%").folder)
    on_disk = [
        path
        for path in folder.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    ]
    assert_rows(
        list_artifacts(spark, str(folder)),
        [(str(path.relative_to(folder)), path.stat().st_size) for path in on_disk],
    )
