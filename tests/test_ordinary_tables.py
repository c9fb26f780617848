"""Tests that custom column names and types give the same results as a string-typed baseline."""

import pytest
from pyspark.sql.functions import col, lit

from foldwise.learning.algorithms import ALGORITHMS, DECISION_TREE, NAIVE_BAYES
from foldwise.learning.fitting import fit
from foldwise.learning.prediction import class_column, predict
from foldwise.learning.training_set import TrainingSet
from foldwise.learning.tuning import cross_validate
from foldwise.operators.sampling import assign_folds, assign_split, train_test
from foldwise.sources.model_files import load_model, save_model
from foldwise.spec import FeatureSpec
from tests.support import assert_rows
from tests.toy_problem import make_toy_df

BASELINE_SPEC = FeatureSpec("y", ("u", "v"), ("c", "d", "e"), "id")
CLASHING_NAMES_SPEC = FeatureSpec(
    "label", ("fold", "Features"), ("split", "model", "prediction"), "id"
)


def make_equivalent_tables(spark, label_expr):
    """Return toy (df, spec) pairs: one with clashing names and mixed types, one string baseline."""
    exprs = [
        label_expr,
        "u",
        "v",
        "length(colour) * 3",
        "shape = 'box'",
        "if(v > 2, 'high', 'low')",
    ]
    clashing_df = (
        make_toy_df(spark).selectExpr("id", *exprs).toDF(*CLASHING_NAMES_SPEC.columns)
    )
    string_casts = {
        name: col(name).cast("string")
        for name in (BASELINE_SPEC.label, *BASELINE_SPEC.categorical)
    }
    return (clashing_df, CLASHING_NAMES_SPEC), (
        clashing_df.toDF(*BASELINE_SPEC.columns).withColumns(string_casts),
        BASELINE_SPEC,
    )


def test_tuning_is_independent_of_column_names_and_types(spark):
    grid = [algorithm.candidate() for algorithm in ALGORITHMS]
    clashing_results, baseline_results = (
        cross_validate(TrainingSet.from_rows(df, spec, "skip"), grid, only_folds=[1])
        for df, spec in make_equivalent_tables(spark, "int(y = 'yes')")
    )
    assert_rows(clashing_results, baseline_results.collect())


@pytest.mark.parametrize(
    ("label", "algorithm"),
    [("int(y = 'yes')", DECISION_TREE), ("y = 'no'", NAIVE_BAYES)],
)
def test_saved_models_are_independent_of_column_names_and_types(
    spark, tmp_path, label, algorithm
):
    results = []
    for df, spec in make_equivalent_tables(spark, label):
        train_df, test_df = train_test(df, "id")
        assert test_df.columns == spec.columns
        training = TrainingSet.from_rows(train_df, spec)
        save_model(
            spark, fit(training, algorithm.candidate()), f"{tmp_path}/{spec.label}"
        )
        model = load_model(spark, f"{tmp_path}/{spec.label}")
        scored_rows = (
            predict(model, test_df, ["id", class_column(model)])
            .drop("prediction")
            .collect()
        )
        scorable_df = test_df.filter(training.can_score())
        assert_rows(algorithm.score_model(model, training, scorable_df), scored_rows)
        assert predict(model, test_df.drop(spec.label), []).count() == len(scored_rows)
        results.append(scored_rows)
    assert_rows(*results)


def test_declared_classes_support_native_types_and_special_characters(frame):
    for classes, label_type in (
        ((True, False), "BOOLEAN"),
        (("it's", "a\\b"), "STRING"),
    ):
        df = frame([(classes[0], 1.0), (classes[1], 2.0)], f"y {label_type}, x DOUBLE")
        training = TrainingSet.from_rows(
            df, FeatureSpec("y", ("x",), (), classes=classes)
        )
        assert [row.label for row in training.encode(df).collect()] == [0, 1]


def test_input_columns_are_never_overwritten(spark):
    _, (df, spec) = make_equivalent_tables(spark, "y")
    model = fit(TrainingSet.from_rows(df, spec), NAIVE_BAYES.candidate())
    clashing_df = df.withColumns(
        {name: lit("own") for name in ("label", "probability", "split", "fold")}
    )
    assert_rows(
        predict(model, clashing_df, ["label"]).select("label").distinct(), [("own",)]
    )
    for transform in (
        assign_split,
        assign_folds,
        lambda input_df: predict(model, input_df, ["probability"]),
    ):
        with pytest.raises(ValueError, match="already have a column named"):
            transform(clashing_df)
