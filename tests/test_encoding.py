"""Test the feature encoding pipeline and its policies for handling invalid values."""

from dataclasses import replace
from math import inf, nan

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql.functions import count_distinct

from foldwise.functions.vectors import category_code
from foldwise.learning.encoding import describe_slots, get_slot_layout
from foldwise.learning.profile import TrainingDataError
from foldwise.learning.training_set import TrainingSet
from foldwise.spec import FeatureSpec, Slot
from tests import toy_problem
from tests.support import assert_rows

SPEC = FeatureSpec("y", ("x",), ("c",), "id", ("no", "yes"))


@pytest.fixture
def rows_of(frame):
    def make_df(categories, x=9.0, labels=("no", "yes")):
        rows = [(i, labels[i % len(labels)], x, c) for i, c in enumerate(categories)]
        return frame(rows, "id INT, y STRING, x DOUBLE, c STRING")

    return make_df


def vectors(encoder, rows):
    return [
        row.features.toArray().tolist()
        for row in encoder.transform(rows).sort("id").collect()
    ]


def test_breaks_frequency_ties_alphabetically_and_drops_last_category(rows_of):
    training = TrainingSet.from_rows(rows_of("bbaac"), SPEC)
    assert vectors(training.encoder, rows_of("abc")) == [
        [1, 0, 9],
        [0, 1, 9],
        [0, 0, 9],
    ]
    assert (
        training.slots
        == get_slot_layout(training.encoder)
        == [("c", "a"), ("c", "b"), Slot("x")]
    )


@pytest.mark.parametrize(
    "bad", [{"categories": ["z"]}, {"categories": [None]}, {"x": None}]
)
def test_invalid_values_raise_by_default(rows_of, bad):
    encoder = TrainingSet.from_rows(rows_of("bbaac"), SPEC).encoder
    with pytest.raises(Exception, match="FAILED_EXECUTE_UDF"):
        vectors(encoder, rows_of(**{"categories": "a", **bad}))


def test_skip_policy_drops_rows_with_unseen_categories(rows_of):
    encoder = TrainingSet.from_rows(rows_of("bbaac"), SPEC, "skip").encoder
    assert vectors(encoder, rows_of(["z", None, "b"])) == [[0, 1, 9]]


@pytest.mark.parametrize(("policy", "kept"), [("skip", [2.0]), ("keep", [-1.0, 2.0])])
def test_skip_and_keep_policies_drop_invalid_numeric_values(
    frame, rows_of, policy, kept
):
    encoder = TrainingSet.from_rows(
        rows_of("ab"), replace(SPEC, non_negative=True), policy
    ).encoder
    df = frame(enumerate([None, nan, inf, -inf, -1.0, 2.0]), "id INT, x DOUBLE")
    assert [
        vector[-1] for vector in vectors(encoder, df.selectExpr("*", "'a' AS c"))
    ] == kept


def test_keep_policy_assigns_a_slot_to_every_known_category(rows_of):
    training = TrainingSet.from_rows(rows_of("bbaac"), SPEC, "keep")
    encoded = vectors(training.encoder, rows_of(["c", "z", None]))
    assert encoded == [[0, 0, 1, 9], [0, 0, 0, 9], [0, 0, 0, 9]]
    assert get_slot_layout(training.encoder) == training.slots


def test_constant_categorical_has_no_slot_and_fails_strict_validation(rows_of):
    training = TrainingSet.from_rows(rows_of("aa"), SPEC, "skip")
    assert vectors(training.encoder, rows_of("az")) == [[9]]
    with pytest.raises(TrainingDataError, match="only one category"):
        TrainingSet.from_rows(rows_of("aa"), SPEC).check_policy()


def test_empty_training_set_has_only_numeric_slots(rows_of):
    assert vectors(
        TrainingSet.from_rows(rows_of(""), SPEC, "keep").encoder, rows_of("a")
    ) == [[9]]
    assert (
        vectors(TrainingSet.from_rows(rows_of(""), SPEC, "skip").encoder, rows_of("a"))
        == []
    )
    assert_rows(describe_slots(rows_of(""), SPEC), [(0, "x", None, 0, None, None)])
    assert_rows(describe_slots(rows_of("a"), SPEC), [(0, "x", None, 1, 9.0, None)])


@pytest.mark.parametrize(
    ("unused", "expected"), [("numeric", [1]), ("categorical", [9])]
)
def test_supports_numeric_only_and_categorical_only_specs(rows_of, unused, expected):
    training = TrainingSet.from_rows(rows_of("aab"), replace(SPEC, **{unused: ()}))
    assert vectors(training.encoder, rows_of("a")) == [expected]
    assert get_slot_layout(training.encoder) == training.slots


def test_minority_class_is_positive_unless_classes_are_specified(rows_of):
    df = rows_of("aab", labels=("yes", "no", "yes"))
    for spec, expected in ((SPEC, [1, 0, 1]), (replace(SPEC, classes=None), [0, 1, 0])):
        encoded = TrainingSet.from_rows(df, spec).encoder.transform(df)
        assert [row.label for row in encoded.sort("id").collect()] == expected


@pytest.mark.parametrize("labels", [("a",), ("a", "b", "c")])
def test_inferring_classes_requires_exactly_two_labels(rows_of, labels):
    with pytest.raises(TrainingDataError, match="instead of two"):
        TrainingSet.from_rows(
            rows_of("aab", labels=labels), replace(SPEC, classes=None)
        )


@pytest.mark.parametrize("size", [0, 500])
def test_category_code_handles_small_and_large_vocabularies(rows_of, size):
    vocab = ["", "é", "\U0001f600", *map(str, range(size))]
    encoded = (
        rows_of([*vocab, "unknown", None]).sort("id").select(category_code("c", vocab))
    )
    assert [code for (code,) in encoded.collect()] == [*range(1, len(vocab) + 1), 0, 0]


def test_supports_high_cardinality_categoricals(spark):
    df = spark.range(200_000).selectExpr(
        "id", "if(id < 9, 'yes', 'no') y", "1D x", "-id c"
    )
    assert len(TrainingSet.from_rows(df, SPEC).vocabulary["c"]) == 200_000
    assert describe_slots(df, SPEC).agg(count_distinct("slot")).first()[0] == 200_000


def test_fold_assignment_is_stable_for_duplicate_rows_without_a_key(rows_of):
    training = TrainingSet.from_rows(
        rows_of("ab" * 60).drop("id"), replace(SPEC, key=None)
    )
    for fold in range(3):
        train_split, validation = training.split_fold(fold)
        assert (
            20
            < validation.count()
            == 120 - train_split.profile.n_rows
            == 120 - train_split.rows.count()
        )


def test_fold_encoder_matches_mllib_pipeline_fitted_on_training_folds(spark):
    rare_rows = [(-key, "no", 1.0, 1.0, f"rare {key}", "box") for key in range(1, 9)]
    df = toy_problem.make_toy_df(spark, extra=rare_rows).filter("colour != ''")
    train_split, _ = TrainingSet.from_rows(df, toy_problem.SPEC, "skip").split_fold(1)
    stages = [
        StringIndexer(
            inputCols=["colour", "shape"], outputCols=["i", "j"], handleInvalid="skip"
        ),
        OneHotEncoder(inputCols=["i", "j"], outputCols=["a", "b"]),
        VectorAssembler(inputCols=["a", "b", "u", "v"], outputCol="features"),
    ]
    expected = vectors(Pipeline(stages=stages).fit(train_split.rows), df)
    assert vectors(train_split.encoder, df) == expected and len(expected) < df.count()
