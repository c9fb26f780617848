"""Tests for train/test splits and cross-validation fold assignment."""

import hashlib
from collections import Counter

import pytest

from foldwise.operators.sampling import (
    assign_folds,
    assign_split,
    select_features,
    split_counts,
    train_test,
)
from foldwise.spec import FeatureSpec


def test_select_features_orders_columns_by_role(frame):
    df = frame([], "c STRING, unused INT, x DOUBLE, y STRING, id INT")
    spec = FeatureSpec("y", ["x"], ["c"], key="id")
    assert select_features(df, spec).columns == ["id", "y", "x", "c"]


@pytest.mark.parametrize(
    "roles",
    [
        {"numeric": (), "categorical": ()},
        {"numeric": ("y",), "categorical": ()},
        {"numeric": ("x",), "categorical": (), "classes": ("a", "a")},
    ],
)
def test_invalid_feature_spec_is_rejected(roles):
    with pytest.raises(ValueError):
        FeatureSpec("y", **roles)


def test_keyed_split_depends_only_on_key(spark):
    def get_expected_split(key):
        bucket = (
            int(hashlib.md5(f"split:7:{key}".encode()).hexdigest()[:8], 16) % 10_000
        )
        return "a" if bucket < 2_000 else "b" if bucket < 5_000 else "c"

    for df in (spark.range(-50, 300), spark.range(900).repartition(5)):
        assigned_df = assign_split(df, "id", {"a": 2, "b": 3, "c": 5}, seed=7)
        assert all(
            split == get_expected_split(key) for key, split in assigned_df.collect()
        )


def test_keyless_split_is_complete_deterministic_and_independent_of_folds(spark):
    assigned_df = assign_folds(assign_split(spark.range(9_000)))
    rows = assigned_df.collect()
    assert rows == assign_folds(assign_split(spark.range(9_000))).collect()
    assert split_counts(assigned_df) == Counter(row.split for row in rows)
    split_fold_counts = Counter((row.split, row.fold) for row in rows)
    for fold in range(3):
        assert split_fold_counts["train", fold] == pytest.approx(2_100, abs=150)
        assert split_fold_counts["test", fold] == pytest.approx(900, abs=100)


@pytest.mark.parametrize("key", ["id", None])
def test_training_and_test_rows_are_disjoint_and_complete(spark, key):
    train_df, test_df = train_test(spark.range(2_000).repartition(4), key)
    assert train_df.count() == pytest.approx(1_400, abs=90)
    assert sorted(row.id for row in train_df.union(test_df).collect()) == list(
        range(2_000)
    )


def test_invalid_weights_and_fold_counts_are_rejected(spark):
    with pytest.raises(ValueError):
        assign_split(spark.range(1), weights={"a": 1, "b": 0})
    with pytest.raises(ValueError):
        assign_folds(spark.range(1), folds=1)
