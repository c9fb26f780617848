"""Tests for the holdout model review jobs, using brute-force reference implementations."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from foldwise.plans import naive_bayes_sql, reviews
from foldwise.sources.run_store import RunStore
from tests.support import (
    assert_rows,
    design_matrix,
    feature_slots,
    multinomial_terms,
    pairwise_auc,
    run_sql,
    drop_unseen_categories,
)


@pytest.fixture(scope="module")
def saved_aucs(larger_data_dir):
    """Return a function that computes each saved model's AUC on a labelled pandas DataFrame."""
    weights = pd.read_parquet(f"{larger_data_dir}/model_weights.parquet")
    nodes = pd.read_parquet(f"{larger_data_dir}/model_nodes.parquet")

    def compute_log_odds(terms, df):
        slots = zip(terms.input_column.fillna("one"), terms.category)
        return design_matrix(df.assign(one=1), slots) @ (
            terms.weight_1 - terms.weight_0
        )

    def predict_proba(tree, df, node_no=1):
        node = tree[node_no]
        if node.input_column is None:
            return np.full(len(df), node.count_1 / (node.count_0 + node.count_1))
        values = df[node.input_column].to_numpy()
        goes_right = (
            values > node.threshold
            if node.category is None
            else values == node.category
        )
        return np.where(
            goes_right,
            predict_proba(tree, df, 2 * node_no + 1),
            predict_proba(tree, df, 2 * node_no),
        )

    def compute_aucs(df):
        scores = {
            run_id: compute_log_odds(terms, df)
            for run_id, terms in weights.groupby("run_id")
        }
        for run_id, forest in nodes.groupby("run_id"):
            trees = [
                {n.node_no: n for n in t.itertuples()}
                for _, t in forest.groupby("tree_no")
            ]
            scores[run_id] = np.mean(
                [predict_proba(tree, df) for tree in trees], axis=0
            )
        return {
            run_id: pairwise_auc(df.label, s.round(9)) for run_id, s in scores.items()
        }

    return compute_aucs


def test_permutation_importance(run, usable, saved_aucs):
    def hash_ids(ids):
        return ids.map(
            lambda key: hashlib.md5(f"shuffle:100:{key}".encode()).hexdigest()
        )

    test_df = usable[usable.split == "test"].sort_values("record_id", key=hash_ids)
    result_df = run(reviews.permutation_importance)
    baseline_aucs = saved_aucs(test_df)
    assert result_df.column_name.nunique() == 11
    expected = [
        (run_id, name, len(test_df), baseline_aucs[run_id], auc)
        for name in result_df.column_name.unique()
        for run_id, auc in saved_aucs(
            test_df.assign(**{name: np.roll(test_df[name], -1)})
        ).items()
    ]
    assert_rows(result_df.itertuples(index=False), expected)


def compute_naive_bayes_scores(x_train, y_train, x_val, n_indicators):
    """Return the per-class scores of ``x_val`` for each naive Bayes variant."""
    priors, likelihoods = multinomial_terms(x_train, y_train)
    gaussian, bernoulli = [], []
    for label in (0, 1):
        x_class = x_train[y_train == label]
        variance = x_class.var(axis=0) + 1e-9 * x_train.var(axis=0).max()
        log_density = (
            -(
                np.log(2 * np.pi * variance)
                + (x_val - x_class.mean(axis=0)) ** 2 / variance
            )
            / 2
        )
        gaussian.append(np.log(len(x_class) / len(x_train)) + log_density.sum(axis=1))
        indicator_probs = (x_class[:, :n_indicators].sum(axis=0) + 1) / (
            len(x_class) + 2
        )
        feature_likelihoods = np.where(
            x_val[:, :n_indicators], indicator_probs, 1 - indicator_probs
        )
        bernoulli.append(priors[label] + np.log(feature_likelihoods).sum(axis=1))
    return {
        "multinomial": priors[:, None] + likelihoods @ x_val.T,
        "complement": -likelihoods[::-1] @ x_val.T,
        "gaussian": gaussian,
        "bernoulli": bernoulli,
    }


def test_naive_bayes_variants_match_reference(run, train):
    expected = []
    for fold in range(3):
        fold_train_df = train[train.fold != fold]
        val_df = drop_unseen_categories(train[train.fold == fold], fold_train_df)
        slots = feature_slots(fold_train_df)
        x_train = design_matrix(fold_train_df, slots)
        x_val = design_matrix(val_df, slots)
        for variant, scores in compute_naive_bayes_scores(
            x_train, fold_train_df.label.to_numpy(), x_val, len(slots) - 6
        ).items():
            margins = (scores[1] - scores[0]).round(6)
            counts = len(fold_train_df), len(val_df), int((margins > 0).sum())
            expected.append(
                (variant, fold, *counts, pairwise_auc(val_df.label, margins))
            )
    assert_rows(
        run(reviews.naive_bayes_type_comparison).itertuples(index=False), expected
    )


@pytest.mark.slow
def test_tuning_by_probability_improves_decision_tree_auc(
    run, holdout, larger_data_dir
):
    result_df = run(reviews.tuning_score_comparison).set_index(
        ["algorithm", "tuned_by"]
    )
    assert len(result_df) == 4 and set(result_df.n_test) == {len(holdout)}
    tree_aucs = result_df.auc_probability["Decision Tree"]
    assert tree_aucs["probability"] > max(tree_aucs["raw"], 0.78)
    (expected,) = run_sql(
        naive_bayes_sql.EXPERIMENT_NAIVE_BAYES, larger_data_dir
    ).to_pylist()
    bayes_row = result_df.loc["Naive Bayes", "raw"]
    assert (bayes_row.cv_auc, bayes_row.auc_raw) == pytest.approx(
        (expected["cv_auc"], expected["auc"])
    )


@pytest.mark.slow
def test_best_model_is_promoted_to_champion(spark, run, holdout, saved_aucs, tmp_path):
    store = RunStore(spark, str(tmp_path))
    store.champion.replace(spark.sql("SELECT 'earlier' AS model_id, 1D AS auc"))
    models_df = run(reviews.retrain_and_promote, output=str(tmp_path)).set_index(
        "model_id"
    )
    assert dict(models_df.auc.drop("retrained")) == pytest.approx(saved_aucs(holdout))
    assert models_df.auc["retrained"] > 0.85 and set(models_df.n_test) == {len(holdout)}
    (new_run,), best_model_id = store.runs.read().collect(), models_df.auc.idxmax()
    assert list(models_df.index[models_df.is_champion]) == [
        best_model_id
    ] and store.has_model(new_run.run_id)
    champion_id = new_run.run_id if best_model_id == "retrained" else best_model_id
    assert_rows(store.champion.read(), [(champion_id, float(models_df.auc.max()))])


@pytest.mark.slow
def test_thresholds_are_selected_from_stored_predictions(run, holdout):
    by_algorithm = run(reviews.experiment_holdout_review).groupby("algorithm")
    assert len(by_algorithm) == 4
    for _, df in by_algorithm:
        assert_rows(zip(df.record_id, df.label), zip(holdout.record_id, holdout.label))
        assert df.logged_auc.unique() == pytest.approx(
            [pairwise_auc(df.label, df.raw_score)]
        )
        thresholds = df.raw_score.unique()
        tp, fp = (
            (df.raw_score[df.label == c].to_numpy() >= thresholds[:, None])
            for c in (1, 0)
        )
        scaled_youden_j = tp.sum(axis=1) * fp.shape[1] - fp.sum(axis=1) * tp.shape[1]
        assert set(df.threshold) == {
            thresholds[scaled_youden_j == scaled_youden_j.max()].max()
        }
        assert (df.flagged == (df.raw_score >= df.threshold)).all()
