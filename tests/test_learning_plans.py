"""ML jobs with no SQL equivalent, validated against reference implementations and holdout data."""

import numpy as np
import pandas as pd
import pytest

from foldwise.plans import experiments, loading, loading_sql, orders, training, tuning
from foldwise.plans.common_sql import CATEGORICALS, NUMERICS
from foldwise.plans.preparation_sql import SCORABLE_FORMS
from foldwise.sources.tables import read_current_table
from tests.support import (
    assert_rows,
    design_matrix,
    feature_slots,
    pairwise_auc,
    run_sql,
    drop_unseen_categories,
)


@pytest.fixture(scope="module")
def forms(larger_data_dir):
    sql = f"WITH {SCORABLE_FORMS} SELECT * FROM forms ORDER BY arrival_id"
    return run_sql(sql, larger_data_dir).to_pandas()


def elastic_net_objective(x, y, intercept, coefficients, reg, l1_ratio):
    margin = intercept + x @ coefficients
    scaled_coef = coefficients * x.std(axis=0, ddof=1)
    penalty = reg * (
        l1_ratio * np.abs(scaled_coef).sum()
        + (1 - l1_ratio) / 2 * (scaled_coef**2).sum()
    )
    return np.mean(np.logaddexp(0, margin) - y * margin) + penalty


def fit_reference_elastic_net(x, y, reg, l1_ratio):
    """Fit elastic-net logistic regression using proximal gradient descent."""
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = (x - mean) / std
    step = 1 / (np.linalg.norm(z, 2) ** 2 / len(z) / 4 + reg)
    intercept, scaled_coef = 0.0, np.zeros(x.shape[1])
    for _ in range(1_500):
        error = 1 / (1 + np.exp(-intercept - z @ scaled_coef)) - y
        intercept -= step * error.mean()
        scaled_coef = scaled_coef - step * (
            error @ z / len(z) + reg * (1 - l1_ratio) * scaled_coef
        )
        scaled_coef = np.sign(scaled_coef) * np.maximum(
            np.abs(scaled_coef) - step * reg * l1_ratio, 0
        )
    return intercept - mean @ (scaled_coef / std), scaled_coef / std


def iter_node_rows(nodes, rows, node_no=1):
    """Yield each tree node with the rows routed to it by the split conditions."""
    node = nodes.loc[node_no]
    yield node, rows
    if node.column_name is not None:
        values = rows[node.column_name]
        right_mask = (
            values > node.threshold
            if node.category is None
            else values == node.category
        )
        yield from iter_node_rows(nodes, rows[~right_mask], 2 * node_no)
        yield from iter_node_rows(nodes, rows[right_mask], 2 * node_no + 1)


def leaf_counts(nodes, rows):
    return pd.concat(
        pd.DataFrame(
            {"raw_0": node.count_0, "raw_1": node.count_1}, index=node_rows.record_id
        )
        for node, node_rows in iter_node_rows(nodes.set_index("node_no"), rows)
        if node.column_name is None
    ).sort_index()


def assert_holdout_scores(scores, holdout, floor):
    assert_rows(
        zip(scores.record_id, scores.label), zip(holdout.record_id, holdout.label)
    )
    assert (scores.prediction == (scores.probability > 0.5)).all()
    assert pairwise_auc(scores.label, scores.probability) > floor


def test_random_split_is_complete_proportional_and_deterministic(
    spark, larger_data_dir
):
    split_df = loading.census_train_test_split(spark, larger_data_dir)
    loaded = run_sql(loading_sql.CENSUS_TABLE_LOAD, larger_data_dir).select(
        split_df.columns[1:]
    )
    assert_rows(split_df.drop("split"), zip(*loaded.to_pydict().values()))
    n = loaded.num_rows
    assert split_df.where("split = 'train'").count() == pytest.approx(
        0.7 * n, abs=2 * n**0.5
    )
    assert_rows(
        loading.census_train_test_split(spark, larger_data_dir), split_df.collect()
    )


def test_rerun_to_same_output_overwrites_rows_and_counts(
    spark, data_dir, larger_data_dir, tmp_path
):
    for input_dir in (larger_data_dir, data_dir):
        split_df = loading.census_train_test_split(
            spark, input_dir, output=str(tmp_path)
        )
    assert split_df.count() == run_sql(loading_sql.CENSUS_TABLE_LOAD, data_dir).num_rows
    assert_rows(read_current_table(spark, f"{tmp_path}/rows"), split_df.collect())
    sizes = read_current_table(spark, f"{tmp_path}/set_sizes")
    assert_rows(sizes, split_df.groupBy("split").count().collect())


def test_logistic_coefficients_minimize_objective(run, train):
    weights = {
        (c, v): w for c, v, w in run(training.logistic_regression_fit).to_numpy()
    }
    features = feature_slots(train)
    intercept = weights.pop(("intercept", None))
    x = design_matrix(train, features)
    y = train.label.to_numpy()
    assert weights.keys() == set(features)
    objective = elastic_net_objective(
        x, y, intercept, np.array([weights[slot] for slot in features]), 0.01, 0.5
    )
    assert objective == pytest.approx(
        elastic_net_objective(
            x, y, *fit_reference_elastic_net(x, y, 0.01, 0.5), 0.01, 0.5
        ),
        1e-8,
    )


@pytest.mark.slow
def test_regularization_path_matches_reference(run, train, holdout):
    path = run(training.logistic_penalty_path)
    features = feature_slots(train)
    x = design_matrix(train, features)
    y = train.label.to_numpy()
    assert len(path) == 9
    for reg, l1_ratio, objective, n_nonzero, auc in path.to_numpy():
        intercept, coefficients = fit_reference_elastic_net(x, y, reg, l1_ratio)
        assert objective == pytest.approx(
            elastic_net_objective(x, y, intercept, coefficients, reg, l1_ratio), 1e-8
        )
        assert n_nonzero == np.count_nonzero(coefficients)
        scores = design_matrix(holdout, features) @ coefficients
        assert auc == pytest.approx(pairwise_auc(holdout.label, scores), abs=1e-4)


def test_logistic_regression_scores(run, holdout):
    scores = run(training.logistic_regression_scores)
    assert_holdout_scores(scores, holdout, floor=0.85)
    np.testing.assert_allclose(scores.probability, 1 / (1 + np.exp(-scores.raw_score)))


def test_decision_tree_rules_reproduce_counts_and_scores(run, train, holdout):
    nodes = run(training.decision_tree_fit)
    visited = list(iter_node_rows(nodes.set_index("node_no"), train))
    assert len(visited) == len(nodes) and nodes.node_no.max() < 2**7
    for node, rows in visited:
        assert (node.count_0 + node.count_1, node.count_1) == (
            len(rows),
            rows.label.sum(),
        )
    scores = run(training.decision_tree_scores).sort_values("record_id")
    assert_holdout_scores(scores, holdout, floor=0.78)
    np.testing.assert_array_equal(
        scores[["raw_0", "raw_1"]], leaf_counts(nodes, holdout)
    )


def test_random_forest_rules_reproduce_scores(run, holdout):
    trees = run(training.random_forest_fit).groupby("tree_no")
    counts = [leaf_counts(nodes, holdout) for _, nodes in trees]
    scores = run(training.random_forest_scores).sort_values("record_id")
    assert_holdout_scores(scores, holdout, floor=0.82)
    np.testing.assert_allclose(
        scores.raw_score, sum(c.raw_1 / c.sum(axis=1) for c in counts)
    )
    np.testing.assert_allclose(scores.probability, scores.raw_score / 20)


def test_save_load_round_trip_preserves_scores_for_all_algorithms(run, holdout):
    scores = run(training.model_round_trip)
    assert (scores.probability_before == scores.probability_after).all()
    assert list(scores.groupby("algorithm").size()) == [len(holdout)] * 4


def test_model_listing_contains_only_nonempty_part_files(run):
    files = run(training.saved_model_listing)
    assert files.file_path.str.fullmatch(r"(metadata|stages/.+)/part-[^/]+").all()
    assert len(files) > 5 and (files.size_bytes > 0).all()


def test_published_models_classify_all_forms_and_agree_with_reference(
    run, train, forms
):
    classes = run(training.published_model_classes).pivot(
        index="arrival_id", columns="algorithm"
    )
    features = feature_slots(train)
    intercept, coefficients = fit_reference_elastic_net(
        design_matrix(train, features), train.label.to_numpy(), 0.01, 0
    )
    expected = intercept + design_matrix(forms, features) @ coefficients > 0
    agreement = classes.prediction.eq(expected, axis=0).mean()
    assert (
        list(classes.dropna().index) == list(forms.arrival_id) and len(agreement) == 4
    )
    assert (
        agreement["Logistic Regression"] > 0.99
        and agreement.drop("Naive Bayes").min() > 0.85
    )


def test_order_size_baseline_exceeds_min_auc(run):
    (result,) = run(orders.order_size_baseline).itertuples()
    assert (result.n_train, result.n_test) == (10_331, 4_412) and result.auc > 0.95


@pytest.mark.slow
@pytest.mark.parametrize(
    ("job", "points", "good_points", "score", "floor"),
    [
        (
            tuning.cv_logistic_regression,
            27,
            "reg_param == 0.01 and max_iter == 10",
            "auc",
            0.85,
        ),
        (tuning.cv_decision_tree, 12, "max_depth == 6", "auc_probability", 0.75),
        (
            tuning.cv_random_forest,
            12,
            "max_depth == 6 and num_trees == 20",
            "auc",
            0.82,
        ),
    ],
    ids=["logistic", "tree", "forest"],
)
def test_default_grids_exceed_min_auc_per_fold(
    run, train, job, points, good_points, score, floor
):
    trials = run(job)
    for fold in range(3):
        train_split = train[train.fold != fold]
        fold_trials = trials[trials.fold == fold]
        expected_sizes = len(train_split), len(
            drop_unseen_categories(train[train.fold == fold], train_split)
        )
        assert sorted(fold_trials.param_index) == list(range(points))
        assert set(zip(fold_trials.n_fit, fold_trials.n_scored)) == {expected_sizes}
    assert trials.query(good_points)[score].min() > floor


@pytest.mark.slow
@pytest.mark.parametrize(
    ("job", "score", "floor"),
    [
        (experiments.experiment_logistic_regression, "auc", 0.85),
        (experiments.experiment_decision_tree, "auc_probability", 0.65),
        (experiments.experiment_random_forest, "auc", 0.82),
    ],
    ids=["logistic", "tree", "forest"],
)
def test_tuned_models_exceed_min_auc_on_holdout(run, train, holdout, job, score, floor):
    (result,) = run(job).to_dict("records")
    assert (result["n_train"], result["n_test"]) == (len(train), len(holdout))
    assert result["status"] == "FINISHED" and result[score] > floor


@pytest.mark.slow
def test_experiment_suite_ranks_four_finished_runs(
    spark, run, larger_data_dir, tmp_path
):
    loaded = run_sql(loading_sql.CENSUS_TABLE_LOAD, larger_data_dir).to_pandas()
    valid_mask = (loaded[NUMERICS] >= 0).all(axis=1) & loaded[CATEGORICALS].notna().all(
        axis=1
    )
    n_usable = (valid_mask & loaded.income.str.strip(" ").isin(["<=50K", ">50K"])).sum()
    runs = run(experiments.experiment_suite, output=str(tmp_path))
    runs = runs.sort_values("place").set_index("algorithm")
    sizes = dict(read_current_table(spark, f"{tmp_path}/set_sizes").collect())
    assert (sizes["unusable"], sizes["train"]) == (
        len(loaded) - n_usable,
        runs.n_train.iloc[0],
    )
    assert list(runs.place) == [1, 2, 3, 4] and runs.auc.is_monotonic_decreasing
    assert list(runs.n_trials.sort_index()) == [36, 81, 21, 36]
    assert set(runs.status) == {"FINISHED"} and set(runs.n_usable) == {n_usable}
    assert list(runs.n_train) == pytest.approx(
        [0.7 * n_usable] * 4, abs=2 * n_usable**0.5
    )
    assert runs.auc["Logistic Regression"] > 0.82 and runs.auc["Random Forest"] > 0.78


@pytest.mark.slow
def test_selected_model_ranking_correlates_with_reference(run, usable, forms):
    forms = forms[(forms[NUMERICS] >= 0).all(axis=1)]
    scores = run(experiments.select_model_and_score).sort_values("arrival_id")
    features = feature_slots(usable)
    _, coefficients = fit_reference_elastic_net(
        design_matrix(usable, features), usable.label.to_numpy(), 0.01, 0
    )
    ranks = (
        pd.Series(design_matrix(forms, features) @ coefficients).rank(),
        scores.probability.rank(),
    )
    assert (
        list(scores.arrival_id) == list(forms.arrival_id)
        and scores.algorithm.nunique() == 1
    )
    assert np.corrcoef(*ranks)[0, 1] > 0.9
