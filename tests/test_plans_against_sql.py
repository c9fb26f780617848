"""Tests that every job expressible in SQL matches its DuckDB reference query."""

import pytest

from foldwise.plans import (
    evaluation,
    evaluation_sql,
    experiments,
    loading,
    loading_sql,
    naive_bayes_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    tracking,
    tracking_sql,
    training,
    tuning,
    tuning_sql,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    loading.census_table_load: loading_sql.CENSUS_TABLE_LOAD,
    loading.census_clean_load: loading_sql.CENSUS_CLEAN_LOAD,
    preparation.keyed_split: preparation_sql.KEYED_SPLIT,
    preparation.split_class_counts: preparation_sql.SPLIT_CLASS_COUNTS,
    preparation.fold_assignment: preparation_sql.FOLD_ASSIGNMENT,
    preparation.training_row_validation: preparation_sql.TRAINING_ROW_VALIDATION,
    preparation.fold_unseen_categories: preparation_sql.FOLD_UNSEEN_CATEGORIES,
    preparation.arrival_unseen_categories: preparation_sql.ARRIVAL_UNSEEN_CATEGORIES,
    preparation.category_index: preparation_sql.CATEGORY_INDEX,
    preparation.label_index: preparation_sql.LABEL_INDEX,
    preparation.one_hot_encode: preparation_sql.ONE_HOT_ENCODE,
    preparation.feature_vectors: preparation_sql.FEATURE_VECTORS,
    preparation.feature_layout: preparation_sql.FEATURE_LAYOUT,
    preparation.arrival_feature_vectors: preparation_sql.ARRIVAL_FEATURE_VECTORS,
    training.naive_bayes_reload_scores: naive_bayes_sql.NAIVE_BAYES_RELOAD_SCORES,
    training.naive_bayes_fit: naive_bayes_sql.NAIVE_BAYES_FIT,
    tuning.cv_naive_bayes: naive_bayes_sql.CV_NAIVE_BAYES,
    tuning.trial_summary: tuning_sql.TRIAL_SUMMARY,
    tuning.best_grid_point: tuning_sql.BEST_GRID_POINT,
    tuning.best_params: tuning_sql.BEST_PARAMS,
    tuning.hyperparameter_effects: tuning_sql.HYPERPARAMETER_EFFECTS,
    tuning.missing_trials: tuning_sql.MISSING_TRIALS,
    tuning.cv_holdout_ranks: tuning_sql.CV_HOLDOUT_RANKS,
    experiments.experiment_naive_bayes: naive_bayes_sql.EXPERIMENT_NAIVE_BAYES,
    experiments.experiment_second_named: naive_bayes_sql.EXPERIMENT_SECOND_NAMED,
    experiments.experiment_resume: naive_bayes_sql.EXPERIMENT_RESUME,
    experiments.experiment_strict_failure: naive_bayes_sql.EXPERIMENT_STRICT_FAILURE,
    evaluation.label_scores: evaluation_sql.LABEL_SCORES,
    evaluation.auc_by_run: evaluation_sql.AUC_BY_RUN,
    evaluation.auc_raw_vs_probability: evaluation_sql.AUC_RAW_VS_PROBABILITY,
    evaluation.auc_by_category: evaluation_sql.AUC_BY_CATEGORY,
    evaluation.roc_curve_store: evaluation_sql.ROC_CURVE_STORE,
    evaluation.leader_roc_curves: evaluation_sql.LEADER_ROC_CURVES,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.challenger_auc: evaluation_sql.CHALLENGER_AUC,
    evaluation.auc_vs_logged: evaluation_sql.AUC_VS_LOGGED,
    tracking.runs_from_calls: tracking_sql.RUNS_FROM_CALLS,
    tracking.run_store_upsert: tracking_sql.RUN_STORE_UPSERT,
    tracking.run_search: tracking_sql.RUN_SEARCH,
    tracking.run_leaderboard: tracking_sql.RUN_LEADERBOARD,
    tracking.run_params_table: tracking_sql.RUN_PARAMS_TABLE,
    tracking.algorithm_comparison: tracking_sql.ALGORITHM_COMPARISON,
    tracking.best_auc_history: tracking_sql.BEST_AUC_HISTORY,
    tracking.artifact_folder_sizes: tracking_sql.ARTIFACT_FOLDER_SIZES,
    tracking.saved_model_audit: tracking_sql.SAVED_MODEL_AUDIT,
    scoring.score_saved_linear: scoring_sql.SCORE_SAVED_LINEAR,
    scoring.score_saved_trees: scoring_sql.SCORE_SAVED_TREES,
    scoring.score_with_champion: scoring_sql.SCORE_WITH_CHAMPION,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@parametrize_jobs
def test_job_matches_sql_on_sample_tables(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir).toArrow(), run_sql(SQL_BY_JOB[job], data_dir))


@parametrize_jobs
def test_job_matches_sql_on_edge_cases_with_many_slices(
    spark, odd_dir, many_slices, job
):
    expected = run_sql(SQL_BY_JOB[job], odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, odd_dir).toArrow(), expected)
