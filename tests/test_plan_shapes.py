"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from foldwise.learning.algorithms import NAIVE_BAYES, RANDOM_FOREST
from foldwise.learning.training_set import TrainingSet
from foldwise.operators.arrivals import get_scorable_forms
from foldwise.operators.linear_scoring import score_weight_table
from foldwise.operators.runs import leaderboard
from foldwise.operators.tree_scoring import score_node_table
from foldwise.plans import evaluation, preparation, scoring, tracking, tuning
from foldwise.sources.census import ARRIVALS
from foldwise.sources.datasets import load
from tests.toy_problem import SPEC, make_toy_df

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT = 8_000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def static_session(spark):
    """Disable adaptive query execution, which defers code generation until the query runs."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.enabled")


def get_max_method_code_size(codegen_output):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        preparation.arrival_unseen_categories,
        preparation.one_hot_encode,
        preparation.feature_vectors,
        evaluation.auc_by_category,
        evaluation.challenger_auc,
        evaluation.leader_roc_curves,
        evaluation.roc_curve_sketch,
        tuning.hyperparameter_effects,
        tuning.missing_trials,
        tracking.saved_model_audit,
        scoring.score_with_champion,
    ],
    ids=lambda job: job.__name__,
)
def test_no_python_worker_cross_join_or_single_partition(spark, data_dir, plan_of, job):
    forbidden = "EvalPython|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition"
    assert not re.search(forbidden, plan_of(job(spark, data_dir)))


@pytest.mark.parametrize(
    "job",
    [preparation.keyed_split, preparation.feature_vectors, evaluation.label_scores],
)
def test_row_wise_jobs_do_not_shuffle(spark, data_dir, plan_of, job):
    assert count_shuffles(plan_of(job(spark, data_dir))) == 0


@pytest.mark.parametrize(
    ("score", "table"),
    [(score_weight_table, "model_weights"), (score_node_table, "model_nodes")],
)
def test_scoring_shuffles_only_to_deduplicate_forms(
    spark, data_dir, plan_of, score, table
):
    forms_df = get_scorable_forms(load(spark, data_dir, "census_arrivals"), ARRIVALS)
    assert (
        count_shuffles(plan_of(score(forms_df, ARRIVALS, load(spark, data_dir, table))))
        == 1
    )


def test_column_pruning_and_predicate_pushdown(spark, data_dir, plan_of):
    auc_plan = plan_of(evaluation.auc_by_run(spark, data_dir))
    assert (
        "ReadSchema: struct<run_id:string,label:double,raw_prediction:array<double>>"
        in auc_plan
    )
    assert "struct<record_id:bigint>" in plan_of(
        preparation.fold_assignment(spark, data_dir)
    )
    assert "EqualTo(experiment,default)" in plan_of(
        tracking.run_search(spark, data_dir)
    )
    vectors_plan = plan_of(preparation.feature_vectors(spark, data_dir))
    assert (
        "GreaterThanOrEqual(age,0.0)" in vectors_plan
        and "occupation" not in vectors_plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(leaderboard(load(spark, data_dir, "runs"), top=3))
    assert re.search(r"row_number\(\), 3, Partial", plan)


@pytest.mark.parametrize(
    ("score", "table"),
    [(score_weight_table, "model_weights"), (score_node_table, "model_nodes")],
)
def test_scoring_codegen_stays_under_jit_limit(
    static_session, data_dir, plan_of, score, table
):
    arrivals_df, models_df = (
        load(static_session, data_dir, name) for name in ("census_arrivals", table)
    )
    assert (
        get_max_method_code_size(
            plan_of(score(arrivals_df, ARRIVALS, models_df), "codegen")
        )
        < JIT_LIMIT
    )


@pytest.mark.parametrize(
    "candidate",
    [
        NAIVE_BAYES.candidate(),
        RANDOM_FOREST.candidate(),
        RANDOM_FOREST.candidate(numTrees=150),
    ],
    ids=["linear", "forest", "large forest"],
)
def test_grid_scoring_codegen_stays_under_jit_limit(
    static_session, data_dir, plan_of, candidate
):
    training, test_df = preparation.census_sets(static_session, data_dir)
    with training.vectors(fits=1) as vectors:
        scores_df = candidate.algorithm.score_grid(
            {0: candidate.params}, training, vectors, test_df
        )
    assert get_max_method_code_size(plan_of(scores_df, "codegen")) < JIT_LIMIT


def test_forest_grid_is_scored_without_building_vectors(spark, plan_of):
    training = TrainingSet.from_rows(make_toy_df(spark), SPEC)
    with training.vectors(fits=1) as vectors:
        scores_df = RANDOM_FOREST.score_grid(
            {0: {"numTrees": 3}}, training, vectors, training.rows
        )
    assert (
        "UDF(" not in plan_of(scores_df)
        and scores_df.count() == training.profile.n_rows
    )
