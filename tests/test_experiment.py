"""End-to-end runs and the run store: completion, failure, resumption and tracking calls."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from foldwise.concurrency import run_in_parallel
from foldwise.learning import experiment, training_set
from foldwise.learning.algorithms import DECISION_TREE, LOGISTIC_REGRESSION, NAIVE_BAYES
from foldwise.learning.experiment import RunSettings, run_experiment, run_experiments
from foldwise.learning.prediction import predict
from foldwise.learning.profile import TrainingDataError
from foldwise.learning.training_set import TrainingSet
from foldwise.operators.artifacts import audit_models
from foldwise.operators.roc import roc_curve
from foldwise.operators.runs import finite_metric, leaderboard, param, search_runs, tag
from foldwise.sources.datasets import SCHEMAS
from foldwise.sources.run_store import RunStore
from foldwise.workspace import materialized_for_block
from tests.support import assert_rows, pairwise_auc
from tests.toy_problem import SPEC, INVALID_ROWS, make_toy_df

BAYES_SETTINGS = RunSettings(
    NAIVE_BAYES.grid(smoothing=[1.0, 300.0]), tags={"version": "1"}
)
UNSEEN_CATEGORY_ROWS = [(-9, "yes", 1.0, 1.0, "green", "box")]


@pytest.fixture
def store(spark, tmp_path):
    return RunStore(spark, str(tmp_path))


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.from_rows(make_toy_df(spark), SPEC)


@pytest.fixture(scope="module")
def holdout(spark):
    return make_toy_df(spark, range(1_000, 1_200))


def file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_finished_run_persists_all_outputs(spark, store):
    training = TrainingSet.from_rows(
        make_toy_df(spark, extra=INVALID_ROWS), SPEC, "skip"
    )
    holdout = make_toy_df(spark, range(1_000, 1_200), extra=UNSEEN_CATEGORY_ROWS)
    grid = [NAIVE_BAYES.candidate(), *DECISION_TREE.grid(maxDepth=[1, 4])]
    run_id = run_experiment(
        store, training, holdout, RunSettings(grid, score="probability")
    ).run_id

    run = store.find_run(run_id)
    auc_stats = (
        store.trials.read().toPandas().groupby("param_index").auc.agg(["mean", "count"])
    )
    best_candidate = grid[auc_stats["mean"].idxmax()]
    assert list(auc_stats["count"]) == [3, 3, 3]
    assert (run.status, run.experiment, run.tags) == (
        "FINISHED",
        "default",
        {"n_invalid": "6"},
    )
    params = dict(run.params)
    assert run.algorithm == params.pop("Algorithm") == best_candidate.algorithm.name
    assert params == {name: str(value) for name, value in best_candidate.params.items()}
    assert run.metrics["cv_auc"] == pytest.approx(auc_stats["mean"].max())
    assert run.metrics["cv_auc Decision Tree"] == pytest.approx(
        auc_stats["mean"][1:].max()
    )
    assert (run.metrics["n_train"], run.metrics["n_test"]) == (400, 200)

    scored = predict(store.load_model(run_id), holdout, ["label"]).toPandas()
    fpr, tpr = np.array(sorted(store.curves.read().select("fpr", "tpr").collect())).T
    assert run.metrics["auc"] == pytest.approx(
        pairwise_auc(scored.label, scored.probability)
    )
    assert run.metrics["auc"] == pytest.approx(np.trapezoid(tpr, fpr))


def test_holdout_does_not_affect_model_selection(store, training, holdout):
    flipped_df = holdout.withColumn("y", expr("if(y = 'yes', 'no', 'yes')"))
    first, second = (
        run_experiment(store, training, df, BAYES_SETTINGS)
        for df in (holdout, flipped_df)
    )
    assert (first.params, first.metrics["cv_auc"]) == (
        second.params,
        second.metrics["cv_auc"],
    )
    assert first.metrics["auc"] == pytest.approx(1 - second.metrics["auc"])
    assert first.model_path != second.model_path


def test_run_with_empty_holdout_finishes_without_auc(store, training, holdout):
    run = run_experiment(
        store, training, holdout.limit(0), RunSettings(BAYES_SETTINGS.grid[:1])
    )
    assert (run.status, run.metrics["n_test"], run.metrics.get("auc")) == (
        "FINISHED",
        0,
        None,
    )


def test_strict_run_fails_on_unseen_test_category(spark, store, training):
    with pytest.raises(TrainingDataError, match="1 test rows"):
        run_experiment(
            store,
            training,
            make_toy_df(spark, extra=UNSEEN_CATEGORY_ROWS),
            BAYES_SETTINGS,
        )
    (run,) = store.runs.read().collect()
    assert (run.status, run.metrics, run.model_path) == ("FAILED", [], None)
    assert run.end_time >= run.start_time
    assert leaderboard(store.runs.read()).isEmpty() and store.trials.read().isEmpty()


def test_run_fails_on_single_class_training_data(spark, store, holdout):
    training = TrainingSet.from_rows(make_toy_df(spark).where("y = 'no'"), SPEC, "skip")
    run = run_experiment(
        store, training, holdout, BAYES_SETTINGS, tolerate_bad_data=True
    )
    assert store.find_run(run.run_id).status == "FAILED" and not store.has_model(
        run.run_id
    )


def test_late_failure_rolls_back_outputs_and_restart_reuses_trials(
    store, training, holdout, monkeypatch, tmp_path
):
    def complete_then_raise(*args):
        original_complete(*args)
        raise OSError("made-up failure")

    settings = replace(BAYES_SETTINGS, resumable=True)
    original_complete = experiment._complete
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(experiment, "_complete", complete_then_raise)
        run_experiment(store, training, holdout, settings)
    (failed_run,) = store.runs.read().collect()
    assert (failed_run.status, failed_run.metrics) == ("FAILED", [])
    assert store.curves.read().isEmpty() and not list(
        tmp_path.glob("models/*/version=*")
    )

    run = run_experiment(store, training, holdout, settings)
    assert (run.run_id, run.start_time) == (failed_run.run_id, failed_run.start_time)
    assert run.status == "FINISHED"
    assert [trial.attempt for trial in store.trials.read().collect()] == [1] * 6


def test_stopped_run_resumes_and_rerun_of_finished_run_is_noop(
    store, training, holdout, tmp_path
):
    settings = replace(BAYES_SETTINGS, resumable=True)
    stopped_run = run_experiment(store, training, holdout, settings, max_folds=1)
    assert store.find_run(stopped_run.run_id).status == "RUNNING"
    assert not store.has_model(stopped_run.run_id)

    resumed_run = run_experiment(store, training, holdout, settings)
    assert_rows(
        store.trials.read().select("fold", "attempt"), [(0, 1), (1, 2), (2, 2)] * 2
    )
    mtimes_before = file_mtimes(tmp_path)
    assert (
        run_experiment(store, training, holdout, settings).metrics
        == resumed_run.metrics
    )
    assert file_mtimes(tmp_path) == mtimes_before
    assert (
        run_experiment(store, training, holdout, BAYES_SETTINGS).metrics
        == resumed_run.metrics
    )


def test_trials_are_not_reused_when_training_data_changes(spark, store, training):
    def start_run(dataset):
        settings = replace(BAYES_SETTINGS, resumable=True)
        return run_experiment(store, dataset, None, settings, max_folds=0).run_id

    modified_df = make_toy_df(spark).withColumn("u", expr("if(id = 3, u + 1, u)"))
    repartitioned_df = make_toy_df(spark).repartition(3)
    assert start_run(training) == start_run(
        TrainingSet.from_rows(repartitioned_df, SPEC)
    )
    assert start_run(training) != start_run(TrainingSet.from_rows(modified_df, SPEC))


def test_new_holdout_recomputes_metrics_and_reuses_trials(
    store, training, holdout, monkeypatch
):
    settings = replace(BAYES_SETTINGS, resumable=True)
    holdout_subset = holdout.where("id < 1050")
    first = run_experiment(store, training, holdout, settings)
    expected = run_experiment(store, training, holdout_subset, BAYES_SETTINGS).metrics
    monkeypatch.delattr(experiment, "cross_validate")
    second = run_experiment(store, training, holdout_subset, settings)
    assert second.metrics == expected and second.metrics["n_test"] == 50
    assert second.stored_trials().count() == 6
    assert store.find_run(first.run_id).metrics["n_test"] == 200


def test_runs_share_and_clean_up_vector_checkpoints(store, training, monkeypatch):
    @contextmanager
    def materialize_spy(df):
        with materialized_for_block(df) as vectors:
            checkpoint_dirs.append(
                vectors._jdf.logicalPlan().rdd().getCheckpointFile().get()
            )
            yield vectors

    checkpoint_dirs = []
    monkeypatch.setattr(training_set, "materialized_for_block", materialize_spy)
    grids = DECISION_TREE.grid(maxDepth=[1, 2]), LOGISTIC_REGRESSION.grid(
        maxIter=[1, 2]
    )
    run_experiments(store, training, None, [RunSettings(grid) for grid in grids])
    assert len(checkpoint_dirs) == 4 and not any(
        Path(d.removeprefix("file:")).exists() for d in checkpoint_dirs
    )


def test_run_persists_predictions_and_artifacts_pass_audit(
    store, training, holdout, tmp_path
):
    settings = RunSettings([DECISION_TREE.candidate()], keep_predictions=True)
    run = run_experiment(store, training, holdout, settings)
    stored_df = store.predictions.read().selectExpr(
        "record_id", "label", "raw_prediction[0]", "raw_prediction[1]", "probability[1]"
    )
    scored_df = predict(store.load_model(run.run_id), holdout, ["id", "label"])
    assert_rows(stored_df, scored_df.drop("prediction").collect())
    with pytest.raises(ValueError, match="integer key"):
        run_experiment(store, training, holdout.drop("id"), settings)

    files = store.artifact_files()
    sizes = [
        (path.stat().st_size,)
        for path in tmp_path.glob("models/**/*")
        if path.is_file()
    ]
    assert_rows(
        files.where(col("modified_at") > "2020-01-01").select("size_bytes"), sizes
    )
    assert audit_models(store.runs.read(), files).isEmpty()
    next(tmp_path.glob("models/*/version=*/metadata/_SUCCESS")).unlink()
    assert_rows(
        audit_models(store.runs.read(), files).select("problem"), [("incomplete",)]
    )


def test_logged_values_are_visible_immediately_and_concurrent_writes_persist(
    spark, frame, store
):
    other_client = RunStore(spark, store.path)
    with store.start_run() as run:
        run.params["depth"], run.metrics["auc"] = 3, 0.5
        fetched = other_client.find_run(run.run_id)
        assert (fetched.status, fetched.params, fetched.metrics) == (
            "RUNNING",
            {"depth": "3"},
            {"auc": 0.5},
        )
        fetched.tags["reviewed"] = "yes"
        call = (1, run.run_id, datetime(2025, 1, 1), "tag", "merged", "yes", None)
        other_client.apply_calls(frame([call], SCHEMAS["tracking_calls"]))
        run.metrics["auc"] = 0.6
        with pytest.raises(ValueError, match="already '3'"):
            run.params["depth"] = 4
    finished_run = other_client.find_run(run.run_id)
    assert (finished_run.status, finished_run.metrics) == ("FINISHED", {"auc": 0.6})
    assert finished_run.tags == {"reviewed": "yes", "merged": "yes"}
    assert store.runs.calls().count() == 7


def test_concurrent_runs_keep_live_version_count_bounded(spark, store):
    def log_run(number):
        with store.start_run() as run:
            run.metrics["number"] = number

    store.runs.max_versions = 6
    run_in_parallel(spark, [partial(log_run, number) for number in range(9)], workers=3)
    stored_df = store.runs.read().select("status", finite_metric("number"))
    assert_rows(stored_df, [("FINISHED", float(number)) for number in range(9)])
    assert len(store.runs.log.live()) <= 6 + 3


def test_manually_logged_runs_can_be_searched_and_ranked(store):
    for name, auc in (("a", 0.7), ("b", 0.9), ("c", float("nan"))):
        with store.start_run("study", algorithm=name, tags={"team": "x"}) as run:
            run.params["depth"], run.metrics["auc"] = 3, auc
    runs = store.runs.read()
    predicate = (
        (tag("team") == "x") & (param("depth") == "3") & (finite_metric("auc") > 0.8)
    )
    assert_rows(search_runs(runs, "study", predicate).select("algorithm"), [("b",)])
    assert_rows(
        leaderboard(runs).select("algorithm", "place"), [("b", 1), ("a", 2), ("c", 3)]
    )
    assert_rows(leaderboard(runs, top=1).select("algorithm"), [("b",)])
    assert_rows(store.experiments.read().select("experiment"), [("study",)])


def test_failure_in_reopened_run_preserves_previous_metrics(store):
    with store.start_run() as run:
        run.metrics["auc"] = 0.8
    with pytest.raises(OSError), store.start_run(run_id=run.run_id) as reopened_run:
        reopened_run.metrics.update(auc=0.1, extra=1.0)
        raise OSError("made-up failure")
    assert store.find_run(run.run_id).metrics == {"auc": 0.8}


def test_curve_upsert_replaces_only_matching_run(frame, store):
    def build_curves(rows):
        return roc_curve(
            frame(rows, "run_id STRING, label DOUBLE, score DOUBLE"), ["run_id"]
        )

    unchanged = [("a", 1.0, 0.9), ("a", 0.0, 0.1)]
    updated = [("b", 1.0, 0.5), ("b", 0.0, 0.5)]
    store.curves.upsert(build_curves([*unchanged, ("b", 0.0, 0.8), ("b", 1.0, 0.2)]))
    for _ in range(2):
        store.curves.upsert(build_curves(updated))
    stored_df = store.curves.read()
    assert_rows(
        stored_df, build_curves(unchanged + updated).select(stored_df.columns).collect()
    )


def test_apply_calls_is_idempotent_and_defers_calls_until_run_starts(frame, store):
    with store.start_run() as existing_run:
        existing_run.params["depth"], existing_run.metrics["auc"] = None, 0.5
    now = datetime(2025, 1, 1)
    calls = frame(
        [
            (1, existing_run.run_id, now, "param", "depth", "9", None),
            (2, existing_run.run_id, now, "metric", "auc", None, None),
            (3, "new", now, "start", None, None, None),
            (4, "orphan", now, "end", None, None, None),
            (4, "orphan", now, "end", None, None, None),
        ],
        SCHEMAS["tracking_calls"],
    )
    store.apply_calls(calls)
    runs_after_first_apply = store.runs.read().collect()
    store.apply_calls(calls)
    assert_rows(store.runs.read(), runs_after_first_apply)
    updated_run = store.find_run(existing_run.run_id)
    assert (updated_run.params, updated_run.metrics) == ({"depth": None}, {"auc": None})
    assert (
        store.find_run("new").status == "RUNNING" and store.find_run("orphan") is None
    )
    assert_rows(store.unapplied_calls.read().select("call_id"), [(4,)])

    late_start = (5, "orphan", now, "start", None, None, None)
    store.apply_calls(frame([late_start], SCHEMAS["tracking_calls"]))
    assert (
        store.find_run("orphan").status == "FINISHED"
        and store.unapplied_calls.read().isEmpty()
    )
