"""End-to-end experiments on the census data. All results are read back from the run store.

``output`` is the run store directory. Each job appends its runs to the existing ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    trim,
    when,
)

from foldwise.concurrency import run_in_parallel
from foldwise.frames import local_frame
from foldwise.learning.algorithms import (
    ALGORITHMS,
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
)
from foldwise.learning.algorithms.base import PROBABILITY, Algorithm
from foldwise.learning.encoding import OnInvalid
from foldwise.learning.experiment import RunSettings, run_experiment, run_experiments
from foldwise.learning.prediction import predict
from foldwise.learning.training_set import TrainingSet
from foldwise.operators.arrivals import get_scorable_forms
from foldwise.operators.runs import leaderboard, metric, tag
from foldwise.operators.sampling import TEST, TRAIN, assign_split, filter_split
from foldwise.operators.trials import best_points
from foldwise.operators.validation import is_usable
from foldwise.plans.loading import census_table_load, store_set_sizes
from foldwise.plans.preparation import census_sets
from foldwise.plans.tuning import typed_params
from foldwise.sources.census import ARRIVALS, CENSUS
from foldwise.sources.datasets import load
from foldwise.sources.run_store import Run, RunStore
from foldwise.sources.tables import replace_table
from foldwise.workspace import materialize, output_folder

VERSION_TAG = {"version": "0.0.1"}
UNUSABLE = "unusable"


def open_store(spark: SparkSession, output: str | None) -> RunStore:
    """Open the run store at ``output``, defaulting to a new one in the shared directory."""
    return RunStore(spark, output_folder(spark, output, "run-store"))


def default_run(algorithm: Algorithm) -> RunSettings:
    """Return run settings with the algorithm's default parameter grid and the version tag."""
    return RunSettings(algorithm.grid(), tags=VERSION_TAG)


def belongs_to_runs(runs: Sequence[Run]) -> Column:
    """Return a predicate matching rows that belong to any of the given runs."""
    return col("run_id").isin([run.run_id for run in runs])


def _metric_columns(*names: str) -> list[Column]:
    """Return metrics as columns, casting counts (``n_*``) to bigint and the rest to double."""
    return [
        metric(n).cast("bigint" if n.startswith("n_") else "double").alias(n)
        for n in names
    ]


def _run_single_experiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    algorithm: Algorithm,
    *metric_names: str,
) -> DataFrame:
    store = open_store(spark, output)
    runs = run_experiments(
        store, *census_sets(spark, data_dir), [default_run(algorithm)]
    )
    stored_runs = store.runs.read().filter(belongs_to_runs(runs))
    return stored_runs.select(
        "algorithm",
        "status",
        *typed_params(algorithm),
        *_metric_columns("n_train", "n_test", *metric_names),
    )


def experiment_logistic_regression(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Search 27 candidates, refit the best, score the holdout, save the model and log the run."""
    return _run_single_experiment(
        spark, data_dir, output, LOGISTIC_REGRESSION, "cv_auc", "auc"
    )


def experiment_decision_tree(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Search 12 candidates, refit the best, score the holdout, save the model and log the run."""
    metric_names = "cv_auc", "auc", "auc_probability"
    return _run_single_experiment(spark, data_dir, output, DECISION_TREE, *metric_names)


def experiment_naive_bayes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Tune smoothing, refit the best model, score the holdout, save the model and log the run."""
    return _run_single_experiment(
        spark, data_dir, output, NAIVE_BAYES, "n_dropped", "cv_auc", "auc"
    )


def experiment_random_forest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Search 12 candidates, refit the best, score the holdout, save the model and log the run."""
    return _run_single_experiment(
        spark, data_dir, output, RANDOM_FOREST, "cv_auc", "auc"
    )


def experiment_second_named(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run naive Bayes with full logging, then again in a named experiment that logs only AUC.

    Returns the stored metadata of both runs, and whether each has a ROC curve and a loadable model.
    """
    store = open_store(spark, output)
    training, test = census_sets(spark, data_dir)
    auc_only_settings = RunSettings(
        NAIVE_BAYES.grid(), experiment="training_experiments", auc_only=True
    )
    sequential_runs = [
        run_experiment(store, training, test, settings, tolerate_bad_data=True)
        for settings in (default_run(NAIVE_BAYES), auc_only_settings)
    ]

    def check_artifacts(run_id: str) -> tuple[str, bool, bool]:
        has_roc = not store.curves.read().filter(col("run_id") == run_id).isEmpty()
        return (
            run_id,
            has_roc,
            store.has_model(run_id) and bool(store.load_model(run_id).stages),
        )

    checks = run_in_parallel(
        spark, [partial(check_artifacts, run.run_id) for run in sequential_runs]
    )
    artifacts = local_frame(
        spark, checks, "run_id STRING, has_roc BOOLEAN, model_loads BOOLEAN"
    )
    return artifacts.join(store.runs.read(), "run_id").select(
        "experiment",
        "status",
        tag("version").alias("version"),
        *typed_params(NAIVE_BAYES),
        *_metric_columns("auc"),
        "has_roc",
        "model_loads",
    )


def experiment_resume(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stop the naive Bayes experiment after two folds, then resume it twice.

    Each attempt rebuilds its state from the run store directory and the input data. The second
    computes only the missing fold, and the third is a no-op. Returns the stored trials with the
    ``attempt`` that computed each.
    """
    store_dir = output_folder(spark, output, "run-store")
    settings = replace(default_run(NAIVE_BAYES), resumable=True)
    for max_folds in (2, None, None):
        store, (training, test) = RunStore(spark, store_dir), census_sets(
            spark, data_dir
        )
        run_attempt = partial(
            run_experiment, max_folds=max_folds, tolerate_bad_data=True
        )
        run = run_attempt(store, training, test, settings)

    trials = materialize(run.stored_trials())
    best_param_index = best_points(trials).select("param_index").scalar()
    return trials.select(
        "param_index",
        "fold",
        *typed_params(NAIVE_BAYES),
        "auc",
        "n_dropped",
        "attempt",
        col("param_index").eqNullSafe(best_param_index).alias("is_winner"),
        store.runs.read().agg(count("*")).scalar().alias("n_runs"),
    )


def experiment_strict_failure(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit naive Bayes twice: a strict run that fails on invalid rows, and one that skips them."""
    store = open_store(spark, output)
    training, test = census_sets(spark, data_dir, folds=None)
    runs = []
    for policy in (OnInvalid.ERROR, OnInvalid.SKIP):
        settings = RunSettings([NAIVE_BAYES.candidate()], tags={"policy": policy.value})
        runs += run_experiments(
            store, replace(training, on_invalid=policy), test, [settings]
        )
    stored_runs = store.runs.read().filter(belongs_to_runs(runs))
    return stored_runs.select(
        tag("policy").alias("policy"),
        "status",
        tag("n_invalid").cast("bigint").alias("n_invalid"),
        col("model_path").isNotNull().alias("has_model"),
        *_metric_columns("auc"),
    )


def experiment_suite(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the CSV files, split the data once, then tune and rank all four classifiers."""
    store = open_store(spark, output)
    census = census_table_load(spark, data_dir, output=f"{store.path}/csv")
    return compare_classifiers(census, store)


def compare_classifiers(
    census: DataFrame, store: RunStore, **settings: object
) -> DataFrame:
    """Run all four default experiments on one random split of census rows with no key column.

    The split is written to the store's ``datasets`` directory, with invalid rows assigned to a
    third split. Row counts for all three are written to ``set_sizes``. ``settings`` override the
    ``RunSettings`` of all four runs. Returns one row per run, ranked by holdout AUC in ``place``.
    """
    split_df = assign_split(
        census.withColumn(CENSUS.label, trim(CENSUS.label))
    ).withColumns(
        {
            CENSUS.key: monotonically_increasing_id(),
            "split": when(is_usable(CENSUS), col("split")).otherwise(UNUSABLE),
        }
    )
    dataset = replace_table(
        split_df.select("split", *CENSUS.columns), f"{store.path}/datasets"
    )
    sizes, training = run_in_parallel(
        store.spark,
        [
            partial(store_set_sizes, dataset, store.path),
            partial(
                TrainingSet.from_rows,
                filter_split(dataset, TRAIN),
                CENSUS,
                OnInvalid.SKIP,
            ),
        ],
    )
    run_settings = [
        replace(default_run(algorithm), **settings) for algorithm in ALGORITHMS
    ]
    runs = run_experiments(store, training, filter_split(dataset, TEST), run_settings)

    stored_runs = materialize(store.runs.read().filter(belongs_to_runs(runs)))
    ranks = leaderboard(stored_runs, top=len(runs)).select("run_id", "place")
    trial_counts = (
        store.trials.read().filter(belongs_to_runs(runs)).groupBy("run_id").count()
    )
    return (
        stored_runs.join(ranks, "run_id", "left")
        .join(trial_counts, "run_id", "left")
        .select(
            "algorithm",
            "status",
            lit(sizes.get(TRAIN, 0) + sizes.get(TEST, 0))
            .cast("bigint")
            .alias("n_usable"),
            *_metric_columns("n_train"),
            coalesce("count", lit(0)).alias("n_trials"),
            *_metric_columns("auc"),
            col("place").cast("int"),
        )
    )


def select_model_and_score(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Select the best of the four untuned algorithms by cross-validation and score incoming forms.

    The best model is refitted on all valid records and saved. The run's metrics include each
    algorithm's mean AUC, computed from predicted probabilities.
    """
    store = open_store(spark, output)
    records = load(spark, data_dir, "census_records")
    training = TrainingSet.from_rows(records, CENSUS, OnInvalid.KEEP)
    grid = [algorithm.candidate() for algorithm in ALGORITHMS]
    run = run_experiment(store, training, None, RunSettings(grid, score=PROBABILITY))
    arrivals = load(spark, data_dir, "census_arrivals")
    forms = get_scorable_forms(arrivals, replace(ARRIVALS, non_negative=True))
    return predict(store.load_model(run.run_id), forms, keep=[ARRIVALS.key]).select(
        ARRIVALS.key, lit(run.algorithm).alias("algorithm"), "probability", "prediction"
    )
