"""End-to-end experiments: tune, refit, score the holdout, save the model and log the run."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, struct, to_json, xxhash64

from foldwise.concurrency import run_in_parallel
from foldwise.learning.algorithms.base import (
    PROBABILITY,
    RAW,
    Candidate,
    count_solver_runs,
)
from foldwise.learning.encoding import OnInvalid
from foldwise.learning.fitting import fit
from foldwise.learning.profile import TrainingDataError
from foldwise.learning.training_set import TrainingSet
from foldwise.learning.tuning import cross_validate, rank_candidates
from foldwise.operators.auc import COUNT_COLUMNS, auc_per_score, packed_auc
from foldwise.operators.roc import roc_curve
from foldwise.operators.runs import ALGORITHM_PARAM, DEFAULT_EXPERIMENT, FINISHED
from foldwise.sources.run_store import Run, RunStore
from foldwise.workspace import persisted

logger = logging.getLogger(__name__)

# Hex digits in each half of a resumable run's id: the tuning hash, then the output hash.
_ID_DIGITS = 16


@dataclass(frozen=True)
class RunSettings:
    """Tuning and logging configuration for a single run.

    Attributes:
        grid: The candidates to evaluate. A single candidate is fitted without tuning.
        score: The score used to rank rows for tuning, the ``auc`` metric and the ROC curve.
        auc_only: Skip logging parameters, the curve and other metrics. The model is still saved.
        keep_predictions: Store the test predictions. Requires an integer key.
        resumable: Derive the run id from the settings and data. Restarting the same run reuses
            its stored trials, or is a no-op if it has finished. Different test data creates a
            new run, which reuses the trials and is evaluated again.
    """

    grid: Sequence[Candidate]
    experiment: str = DEFAULT_EXPERIMENT
    tags: Mapping[str, str] = field(default_factory=dict)
    score: str = RAW
    auc_only: bool = False
    keep_predictions: bool = False
    resumable: bool = False

    def __post_init__(self) -> None:
        if not self.grid:
            raise ValueError("a run needs at least one candidate")
        if self.score not in (RAW, PROBABILITY):
            raise ValueError(
                f"score must be {RAW!r} or {PROBABILITY!r}, not {self.score!r}"
            )

    @property
    def algorithm(self) -> str | None:
        """The algorithm to log when the run starts, if all candidates share one."""
        names = {algorithm.name for algorithm, _ in self.grid}
        return names.pop() if len(names) == 1 and not self.auc_only else None


def run_experiment(
    store: RunStore,
    training: TrainingSet,
    test: DataFrame | None,
    settings: RunSettings,
    *,
    max_folds: int | None = None,
    tolerate_bad_data: bool = False,
) -> Run:
    """Execute and return a single run. Test data never influences model selection.

    Logs the best candidate's parameters, the tag ``n_invalid`` (excluded rows) and the metrics
    ``n_train`` and ``cv_auc``, plus ``cv_auc <algorithm>`` when comparing algorithms. If ``test``
    is given, also logs a ROC curve and the metrics ``auc``, ``auc_probability``, ``n_test`` and
    ``n_dropped``. A run that raises is marked as failed.

    Args:
        max_folds: Maximum number of additional folds to validate in a resumable run. If any
            folds remain, the run stays ``RUNNING``.
        tolerate_bad_data: Return the failed run instead of raising a ``TrainingDataError``.
    """
    if max_folds is not None and not settings.resumable:
        raise ValueError("only a resumable run can stop after some folds")
    key_type = None if test is None else dict(test.dtypes).get(training.spec.key)
    if settings.keep_predictions and key_type not in (
        "tinyint",
        "smallint",
        "int",
        "bigint",
    ):
        raise ValueError("keeping predictions needs test rows with an integer key")
    run_id = _compute_run_id(training, test, settings) if settings.resumable else None
    existing_run = store.find_run(run_id) if run_id else None
    if existing_run and existing_run.status == FINISHED:
        return existing_run
    run_context = store.start_run(
        settings.experiment,
        algorithm=settings.algorithm,
        tags=settings.tags,
        run_id=run_id,
    )
    try:
        with run_context as run, training.cached(
            count_solver_runs(settings.grid) > 1
        ) as cached:
            validate = partial(_validate_rows, run, cached, test, settings)
            tune = partial(_select_best_candidate, run, cached, settings, max_folds)
            may_fail = (
                training.on_invalid == OnInvalid.ERROR or not training.has_both_classes
            )
            _, best = run_in_parallel(
                training.spark, [validate, tune], 1 if may_fail else 2
            )
            if best is None:
                run.paused = True
            else:
                _complete(run, cached, test, settings, best)
    except TrainingDataError as error:
        if not tolerate_bad_data:
            raise
        logger.warning("run %s failed: %s", run.run_id, error)
    return run


def run_experiments(
    store: RunStore,
    training: TrainingSet,
    test: DataFrame | None,
    runs: Sequence[RunSettings],
) -> list[Run]:
    """Execute several runs on one train/test split, sharing its profile, cache and workers.

    A run that hits a data error is marked as failed without stopping the others.
    """
    with training.cached(
        sum(count_solver_runs(settings.grid) for settings in runs) > 1
    ) as cached:
        execute_run = partial(run_experiment, store, cached, test)
        tasks = [
            partial(execute_run, settings, tolerate_bad_data=True) for settings in runs
        ]
        return run_in_parallel(training.spark, tasks, training.workers)


def _compute_run_id(
    training: TrainingSet, test: DataFrame | None, settings: RunSettings
) -> str:
    """Concatenate a hash of the tuning inputs with a hash of the output settings and test data."""
    spec = training.spec
    grid = [
        (algorithm.name, sorted(params.items())) for algorithm, params in settings.grid
    ]
    run_config = (
        settings.experiment,
        sorted(settings.tags.items()),
        settings.score,
        grid,
    )
    cv_config = training.on_invalid.value, training.folds, training.seed
    tuning_key = (
        run_config,
        cv_config,
        spec,
        training.profile.n_rows,
        training.profile.checksum,
    )
    output_key = settings.auc_only, settings.keep_predictions
    if test is not None:
        row_json = to_json(
            struct(*(name for name in spec.columns if name in test.columns))
        )
        output_key += tuple(
            test.agg(count("*"), F.sum(xxhash64(row_json).cast("decimal(20)"))).first()
        )
    digests = (
        hashlib.sha256(repr(key).encode()).hexdigest()
        for key in (tuning_key, output_key)
    )
    return "".join(digest[:_ID_DIGITS] for digest in digests)


def _copy_cached_trials(run: Run) -> None:
    """Copy trials for this run's missing folds from other runs with the same tuning hash."""
    matching_df = run.store.trials.read().filter(
        col("run_id").startswith(run.run_id[:_ID_DIGITS])
    )
    missing_df = matching_df.join(run.stored_trials(), "fold", "left_anti")
    if not missing_df.isEmpty():
        run.log_trials(
            missing_df.dropDuplicates(["param_index", "fold"]), col("attempt")
        )


def _validate_rows(
    run: Run, training: TrainingSet, test: DataFrame | None, settings: RunSettings
) -> None:
    """Count invalid rows, and raise if they violate the policy or a training class is missing."""
    n_unscorable = 0 if test is None else training.count_unscorable(test)
    if not settings.auc_only:
        run.tags["n_invalid"] = training.profile.n_unusable + n_unscorable
    training.check_policy()
    if not training.has_both_classes:
        raise TrainingDataError(
            f"the usable training rows lack a class of {training.spec.label}"
        )
    if n_unscorable and training.on_invalid == OnInvalid.ERROR:
        raise TrainingDataError(
            f"{n_unscorable} test rows are unusable or have unseen categories"
        )


def _select_best_candidate(
    run: Run, training: TrainingSet, settings: RunSettings, max_folds: int | None
) -> Candidate | None:
    """Return the best candidate, or ``None`` if some folds have not been validated yet."""
    if len(settings.grid) == 1:
        return settings.grid[0]
    if settings.resumable:
        _copy_cached_trials(run)
    trials_df = run.stored_trials()
    attempt_by_fold = dict(trials_df.groupBy("fold").agg(F.max("attempt")).collect())
    pending_folds = [
        fold for fold in range(training.folds) if fold not in attempt_by_fold
    ]
    folds_to_run = pending_folds[:max_folds]
    if folds_to_run:
        log_trials = partial(
            run.log_trials, attempt=max(attempt_by_fold.values(), default=0) + 1
        )
        new_trials_df = cross_validate(
            training,
            settings.grid,
            [settings.score],
            only_folds=folds_to_run,
            on_fold=log_trials,
        )
        trials_df = trials_df.select(new_trials_df.columns).union(new_trials_df)
    if folds_to_run != pending_folds:
        return None
    ranking = rank_candidates(trials_df, settings.grid, training.folds)
    if not ranking:
        raise TrainingDataError("no grid point has an AUC in every fold")
    best, cv_auc = ranking[0]
    auc_by_algorithm = {
        f"cv_auc {c.algorithm.name}": auc for c, auc in reversed(ranking)
    }
    if not settings.auc_only:
        run.metrics.update(
            auc_by_algorithm if len(auc_by_algorithm) > 1 else {}, cv_auc=cv_auc
        )
    return best


def _complete(
    run: Run,
    training: TrainingSet,
    test: DataFrame | None,
    settings: RunSettings,
    winner: Candidate,
) -> None:
    model = fit(training, winner)
    metrics = {"n_train": training.profile.n_rows}
    if test is None:
        run.log_model(model)
    else:
        scores = winner.algorithm.score_model(
            model, training, test.filter(training.can_score())
        )
        metrics |= _save_and_evaluate(run, model, scores, settings)
    if settings.auc_only:
        run.metrics["auc"] = metrics.get("auc")
    else:
        run.log(
            params={ALGORITHM_PARAM: winner.algorithm.name, **winner.params},
            metrics=metrics,
        )


def _to_predictions(scores: DataFrame) -> DataFrame:
    return scores.select(
        col("key").cast("bigint").alias("record_id"),
        "label",
        array("raw_0", RAW).alias("raw_prediction"),
        array(1 - col(PROBABILITY), PROBABILITY).alias("probability"),
    )


def _save_and_evaluate(
    run: Run, model: PipelineModel, scores: DataFrame, settings: RunSettings
) -> dict[str, float | None]:
    """Compute holdout metrics and save the model, ROC curve and predictions in parallel."""

    def compute_auc() -> Row:
        return auc_per_score(scores, [RAW, PROBABILITY], measure=packed_auc).first()

    def log_curve() -> None:
        run.log_curve(roc_curve(scores.withColumnRenamed(settings.score, "score")))

    tasks = [compute_auc, partial(run.log_model, model)]
    if not settings.auc_only:
        tasks.append(log_curve)
    if settings.keep_predictions:
        tasks.append(partial(run.log_predictions, _to_predictions(scores)))
    with persisted(scores):
        metrics_by_score, *_ = run_in_parallel(scores.sparkSession, tasks)
    primary_metrics = metrics_by_score[settings.score]
    if primary_metrics is None:
        return {"n_test": 0, "n_dropped": 0}
    return {
        "auc": primary_metrics.auc,
        "auc_probability": metrics_by_score[PROBABILITY].auc,
        "n_test": sum(primary_metrics[name] for name in COUNT_COLUMNS),
        "n_dropped": primary_metrics.n_dropped,
    }
