"""Tracking store for experiments, runs, trials, ROC curves, predictions and models.

All data is stored under one folder as Parquet tables or Spark ML models. Any number of runs can
share a store.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foldwise.frames import local_frame
from foldwise.functions.entries import to_string_entries
from foldwise.operators.calls import MODEL_PATH, REOPEN, RETRACT_METRIC
from foldwise.operators.joins import LookupTable
from foldwise.operators.runs import (
    ALGORITHM_PARAM,
    DEFAULT_EXPERIMENT,
    FAILED,
    FINISHED,
    LOGGED_COLUMN_BY_KIND,
    RUNNING,
)
from foldwise.sources import filesystem, model_files
from foldwise.sources.datasets import SCHEMAS
from foldwise.sources.inventory import list_model_files
from foldwise.sources.run_table import CALL_SCHEMA, RunTable
from foldwise.sources.tables import VersionedTable
from foldwise.sources.versions import PendingVersion

EXPERIMENT_SCHEMA = "experiment STRING, created_at TIMESTAMP_NTZ"
TRIAL_SCHEMA = f"{SCHEMAS['trials']}, n_fit BIGINT, n_scored BIGINT, attempt INT"
CURVE_SCHEMA = (
    "run_id STRING, tp BIGINT, fp BIGINT, threshold DOUBLE, fpr DOUBLE, tpr DOUBLE"
)
CHAMPION_SCHEMA = "model_id STRING, auc DOUBLE"


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _utc_now_column() -> Column:
    return lit(_utc_now().isoformat()).cast("timestamp_ntz")


class RunStore:
    """Provides access to the tracking tables, for example ``store.runs.read()``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = filesystem.absolute_uri(spark, path)

        def open_table(
            name: str, schema: str, *key: str, **options: object
        ) -> VersionedTable:
            return VersionedTable(spark, f"{self.path}/{name}", schema, key, **options)

        self.experiments = open_table("experiments", EXPERIMENT_SCHEMA, "experiment")
        self.runs = RunTable(spark, f"{self.path}/runs")
        self.trials = open_table(
            "trials", TRIAL_SCHEMA, "run_id", "param_index", "fold"
        )
        self.curves = open_table(
            "roc_points", CURVE_SCHEMA, "run_id", spread_by=("tp", "fp")
        )
        self.predictions = open_table(
            "predictions", SCHEMAS["predictions"], "run_id", spread_by=("record_id",)
        )
        self.champion = open_table("champion", CHAMPION_SCHEMA)
        self.unapplied_calls = open_table("unapplied_calls", CALL_SCHEMA)

    def model_path(self, run_id: str) -> str:
        """Return the storage path for a run's model."""
        return f"{self.path}/models/{run_id}"

    def has_model(self, run_id: str) -> bool:
        """Return whether the run has a fully saved model."""
        return model_files.model_folder(self.spark, self.model_path(run_id)) is not None

    def load_model(self, run_id: str) -> PipelineModel:
        """Load the run's fitted pipeline, which scores unencoded rows."""
        return model_files.load_model(self.spark, self.model_path(run_id))

    def artifact_files(self) -> DataFrame:
        """List each run's files in storage, using the schema ``operators.artifacts`` expects."""
        return list_model_files(
            self.runs.read().select("run_id"), f"{self.path}/models"
        )

    def find_run(self, run_id: str) -> Run | None:
        """Return the stored run, or ``None`` if it does not exist. Any client may log to it."""
        row = self.runs.read().filter(col("run_id") == run_id).first()
        return None if row is None else Run(self, row.asDict())

    def create_experiment(self, name: str) -> None:
        """Create an experiment if it does not exist. The default experiment always exists."""
        if name == DEFAULT_EXPERIMENT:
            return
        if self.experiments.read().filter(col("experiment") == name).isEmpty():
            experiment_df = local_frame(
                self.spark, [(name, _utc_now())], EXPERIMENT_SCHEMA
            )
            self.experiments.upsert(experiment_df)

    def open_run(
        self,
        experiment: str = DEFAULT_EXPERIMENT,
        *,
        algorithm: str | None = None,
        tags: Mapping[str, object] | None = None,
        run_id: str | None = None,
    ) -> Run:
        """Start a new run or reopen ``run_id``. The run is ``RUNNING`` until ``end`` is called."""
        run = self.find_run(run_id) if run_id else None
        open_call = TrackingCall(REOPEN)
        if run is None:
            self.create_experiment(experiment)
            run = Run(
                self, {"run_id": run_id or uuid.uuid4().hex, "experiment": experiment}
            )
            open_call = TrackingCall("start", text=experiment)
        params = {ALGORITHM_PARAM: algorithm} if algorithm else {}
        opened_at = run.log(open_call, tags=tags, params=params)
        run.status, run.start_time, run.end_time = (
            RUNNING,
            run.start_time or opened_at,
            None,
        )
        return run

    @contextmanager
    def start_run(
        self, experiment: str = DEFAULT_EXPERIMENT, **options: object
    ) -> Iterator[Run]:
        """Open a run as a context manager. Accepts the same options as ``open_run``.

        On success, the final write marks the run ``FINISHED``. If the block raises, its metrics,
        model, curve and predictions are rolled back, the run is marked ``FAILED``, and the error
        is re-raised. If the process crashes, the run stays ``RUNNING`` and nothing is rolled back.
        """
        run = self.open_run(experiment, **options)
        rollback = partial(run.withdraw_results, dict(run.metrics), run.model_path)
        try:
            yield run
        except BaseException:
            rollback()
            run.end(FAILED)
            raise
        run.publish_outputs()
        if not run.paused:
            run.end()

    def apply_calls(self, calls: DataFrame) -> None:
        """Merge tracking calls into the run table, writing only the affected runs.

        Calls for runs with no stored row or start call are buffered in ``unapplied_calls``, and
        are applied once a later batch contains the start call.
        """
        buffered_df = self.unapplied_calls.read()
        calls = calls.select(buffered_df.columns).union(buffered_df)
        started_ids = calls.filter(col("kind") == "start").select("run_id")
        known_ids = started_ids.union(self.runs.read().select("run_id"))
        unknown_ids = LookupTable(
            calls.select("run_id").subtract(known_ids), ["run_id"]
        )
        self.runs.append_calls(
            unknown_ids.join_to(calls, "left_anti", spread_by=["call_id"])
        )
        self.runs.settle()
        unmatched_df = unknown_ids.join_to(calls, "left_semi", spread_by=["call_id"])
        self.unapplied_calls.replace(unmatched_df.distinct())


class TrackingCall(NamedTuple):
    """The payload of a tracking call."""

    kind: str
    name: str | None = None
    text: str | None = None
    number: float | None = None


class LoggedValues(Mapping):
    """A mapping of a run's tags, parameters or metrics that persists updates synchronously."""

    def __init__(self, run: Run, column: str, cache: Mapping[str, object]) -> None:
        self._run = run
        self._column = column
        self._known = cache

    def update(self, values: Mapping[str, object] = (), **kwargs: object) -> None:
        """Log multiple values in a single write."""
        self._run.log(**{self._column: dict(values, **kwargs)})

    def __setitem__(self, name: str, value: object) -> None:
        self.update({name: value})

    def __getitem__(self, name: str) -> object:
        return self._known[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._known)

    def __len__(self) -> int:
        return len(self._known)

    def __repr__(self) -> str:
        return repr(self._known)


class Run:
    """A snapshot of a run, updated with the values logged through this instance.

    Tags and parameters are stored as strings, and parameters are immutable. Set ``paused`` to
    exit a ``start_run`` block without finishing the run, so that it can be resumed later.
    """

    def __init__(self, store: RunStore, row: Mapping[str, object]) -> None:
        self.store = store
        self.run_id = row["run_id"]
        self.experiment = row["experiment"]
        self.algorithm = row.get("algorithm")
        self.status = row.get("status")
        self.start_time = row.get("start_time")
        self.end_time = row.get("end_time")
        self.model_path = row.get("model_path")
        self.paused = False
        self._values = {
            column: dict(row.get(column) or ())
            for column in LOGGED_COLUMN_BY_KIND.values()
        }
        self.tags, self.params, self.metrics = (
            LoggedValues(self, column, cache) for column, cache in self._values.items()
        )
        self._models: list[PendingVersion] = []
        self._staged: list[tuple[VersionedTable, PendingVersion]] = []

    def log(
        self,
        *calls: TrackingCall,
        tags: Mapping[str, object] | None = None,
        params: Mapping[str, object] | None = None,
        metrics: Mapping[str, float | None] | None = None,
    ) -> datetime:
        """Persist calls and values atomically, and return their timestamp."""
        tags, params = dict(to_string_entries(tags or {})), dict(
            to_string_entries(params or {})
        )
        metrics = {
            k: None if v is None else float(v) for k, v in (metrics or {}).items()
        }
        for name, value in params.items():
            if self.params.get(name, value) != value:
                raise ValueError(
                    f"the parameter {name} is already {self.params[name]!r}"
                )
        called_at = self._send(
            [
                *calls,
                *(TrackingCall("tag", *entry) for entry in tags.items()),
                *(TrackingCall("param", *entry) for entry in params.items()),
                *(
                    TrackingCall("metric", name, number=value)
                    for name, value in metrics.items()
                ),
            ]
        )
        for cache, updates in zip(self._values.values(), (tags, params, metrics)):
            cache.update(updates)
        self.algorithm = self.algorithm or self.params.get(ALGORITHM_PARAM)
        return called_at

    def stored_trials(self) -> DataFrame:
        """Return the trials logged for this run across all attempts."""
        return self.store.trials.read().filter(col("run_id") == self.run_id)

    def log_trials(self, trials: DataFrame, attempt: int | Column = 1) -> None:
        """Atomically upsert per-fold grid search results. They are kept even if the run fails."""
        audit_columns = {"attempt": lit(attempt), "logged_at": _utc_now_column()}
        self.store.trials.upsert(
            self._own(trials).withColumns(audit_columns).coalesce(1)
        )

    def log_curve(self, points: DataFrame) -> None:
        """Stage the run's ROC curve. It replaces any previous curve when the run ends."""
        self._staged.append(
            (self.store.curves, self.store.curves.stage(self._own(points)))
        )

    def log_predictions(self, predictions: DataFrame) -> None:
        """Stage ``(record_id, label, raw_prediction, probability)`` rows, as in ``log_curve``."""
        df = self._own(predictions).withColumn("scored_at", _utc_now_column())
        self._staged.append((self.store.predictions, self.store.predictions.stage(df)))

    def log_model(self, model: PipelineModel) -> None:
        """Save the run's model, replacing any previous one."""
        path = self.store.model_path(self.run_id)
        self._models.append(
            model_files.save_model(self.store.spark, model, path, overwrite=True)
        )
        self.log(TrackingCall(MODEL_PATH, text=path))
        self.model_path = path

    def publish_outputs(self) -> None:
        """Commit the staged curve and predictions, making them visible to readers."""
        while self._staged:
            table, version = self._staged.pop(0)
            table.commit(version)

    def withdraw_results(
        self, metrics: Mapping[str, float | None], model_path: str | None
    ) -> None:
        """Roll back to the given metrics and model, and discard uncommitted outputs."""
        added_metrics = self.metrics.keys() - metrics.keys()
        retractions = [TrackingCall(RETRACT_METRIC, name) for name in added_metrics]
        self.log(
            *retractions, TrackingCall(MODEL_PATH, text=model_path), metrics=metrics
        )
        for name in added_metrics:
            del self._values["metrics"][name]
        for version in [*self._models, *(version for _, version in self._staged)]:
            version.discard()
        self.model_path, self._models, self._staged = model_path, [], []

    def end(self, status: str = FINISHED) -> None:
        """Commit the run's staged outputs, then set its final status."""
        self.publish_outputs()
        self.status, self.end_time = status, self.log(TrackingCall("end", text=status))

    def _own(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("run_id", lit(self.run_id))

    def _send(self, calls: Sequence[TrackingCall]) -> datetime:
        now = _utc_now()
        rows = [
            (i, self.run_id, now, *call)
            for i, call in enumerate(calls, start=time.time_ns())
        ]
        if rows:
            batch_df = local_frame(self.store.spark, rows, CALL_SCHEMA)
            self.store.runs.append_calls(batch_df.coalesce(1))
        return now
