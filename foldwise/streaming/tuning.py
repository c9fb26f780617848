"""Track hyperparameter tuning progress from a stream of cross-validation fold results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from foldwise.operators.sampling import FOLDS
from foldwise.operators.trials import aggregate_grid_points, best_point_agg
from foldwise.streaming.job import StreamJob

_POINTS_SCHEMA = """run_id STRING, param_index INT, n_trials INT, cv_auc DOUBLE, n_dropped BIGINT,
    dropped_rows BOOLEAN, last_logged_at TIMESTAMP_NTZ"""
_PROGRESS_SCHEMA = """run_id STRING, n_trials BIGINT, n_complete BIGINT, last_logged_at TIMESTAMP_NTZ,
    param_index INT, cv_auc DOUBLE"""


class TuningProgress(StreamJob):
    """Tracks each run's trial count and its best completed grid point so far.

    The state holds one fixed-size row per grid point and is unaffected by duplicate trials. Each
    micro-batch upserts progress only for the runs it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, folds: int = FOLDS) -> None:
        super().__init__(spark, folder)
        self.folds = folds
        self.points = self._table("points", _POINTS_SCHEMA, "run_id", "param_index")
        self.progress = self._table("progress", _PROGRESS_SCHEMA, "run_id")

    def _sinks(self, stream: DataFrame) -> list[DataStreamWriter]:
        points_df = aggregate_grid_points(
            stream, folds=self.folds, last_logged_at=F.max("logged_at")
        )
        return [self._on_update(points_df, "progress", self._update)]

    def _update(self, batch_df: DataFrame, _batch_id: int) -> None:
        upserted_df = self.points.read_version(self.points.upsert(batch_df))
        best_point = best_point_agg()
        self.progress.upsert(
            self.points.read_groups(upserted_df.select("run_id"))
            .groupBy("run_id")
            .agg(
                F.sum("n_trials").alias("n_trials"),
                count("cv_auc").alias("n_complete"),
                F.max("last_logged_at").alias("last_logged_at"),
                best_point["param_index"].alias("param_index"),
                best_point["cv_auc"].alias("cv_auc"),
            )
        )
