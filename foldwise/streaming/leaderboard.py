"""Maintain a leaderboard of each experiment's best runs from a stream of tracking calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from foldwise.functions.numbers import is_finite
from foldwise.operators.calls import (
    REOPEN,
    RETRACT_METRIC,
    experiment_from_call,
    first_call,
    last_call,
    status_from_call,
)
from foldwise.operators.ordering import rank_groups
from foldwise.operators.runs import FINISHED, RUNNING
from foldwise.streaming.job import StreamJob


class LiveLeaderboard(StreamJob):
    """Tracks each run's experiment, status and AUC, keeping three calls per run in state.

    All runs are retained, not just the top N, because a later call can demote any top-ranked run.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "run_id STRING, experiment STRING, status STRING, auc DOUBLE"
        self.runs = self._table("runs", schema, "run_id")

    def _sinks(self, stream: DataFrame) -> list[DataStreamWriter]:
        kind = col("kind")
        is_auc = kind.isin("metric", RETRACT_METRIC) & (col("name") == "auc")
        sets_status = kind.isin("end", REOPEN)
        states_df = (
            stream.filter((kind == "start") | sets_status | is_auc)
            .groupBy("run_id")
            .agg(
                experiment_from_call(first_call(kind == "start")).alias("experiment"),
                coalesce(status_from_call(last_call(sets_status)), lit(RUNNING)).alias(
                    "status"
                ),
                last_call(is_auc)["number_value"].alias("auc"),
            )
        )
        return [
            self._on_update(
                states_df, "runs", lambda batch_df, _: self.runs.upsert(batch_df)
            )
        ]

    def top(self, n: int = 3) -> DataFrame:
        """Return the top ``n`` finished runs of each experiment, ranked by AUC.

        The result has the columns ``(experiment, place, run_id, auc)``.
        """
        is_started = col("experiment").isNotNull()
        is_finished = col("status") == FINISHED
        eligible_df = self.runs.read().filter(
            is_started & is_finished & is_finite(col("auc"))
        )
        ranked_df = rank_groups(
            eligible_df, ["experiment"], [desc("auc"), "run_id"], top=n
        )
        return ranked_df.select("experiment", col("place").cast("int"), "run_id", "auc")
