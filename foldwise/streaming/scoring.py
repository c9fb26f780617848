"""Streaming job that maintains the latest score for each person as forms arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from foldwise.operators.arrivals import is_scorable, get_latest_forms
from foldwise.operators.linear_scoring import score_weight_table
from foldwise.spec import FeatureSpec
from foldwise.streaming.job import StreamJob


class LiveScores(StreamJob):
    """Scores each person's latest form with every linear model in a weight table.

    The state holds one form per person, so a late-arriving form never overwrites a newer one.
    Forms that cannot be scored are appended to ``folder/unscorable``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: FeatureSpec, weights: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.spec = spec
        self.weights = weights
        schema = f"run_id STRING, person_id BIGINT, {spec.key} BIGINT, raw_score DOUBLE"
        self.scores = self._table("scores", schema, "run_id", "person_id")

    def _sinks(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [
            self._on_update(
                get_latest_forms(stream, self.spec), "scores", self._rescore
            ),
            self._append_to(stream.filter(~is_scorable(self.spec)), "unscorable"),
        ]

    def _rescore(self, batch_df: DataFrame, _batch_id: int) -> None:
        scored_df = score_weight_table(
            batch_df, self.spec, self.weights, keep=["person_id"]
        )
        raw_score = col("raw_1").alias("raw_score")
        self.scores.upsert(
            scored_df.select("run_id", "person_id", self.spec.key, raw_score)
        )
