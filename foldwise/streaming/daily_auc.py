"""Monitor deployed models by computing each run's daily AUC from streaming predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, least, lit, when
from pyspark.sql.streaming import DataStreamWriter

from foldwise.operators.auc import (
    COUNT_COLUMNS,
    histogram_auc,
    positive_score,
    count_by_score,
)
from foldwise.streaming.job import StreamJob
from foldwise.workspace import materialized_for_block

BINS = 1_000

_DAILY_KEY = ["scored_on", "run_id"]
_DAILY_COUNTS_SCHEMA = """run_id STRING, scored_on DATE,
    n_positive BIGINT, n_negative BIGINT, n_dropped BIGINT"""


class DailyAuc(StreamJob):
    """Maintains the AUC per run and day, computed over ``BINS`` probability bins.

    The query is stateless, so rows can arrive arbitrarily late. The table holds one histogram
    per day and run, sorted by day, and a micro-batch reads and rewrites only the affected
    histograms. Each histogram records the ID of the last batch applied, so replaying a batch is
    idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        histogram_schema = f"{_DAILY_COUNTS_SCHEMA}, score DOUBLE, batch_id BIGINT"
        self.histograms = self._table("histograms", histogram_schema, *_DAILY_KEY)
        self.days = self._table(
            "days", f"{_DAILY_COUNTS_SCHEMA}, auc DOUBLE", *_DAILY_KEY
        )

    def _sinks(self, stream: DataFrame) -> list[DataStreamWriter]:
        probability = positive_score(stream, "probability")
        bin_index = least(floor(probability * BINS), lit(BINS - 1)).cast("double")
        binned_df = stream.select(
            "run_id",
            col("scored_at").cast("date").alias("scored_on"),
            "label",
            when(probability.between(0, 1), bin_index).alias("score"),
        )
        return [self._on_update(binned_df, "days", self._update)]

    def _update(self, binned_df: DataFrame, batch_id: int) -> None:
        with materialized_for_block(count_by_score(binned_df, _DAILY_KEY)) as counts_df:
            existing_df = self.histograms.read_groups(counts_df.select(_DAILY_KEY))
            is_replay = F.max("batch_id").eqNullSafe(batch_id)

            def sum_counts(name: str) -> Column:
                stored_count = F.sum(when(isnotnull("batch_id"), col(name)))
                return when(is_replay, stored_count).otherwise(F.sum(name)).alias(name)

            totals_df = (
                existing_df.unionByName(counts_df, allowMissingColumns=True)
                .groupBy(*_DAILY_KEY, "score")
                .agg(
                    *map(sum_counts, COUNT_COLUMNS),
                    lit(batch_id).cast("bigint").alias("batch_id"),
                )
            )
            version = self.histograms.upsert(totals_df.sortWithinPartitions(_DAILY_KEY))
        self.days.upsert(
            histogram_auc(self.histograms.read_version(version), _DAILY_KEY)
        )
