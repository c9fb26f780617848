"""Publish fitted pipelines as plain tables so that many models can be scored in a single pass."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwise.concurrency import run_in_parallel
from foldwise.frames import union_all
from foldwise.learning.nodes import NODE_SCHEMA, TreeModel, node_table
from foldwise.learning.weights import WEIGHT_SCHEMA, weight_table
from foldwise.operators.linear_scoring import score_weight_table
from foldwise.operators.tree_scoring import score_node_table
from foldwise.sources.tables import VersionedTable
from foldwise.spec import FeatureSpec


class ModelTables:
    """Tables of linear model weights and tree nodes, stored in one folder and keyed by run id."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def open_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(
                spark, f"{folder}/{name}", f"run_id STRING, {schema}", ["run_id"]
            )

        self.spark = spark
        self.weights = open_table("model_weights", WEIGHT_SCHEMA)
        self.nodes = open_table("model_nodes", NODE_SCHEMA)

    def publish(self, models: Mapping[str, PipelineModel]) -> None:
        """Upsert each model by run id, replacing any existing rows for that run."""
        run_in_parallel(
            self.spark, [partial(self._publish, *item) for item in models.items()]
        )

    def _publish(self, run_id: str, model: PipelineModel) -> None:
        is_tree = isinstance(model.stages[-1], TreeModel)
        table, export = (
            (self.nodes, node_table) if is_tree else (self.weights, weight_table)
        )
        model_df = export(self.spark, model).withColumn("run_id", lit(run_id))
        table.upsert(model_df.coalesce(1))

    def classify(self, rows: DataFrame, spec: FeatureSpec) -> DataFrame:
        """Return ``(run_id, <key>, prediction)`` for every published model and input row."""
        scored_dfs = (
            score_weight_table(rows, spec, self.weights.read()),
            score_node_table(rows, spec, self.nodes.read()),
        )
        return union_all(
            df.select("run_id", spec.key, "prediction") for df in scored_dfs
        )
