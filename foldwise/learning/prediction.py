"""Score unencoded rows with a fitted or loaded pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldwise.names import check_name_collisions

# Columns added by a pipeline. The classifier's ``<column>Col`` params hold their actual names.
PIPELINE_OUTPUTS = ("label", "features", "rawPrediction", "probability", "prediction")


def class_column(model: PipelineModel) -> str:
    """Return the name of the pipeline's indexed (0 or 1) label column, usually ``label``."""
    return model.stages[-1].getLabelCol()


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score unencoded rows as ``(*keep, raw_0, raw_1, probability, prediction)`` without a shuffle.

    Invalid rows raise or are dropped according to the model's training policy. ``keep`` lists
    input columns to pass through unchanged, and may include the model's ``class_column``.
    """
    check_name_collisions(["raw_0", "raw_1", "probability", "prediction"], keep)
    output_cols = {
        name: model.stages[-1].getOrDefault(f"{name}Col") for name in PIPELINE_OUTPUTS
    }
    reserved_names = {name.lower() for name in output_cols.values()}
    renames = {
        name: f"_own_{name}" for name in rows.columns if name.lower() in reserved_names
    }
    raw = vector_to_array(col(output_cols["rawPrediction"]))
    return model.transform(rows.withColumnsRenamed(renames)).select(
        *(col(renames.get(name, name)).alias(name) for name in keep),
        raw[0].alias("raw_0"),
        raw[1].alias("raw_1"),
        vector_to_array(col(output_cols["probability"]))[1].alias("probability"),
        col(output_cols["prediction"]).alias("prediction"),
    )
