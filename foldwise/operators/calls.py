"""Aggregate a log of tracking calls into run rows.

A call is a ``start``, ``tag``, ``param``, ``metric`` or ``end``. A run's calls are ordered by
``called_at`` and then ``call_id``. Starts and parameters are first-write-wins; everything else
is last-write-wins. Calls are resolved with min and max only, so duplicate, late and out-of-order
calls do not affect the result, and runs with many calls are partially aggregated before the
shuffle.

The library's own runs emit three more kinds: ``reopen`` undoes an end, ``retract_metric`` removes
a metric, and ``model_path`` records the location of the run's model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from foldwise.functions.entries import merge_entries
from foldwise.operators.runs import (
    ALGORITHM_PARAM,
    DEFAULT_EXPERIMENT,
    FINISHED,
    RUNNING,
    param,
)

REOPEN = "reopen"
RETRACT_METRIC = "retract_metric"
MODEL_PATH = "model_path"


def _call_struct(*sort_prefix: Column) -> Column:
    return struct(
        *sort_prefix, "called_at", "call_id", "kind", "text_value", "number_value"
    )


def first_call(condition: Column, *sort_prefix: Column) -> Column:
    """Return an aggregate for the earliest call matching ``condition``, as a struct."""
    return F.min(when(condition, _call_struct(*sort_prefix)))


def last_call(condition: Column, *sort_prefix: Column) -> Column:
    """Return an aggregate for the latest call matching ``condition``, as a struct."""
    return F.max(when(condition, _call_struct(*sort_prefix)))


def experiment_from_call(start: Column) -> Column:
    """Return the experiment set by a start call, or null if there is no call."""
    return when(
        start.isNotNull(), coalesce(start["text_value"], lit(DEFAULT_EXPERIMENT))
    )


def status_from_call(end: Column) -> Column:
    """Return the status set by an end or reopen call, or null if there is no call."""
    return when(end["kind"] == REOPEN, RUNNING).when(
        end.isNotNull(), coalesce(end["text_value"], lit(FINISHED))
    )


def aggregate_run_changes(calls: DataFrame, batch: Column | None = None) -> DataFrame:
    """Aggregate calls into one change record per run; fields with no calls are null or empty.

    Calls with a higher ``batch`` are treated as later, regardless of their timestamps.
    """
    kind = col("kind")
    name = col("name")
    topic = col("topic")
    call = col("call")
    topic_expr = (
        when(kind == REOPEN, "end")
        .when(kind == RETRACT_METRIC, "metric")
        .otherwise(kind)
    )
    is_named = topic_expr.isin("tag", "param", "metric")
    keep_first = kind.isin("start", "param")
    order = [] if batch is None else [batch]
    effective_call = coalesce(
        first_call(keep_first, *order), last_call(~keep_first, *order)
    )

    def get_call(topic_name: str) -> Column:
        return F.max(when(topic == topic_name, call)).alias(topic_name)

    def collect_entries(call_kind: str, value_field: str) -> Column:
        entry = struct(name, call[value_field].alias("val"))
        is_match = call["kind"] == call_kind
        return sort_array(collect_list(when(is_match & name.isNotNull(), entry)))

    return (
        calls.groupBy(
            "run_id", topic_expr.alias("topic"), when(is_named, name).alias("name")
        )
        .agg(effective_call.alias("call"))
        .groupBy("run_id")
        .agg(
            *map(get_call, ("start", "end", MODEL_PATH)),
            collect_entries("tag", "text_value").alias("tags"),
            collect_entries("param", "text_value").alias("params"),
            collect_entries("metric", "number_value").alias("metrics"),
            collect_entries(RETRACT_METRIC, "number_value")["name"].alias("retracted"),
        )
    )


def apply_changes(changes: DataFrame, runs: DataFrame, how: str = "left") -> DataFrame:
    """Merge ``changes`` into ``runs`` and return the changed runs, or all with a ``full`` join.

    Changes are treated as newer than ``runs``: they overwrite the status, tags and metrics, but
    never a stored parameter, experiment or start time. The added column ``is_known`` is false
    for a run that is neither stored nor started.
    """

    def stored_col(column: str) -> Column:
        return col(f"stored.{column}")

    def logged_col(column: str) -> Column:
        return col(f"logged.{column}")

    def is_not_retracted(metric: Column) -> Column:
        return ~array_contains(
            coalesce(logged_col("retracted"), array()), metric["name"]
        )

    start = logged_col("start")
    end = logged_col("end")
    model = logged_col(MODEL_PATH)
    end_time = when(end.isNull(), stored_col("end_time")).when(
        end["kind"] == "end", end["called_at"]
    )
    model_path = when(model.isNull(), stored_col("model_path")).otherwise(
        model["text_value"]
    )
    metrics = merge_entries(
        logged_col("metrics"), F.filter(stored_col("metrics"), is_not_retracted)
    )
    return (
        changes.alias("logged")
        .join(runs.withColumn("is_stored", lit(True)).alias("stored"), "run_id", how)
        .select(
            "run_id",
            coalesce(stored_col("experiment"), experiment_from_call(start)).alias(
                "experiment"
            ),
            "algorithm",
            coalesce(status_from_call(end), stored_col("status"), lit(RUNNING)).alias(
                "status"
            ),
            coalesce(stored_col("start_time"), start["called_at"]).alias("start_time"),
            end_time.alias("end_time"),
            merge_entries(logged_col("tags"), stored_col("tags")).alias("tags"),
            merge_entries(stored_col("params"), logged_col("params")).alias("params"),
            metrics.alias("metrics"),
            model_path.alias("model_path"),
            (stored_col("is_stored").isNotNull() | start.isNotNull()).alias("is_known"),
        )
        .withColumn("algorithm", coalesce("algorithm", param(ALGORITHM_PARAM)))
    )
