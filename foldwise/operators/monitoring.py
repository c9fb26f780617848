"""Re-evaluate recorded runs using the scores their models produced later.

*Scores* are ``(run_id, record_id, label, score)`` rows, as returned by ``auc.label_scores``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, spark_partition_id

from foldwise.frames import get_num_tasks
from foldwise.operators.auc import auc_per_category, auc_per_score, is_valid, roc_auc
from foldwise.operators.joins import LookupTable, has_hot_key, salted_join
from foldwise.operators.roc import roc_curve
from foldwise.operators.runs import best_run_id, finished_runs, scored_runs
from foldwise.workspace import materialize

# The drop in AUC is rounded to this many decimals before it is compared with the tolerance.
_LOSS_DECIMALS = 9


def auc_by_group(
    scores: DataFrame, records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each run's AUC per value of each of the records' ``columns``, including null."""
    values = array(*(col(name).cast("string") for name in columns)).alias("_values")
    n_rows = scores.count()
    enriched = salted_join(
        scores.filter(is_valid()).withColumn("_source", spark_partition_id()),
        records.select("record_id", values),
        ["record_id"],
        # Duplicate predictions differ only in their source partition, so include it in the salt.
        spread_by=["run_id", "_source"],
        only=has_hot_key(scores, ["record_id"]),
        n_tasks=get_num_tasks(scores.sparkSession, n_rows + records.count()),
    )
    return auc_per_category(enriched, "_values", columns, ["run_id"], n_rows).drop(
        "n_dropped"
    )


def compare_auc_to_logged(
    scores: DataFrame, runs: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Recompute each finished run's AUC, flagging a drop above ``tolerance`` as ``degraded``."""
    logged = finished_runs(runs).select(
        "run_id", "experiment", col("auc").alias("logged_auc")
    )
    auc_drop = F.round(col("logged_auc") - col("auc"), _LOSS_DECIMALS)
    finished = LookupTable(logged.select("run_id"), ["run_id"])
    current = roc_auc(
        finished.join_to(scores, "left_semi", spread_by=["record_id"]), ["run_id"]
    )
    return logged.join(current, "run_id").select(
        *logged.columns,
        (col("n_positive") + col("n_negative")).alias("n_valid"),
        col("auc").alias("current_auc"),
        (auc_drop > tolerance).alias("degraded"),
    )


def best_run_roc_curves(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the full ROC curve of each experiment's best finished run.

    Only runs with valid scores for both classes are considered.
    """
    valid_scores = scores.filter(is_valid())
    runs_with_both_classes = (
        valid_scores.groupBy("run_id")
        .agg((F.min("label") < F.max("label")).alias("both"))
        .filter("both")
    )
    best_runs = (
        scored_runs(runs)
        .join(runs_with_both_classes, "run_id", "left_semi")
        .groupBy("experiment")
        .agg(best_run_id().alias("run_id"))
    )
    best_run_scores = LookupTable(best_runs, ["run_id"]).join_to(
        valid_scores, spread_by=["record_id"]
    )
    return roc_curve(best_run_scores, ["run_id", "experiment"], drop_intermediate=False)


def most_used_run(scores: DataFrame) -> str | None:
    """Return the id of the run that scored the most distinct records; the smallest id wins ties.

    A distinct count shuffles the records, so it is computed first for the run with the most rows,
    and then only for runs with enough rows to reach that count.
    """

    def get_top_run(counts: DataFrame) -> Row | None:
        return counts.orderBy(desc("count"), "run_id").first()

    def count_distinct_records(rows: DataFrame) -> DataFrame:
        return rows.select("run_id", "record_id").distinct().groupBy("run_id").count()

    row_counts = materialize(scores.groupBy("run_id").count())
    largest_run = get_top_run(row_counts)
    if largest_run is None:
        return None
    lower_bound = count_distinct_records(
        scores.filter(col("run_id") == largest_run.run_id)
    ).first()["count"]
    candidates = row_counts.filter(col("count") >= lower_bound)
    if candidates.count() == 1:
        return largest_run.run_id
    rows = LookupTable(candidates, ["run_id"]).join_to(
        scores, "left_semi", spread_by=["record_id"]
    )
    return get_top_run(count_distinct_records(rows)).run_id


def compare_to_incumbent(scores: DataFrame, incumbent_id: str | None) -> DataFrame:
    """Compare each challenger's AUC to the incumbent's, on records with valid scores from both."""
    valid_scores = scores.filter(is_valid()).distinct()
    incumbent = lit(incumbent_id).cast("string")
    incumbent_scores = valid_scores.filter(col("run_id") == incumbent).select(
        "record_id", "label", col("score").alias("incumbent")
    )
    paired_scores = salted_join(
        valid_scores.filter(col("run_id") != incumbent),
        incumbent_scores,
        ["record_id", "label"],
        spread_by=["run_id"],
        only=has_hot_key(scores, ["record_id"]),
    )
    return auc_per_score(paired_scores, ["score", "incumbent"], ["run_id"]).select(
        "run_id",
        incumbent.alias("incumbent_id"),
        (col("score.n_positive") + col("score.n_negative")).alias("n_shared"),
        "score.auc",
        col("incumbent.auc").alias("incumbent_auc"),
    )
