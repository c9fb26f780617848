"""Jobs that compute AUC and ROC curves from the stored predictions of multiple runs.

Rows are ranked by the raw score of class 1 unless otherwise noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.operators import auc, monitoring, roc, sketches
from foldwise.operators.validation import drop_non_finite
from foldwise.sources.census import CENSUS
from foldwise.sources.datasets import load
from foldwise.sources.run_store import RunStore
from foldwise.workspace import output_folder

_BY_RUN = ["run_id"]


def _load_scores(
    spark: SparkSession, data_dir: str, score_col: str = "raw_prediction"
) -> DataFrame:
    predictions = load(spark, data_dir, "predictions")
    return auc.label_scores(predictions, score_col, keep=["run_id", "record_id"])


def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's label and score, dropping rows where either is null or non-finite."""
    return drop_non_finite(_load_scores(spark, data_dir), ["label", "score"])


def auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC, class counts and dropped row count for each run."""
    return auc.roc_auc(_load_scores(spark, data_dir), _BY_RUN)


def auc_raw_vs_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's raw-score and probability AUC to detect raw scores that misrank rows."""
    predictions = load(spark, data_dir, "predictions")
    source_cols = {"raw": "raw_prediction", "probability": "probability"}
    score_cols = {
        name: auc.positive_score(predictions, column)
        for name, column in source_cols.items()
    }
    aucs = auc.auc_per_score(
        predictions.withColumns(score_cols), list(score_cols), _BY_RUN
    )
    return aucs.join(load(spark, data_dir, "runs"), "run_id", "left").select(
        "run_id",
        "algorithm",
        *(
            (col(n)["n_positive"] + col(n)["n_negative"]).alias(f"n_{n}")
            for n in score_cols
        ),
        *(col(name)["auc"].alias(f"auc_{name}") for name in score_cols),
    )


def auc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's AUC per demographic group to find where a model underperforms."""
    records = load(spark, data_dir, "census_records")
    return monitoring.auc_by_group(
        _load_scores(spark, data_dir), records, CENSUS.categorical
    )


def roc_curve_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert each run's ROC curve, without redundant points, and return the stored curves."""
    store = RunStore(spark, output_folder(spark, output, "run-store"))
    store.curves.upsert(roc.roc_curve(_load_scores(spark, data_dir), _BY_RUN))
    return store.curves.read()


def leader_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve of each experiment's best run."""
    curves = monitoring.best_run_roc_curves(
        _load_scores(spark, data_dir), load(spark, data_dir, "runs")
    )
    return curves.select("experiment", "tp", "fp", "run_id", "threshold", "fpr", "tpr")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes ``tpr - fpr`` and its confusion matrix for each run."""
    return roc.best_operating_point(_load_scores(spark, data_dir), _BY_RUN)


def challenger_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's probability AUC with the most used model's on records scored by both."""
    scores = _load_scores(spark, data_dir, "probability")
    return monitoring.compare_to_incumbent(scores, monitoring.most_used_run(scores))


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's AUC from a quantile sketch, for holdouts too large to rank."""
    estimates = sketches.approximate_auc(_load_scores(spark, data_dir), _BY_RUN)
    return estimates.drop("n_dropped").withColumnRenamed("auc", "approx_auc")


def roc_curve_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC curve with at most 250 points for plotting."""
    return sketches.sketch_curve(_load_scores(spark, data_dir), _BY_RUN)


def auc_vs_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag finished runs whose current AUC has degraded from the logged value."""
    return monitoring.compare_auc_to_logged(
        _load_scores(spark, data_dir), load(spark, data_dir, "runs")
    )
