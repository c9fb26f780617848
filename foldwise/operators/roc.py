"""Exact ROC curves and operating points, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from foldwise.operators.auc import is_valid, count_by_score
from foldwise.operators.ordering import (
    group_total,
    next_value,
    running_sum,
    scan_groups,
)


def roc_curve(
    scores: DataFrame, by: Sequence[str] = (), *, drop_intermediate: bool = True
) -> DataFrame:
    """Return the ``(*by, threshold, tp, fp, fpr, tpr)`` points of each group with both classes.

    Every distinct valid score is a threshold, and rows scoring at or above it are predicted
    positive. Each curve starts at the origin with a null threshold. ``drop_intermediate`` omits
    interior points whose ``(tp, fp)`` increment equals the next one, preserving the curve's shape.
    """
    points = _counts_by_threshold(scores, by)
    positives = col("n_positive")
    negatives = col("n_negative")
    is_first = (col("tp") == positives) & (col("fp") == negatives)
    if drop_intermediate:
        has_same_increment = positives.eqNullSafe(
            col("next_positive")
        ) & negatives.eqNullSafe(col("next_negative"))
        points = points.filter(is_first | ~has_same_increment)
    points = add_origin_point(points, is_first, zeros=["tp", "fp"])
    return points.select(
        *by,
        "threshold",
        "tp",
        "fp",
        (col("fp") / col("all_negative")).alias("fpr"),
        (col("tp") / col("all_positive")).alias("tpr"),
    )


def best_operating_point(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's threshold that maximizes Youden's J, with its confusion matrix counts.

    J (``tpr - fpr``) is compared exactly, and the highest threshold wins a tie. Groups without
    both classes are excluded.
    """
    tp, fp = col("tp"), col("fp")
    positives = col("all_positive")
    negatives = col("all_negative")
    point = struct(
        (
            tp.cast("decimal(19, 0)") * negatives
            - fp.cast("decimal(19, 0)") * positives
        ).alias("j"),
        "threshold",
        tp,
        fp,
        (positives - tp).alias("fn"),
        (negatives - fp).alias("tn"),
    )
    best_points = (
        _counts_by_threshold(scores, by).groupBy(*by).agg(F.max(point).alias("best"))
    )
    return best_points.filter(col("best").isNotNull()).select(*by, "best.*").drop("j")


def add_origin_point(
    points: DataFrame, is_first: Column, zeros: Sequence[str]
) -> DataFrame:
    """Add a copy of each curve's first point, with a null threshold and ``zeros`` set to 0."""
    origin_flags = when(is_first, lit([True, False])).otherwise(lit([False]))
    is_origin = col("_is_origin")
    overrides = {name: when(is_origin, 0).otherwise(col(name)) for name in zeros}
    overrides["threshold"] = when(~is_origin, col("threshold"))
    exploded = points.withColumn("_is_origin", explode(origin_flags))
    return exploded.withColumns(overrides).drop("_is_origin")


def _counts_by_threshold(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = count_by_score(scores.filter(is_valid()), by).drop("n_dropped")
    threshold = col("threshold")
    positives = col("n_positive")
    negatives = col("n_negative")
    return scan_groups(
        counts.withColumnRenamed("score", "threshold"),
        by,
        [threshold.desc()],
        tp=running_sum(positives),
        fp=running_sum(negatives),
        all_positive=group_total(positives),
        all_negative=group_total(negatives),
        next_positive=next_value(positives, falling=threshold),
        next_negative=next_value(negatives, falling=threshold),
    ).filter("all_positive > 0 AND all_negative > 0")
