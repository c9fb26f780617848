"""Approximate AUC and plottable ROC curves from fixed-size quantile sketches, without ranking rows.

Each class of each group is summarized by up to ``QUANTILES`` weighted scores. The sketch's
CDF is within ``1 / QUANTILES + 1 / ACCURACY`` of the exact CDF at every threshold, regardless
of score range, skew or ties, and the AUC error is at most twice that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    percentile_approx,
    posexplode_outer,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    try_divide,
    when,
)

from foldwise.functions.literals import nested_literal
from foldwise.operators.auc import histogram_auc, is_valid
from foldwise.operators.joins import in_large_group
from foldwise.operators.ordering import ALL_ROWS
from foldwise.operators.roc import add_origin_point

QUANTILES = 2_000
ACCURACY = 5_000

# Shard very large groups so that up to ``_SHARDS`` tasks, not one, merge their partial sketches.
_HUGE_GROUP_ROWS = 2_000_000
_SHARDS = 64
_PARTITIONS_PER_SHARD = 32


def score_summary(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ``count_by_score`` with exact totals and a bounded number of rows per group."""
    is_valid_row, label = is_valid(), col("label")
    shard = lit(0)
    is_large = in_large_group(scores, by, _HUGE_GROUP_ROWS)
    if is_large is not None:
        shard = when(
            is_large, floor(spark_partition_id() / _PARTITIONS_PER_SHARD) % _SHARDS
        )
    midpoints = nested_literal(
        [(i + 0.5) / QUANTILES for i in range(QUANTILES)], "ARRAY<DOUBLE>"
    )
    sketches = (
        scores.select(
            *by,
            when(is_valid_row, label).alias("label"),
            when(is_valid_row, col("score")).alias("score"),
            shard.alias("_shard"),
        )
        .groupBy(*by, "label", "_shard")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("score", midpoints, ACCURACY).alias("quantiles"),
        )
    )

    # With fewer rows than quantiles, every row appears as a quantile, so keep one point per row.
    n_points = least("n_rows", lit(QUANTILES)).cast("int")
    points = transform(
        sequence(lit(0), n_points - 1),
        lambda i: col("quantiles")[((i + 0.5) * QUANTILES / n_points).cast("int")],
    )
    sketches = sketches.withColumn("quantiles", points)
    if by:
        sketches = sketches.repartition(*by)

    def count_below(point_idx: Column) -> Column:
        return floor(point_idx * col("n_rows") / n_points + 0.5)

    def sum_weights_if(condition: Column) -> Column:
        return F.sum(when(condition, col("weight")).otherwise(0))

    return (
        sketches.select("*", posexplode_outer("quantiles").alias("point", "score"))
        .withColumn("weight", count_below(col("point") + 1) - count_below(col("point")))
        .groupBy(*by, "score")
        .agg(
            sum_weights_if(label == 1).alias("n_positive"),
            sum_weights_if(label == 0).alias("n_negative"),
            sum_weights_if(label.isNull()).alias("n_dropped"),
        )
    )


def approximate_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate ``roc_auc``, with exact counts and an ``auc`` error of at most 0.0014."""
    return histogram_auc(score_summary(scores, by), by)


def sketch_curve(
    scores: DataFrame, by: Sequence[str] = (), max_points: int = 250
) -> DataFrame:
    """Return up to ``max_points`` ROC points per group as ``(*by, point_no, threshold, fpr, tpr)``.

    The curve is downsampled to the last point of each equal-width ``fpr + tpr`` bucket, so steep
    and flat segments get the same resolution. Groups without both classes are excluded.
    """
    if max_points < 2:
        raise ValueError("a curve needs at least two points")
    window = Window.partitionBy(*by).orderBy(desc("threshold"))

    def cumulative_rate(count_column: str) -> Column:
        running_total = F.sum(count_column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return try_divide(
            running_total, F.sum(count_column).over(window.rowsBetween(*ALL_ROWS))
        )

    points = (
        score_summary(scores.filter(is_valid()), by)
        .withColumnRenamed("score", "threshold")
        .withColumns(
            {"fpr": cumulative_rate("n_negative"), "tpr": cumulative_rate("n_positive")}
        )
        .withColumn("piece", ceil((col("fpr") + col("tpr")) / 2 * (max_points - 1)))
        .filter(col("piece").isNotNull())
        .groupBy(*by, "piece")
        .agg(
            F.min("threshold").alias("threshold"),
            F.max("fpr").alias("fpr"),
            F.max("tpr").alias("tpr"),
        )
        .select(
            *by, row_number().over(window).alias("point_no"), "threshold", "fpr", "tpr"
        )
    )
    return add_origin_point(
        points, col("point_no") == 1, zeros=["point_no", "fpr", "tpr"]
    )
