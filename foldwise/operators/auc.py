"""Exact area under the ROC curve, for many groups at once.

The operators here and in ``roc`` take *scores*: rows with a ``label``, a ``score`` and any
group columns. A row is valid if its label is 0 or 1 and its score is finite.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from foldwise.frames import ROWS_PER_TASK, get_num_tasks
from foldwise.functions.numbers import is_finite
from foldwise.operators.ordering import (
    PRECEDING_ROWS,
    SLICE,
    one_task_per_slice,
    assign_range_slices,
)
from foldwise.operators.score_blocks import count_pairs, pack_scores, slice_blocks
from foldwise.operators.vocabulary import CATEGORY_KEY
from foldwise.workspace import materialize, materialized_for_block

COUNT_COLUMNS = ["n_positive", "n_negative", "n_dropped"]


def positive_score(predictions: DataFrame, column: str) -> Column:
    """Return element 1 of a vector or array column of per-class scores, or null if missing."""
    is_vector = isinstance(predictions.schema[column].dataType, VectorUDT)
    return get(vector_to_array(col(column)) if is_vector else column, 1)


def label_scores(
    predictions: DataFrame, column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select each row's ``label`` and the positive-class ``score`` from ``column``."""
    return predictions.select(
        *keep, "label", positive_score(predictions, column).alias("score")
    )


def is_valid() -> Column:
    """Return whether a row has a 0 or 1 label and a finite score; never null."""
    label = col("label")
    return label.isNotNull() & ((label == 0) | (label == 1)) & is_finite(col("score"))


def count_by_score(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count positives and negatives per group and distinct score.

    Partial aggregation reduces tied scores to one row before the shuffle. Invalid rows are
    counted as ``n_dropped`` under a null score.
    """
    has_score = col("score").isNotNull()
    label = col("label")
    return (
        scores.withColumn("score", when(is_valid(), col("score")))
        .groupBy(*by, "score")
        .agg(
            count_if(has_score & (label == 1)).alias("n_positive"),
            count_if(has_score & (label == 0)).alias("n_negative"),
            count_if(~has_score).alias("n_dropped"),
        )
    )


def roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ``(*by, n_positive, n_negative, n_dropped, auc)`` row per group.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting half. It is null if a class is missing. Pairs are counted without being
    enumerated, first within balanced slices of the sorted scores and then across slices, so a
    large group is distributed over many tasks.
    """
    counts = one_task_per_slice(
        assign_range_slices(count_by_score(scores, by), by, ["score"])
    )
    slice_totals = _merge_score_ranges(_with_tied_pairs(counts), [*by, SLICE], "score")
    return _auc_from_pair_counts(_merge_score_ranges(slice_totals, by, SLICE), by)


def packed_auc(
    scores: DataFrame, by: Sequence[str], size: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute ``roc_auc`` for large groups, such as models that have each scored a whole table.

    Scores are read once, sorted locally and shuffled once, as arrays. A task sorts about
    ``size`` scores at a time. ``by`` must not be empty. The result is computed eagerly.
    """
    return block_auc(to_blocks(scores, by, size), by, size)


def to_blocks(
    scores: DataFrame, by: Sequence[str], size: int = ROWS_PER_TASK
) -> DataFrame:
    """Pack each group's scores into sorted blocks without a shuffle."""
    rows = scores.select(
        *by,
        col("label").eqNullSafe(1).alias("is_positive"),
        when(is_valid(), col("score").cast("double")).alias("score"),
    )
    return pack_scores(rows, list(by), size)


def block_auc(
    blocks: DataFrame, by: Sequence[str], size: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute ``packed_auc`` from the output of ``to_blocks`` or ``score_and_pack``."""
    by = list(by)
    with materialized_for_block(blocks) as materialized_blocks:
        slice_totals = count_pairs(slice_blocks(materialized_blocks, by, size), by)
        return materialize(
            _auc_from_pair_counts(_merge_score_ranges(slice_totals, by, SLICE), by)
        )


def histogram_auc(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` from ``count_by_score`` output.

    The number of distinct scores per group must be bounded.
    """
    return _auc_from_pair_counts(
        _merge_score_ranges(_with_tied_pairs(counts), by, "score"), by
    )


def auc_per_score(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    measure: Callable[[DataFrame, Sequence[str]], DataFrame] = roc_auc,
) -> DataFrame:
    """Compute the AUC of several score columns against ``label`` in one pass.

    Returns one row per group, with a struct of the counts and the ``auc`` under each score
    column's name. ``measure`` is the AUC implementation: ``roc_auc`` or ``packed_auc``.
    """
    metrics = struct(*COUNT_COLUMNS, "auc")
    if len(columns) == 1:
        aucs = measure(rows.select(*by, "label", col(columns[0]).alias("score")), by)
        return aucs.select(*by, metrics.alias(columns[0]))
    unpivoted = rows.select(
        *by, "label", posexplode(array(*columns)).alias("_column", "score")
    )
    pivot_exprs = [
        F.max(when(col("_column") == i, metrics)).alias(name)
        for i, name in enumerate(columns)
    ]
    return measure(unpivoted, [*by, "_column"]).groupBy(*by).agg(*pivot_exprs)


def auc_per_category(
    scores: DataFrame,
    values: str,
    names: Sequence[str],
    by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Compute ``roc_auc`` by ``(*by, column_name, category)`` for several categorical columns.

    ``values`` is an array column holding a row's category for each of ``names``; null counts as
    a category. Rows are sliced before being exploded per name, so the exploded rows are never
    shuffled. Tied scores may span slices, which keeps slices balanced even if all scores are
    equal. The slice count scales with the exploded row count; pass an estimate as ``n_rows`` to
    avoid counting ``scores``.
    """
    n_slices = get_num_tasks(
        scores.sparkSession, len(names) * (n_rows or scores.count())
    )
    counts = count_by_score(scores, [*by, values])
    sliced = one_task_per_slice(
        assign_range_slices(counts, by, ["score", values], n_slices), n_slices
    )
    keys = [*by, "_column", "category"]
    category_counts = (
        sliced.select("*", posexplode(values).alias("_column", "category"))
        .groupBy(*keys, SLICE, "score")
        .agg(*_sum_columns(COUNT_COLUMNS))
    )
    # Only a slice's min and max scores can occur in another slice, so keep them as separate rows.
    window = Window.partitionBy(*keys, SLICE).orderBy("score")
    is_boundary = (
        lag("score").over(window).isNull() | lead("score").over(window).isNull()
    )
    flagged = _with_tied_pairs(category_counts).withColumn(
        "_edge", when(is_boundary, col("score"))
    )
    subtotals = _merge_score_ranges(
        flagged, [*keys, SLICE, "_edge"], "score"
    ).repartition(*keys)
    totals = _merge_score_ranges(_merge_tied_scores(subtotals, keys), keys, "score")
    named_totals = totals.withColumn("column_name", lit(list(names))[col("_column")])
    return _auc_from_pair_counts(named_totals, [*by, *CATEGORY_KEY])


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _tied_pair_credit() -> Column:
    # Count pairs as doubles: billions of rows per class would overflow a 64-bit integer.
    return col("n_positive") * (col("n_negative") / 2)


def _with_tied_pairs(counts: DataFrame) -> DataFrame:
    return counts.withColumn("_pairs_won", _tied_pair_credit())


def _merge_tied_scores(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge a group's rows with equal scores, giving half credit to pairs across those rows."""
    excess_pairs = F.sum(col("_pairs_won") - _tied_pair_credit()).alias("_lead")
    merged = counts.groupBy(*by, "score").agg(
        *_sum_columns(COUNT_COLUMNS), excess_pairs
    )
    return merged.withColumn("_pairs_won", _tied_pair_credit() + col("_lead"))


def _merge_score_ranges(counts: DataFrame, by: Sequence[str], rising: str) -> DataFrame:
    """Merge a group's disjoint score ranges, in ascending order of the ``rising`` column.

    Each positive forms a concordant pair with every negative in a lower range.
    """
    lower_ranges = Window.partitionBy(*by).orderBy(rising).rowsBetween(*PRECEDING_ROWS)
    negatives_below = coalesce(F.sum("n_negative").over(lower_ranges), lit(0)).cast(
        "double"
    )
    return (
        counts.withColumn(
            "_pairs_won", col("_pairs_won") + col("n_positive") * negatives_below
        )
        .groupBy(*by)
        .agg(F.min(rising).alias(rising), *_sum_columns([*COUNT_COLUMNS, "_pairs_won"]))
    )


def _auc_from_pair_counts(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    n_pairs = col("n_positive").cast("double") * col("n_negative")
    counts = [coalesce(name, lit(0)).alias(name) for name in COUNT_COLUMNS]
    return totals.select(*by, *counts, try_divide("_pairs_won", n_pairs).alias("auc"))
