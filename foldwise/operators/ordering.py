"""Ranks and running aggregates for groups of any size.

A window over ``partitionBy(group)`` sorts a whole group in one task. Here the rows are first
range-partitioned into balanced, ordered slices. Windows run within each slice, and results for a
group that spans several slices are combined using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from foldwise.workspace import materialize

SLICE = "_slice"

PRECEDING_ROWS = (Window.unboundedPreceding, -1)
ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)

# Up to this rank, Spark applies the window group limit to each input partition before the shuffle.
_MAX_PUSHDOWN_LIMIT = 1_000


def assign_range_slices(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n_slices: int | None = None,
) -> DataFrame:
    """Range-partition rows and add a ``SLICE`` id that is non-decreasing in ``(by, order)``.

    Range boundaries are sampled and differ between evaluations, so a result that is read more
    than once must be materialized. Slices are balanced if ``order`` has no ties within a group.
    If ``n_slices`` is omitted, Spark chooses the number of slices.
    """
    count_arg = [n_slices] if n_slices else []
    return rows.repartitionByRange(*count_arg, *by, *order).withColumn(
        SLICE, spark_partition_id()
    )


def one_task_per_slice(sliced: DataFrame, n_slices: int | None = None) -> DataFrame:
    """Repartition directly by slice id for windowing; hash partitioning would cause collisions."""
    n_tasks = n_slices or int(
        sliced.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return sliced.repartitionById(n_tasks, SLICE)


@dataclass(frozen=True)
class WindowScan:
    """A window computation that can be evaluated slice by slice.

    Attributes:
        value: The input expression for each row.
        summary: The aggregate that summarizes a group's rows in one slice.
        window: The window expression, applied both to rows and to slice summaries.
        combine: Merges the within-slice result with the cross-slice result, which is null
            for a group contained in one slice.
    """

    value: Column
    summary: Column
    window: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowScan:
    """Return a scan for the cumulative sum within a group, including the current row."""
    zero = lit(0)
    return WindowScan(
        value,
        F.sum(value),
        lambda column, window: F.sum(column).over(window.rowsBetween(*PRECEDING_ROWS)),
        lambda within, across: value + coalesce(within, zero) + coalesce(across, zero),
    )


def row_position() -> WindowScan:
    """Return a scan for the 1-based row number within a group, as a 64-bit integer."""
    return running_sum(lit(1))


def group_total(value: Column) -> WindowScan:
    """Return a scan for the sum over the whole group."""
    return WindowScan(
        value,
        F.sum(value),
        lambda column, window: F.sum(column).over(window.rowsBetween(*ALL_ROWS)),
        lambda within, across: coalesce(across, within),
    )


def preceding_max(value: Column) -> WindowScan:
    """Return a scan for the maximum over a group's preceding rows; null for the first row."""
    return WindowScan(
        value,
        F.max(value),
        lambda column, window: F.max(column).over(window.rowsBetween(*PRECEDING_ROWS)),
        greatest,
    )


def next_value(
    value: Column, falling: Column | None = None, rising: Column | None = None
) -> WindowScan:
    """Return a scan for the next row's value (``lead``) of a non-null column.

    Pass the sort key as ``falling`` for descending order or as ``rising`` for ascending order.
    """
    return WindowScan(
        value,
        min_by(value, rising) if falling is None else max_by(value, falling),
        lambda column, window: lead(column).over(window),
        coalesce,
    )


def scan_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per scan, computed over rows grouped by ``by`` and sorted by ``order``.

    Null is treated as a regular group key. The input rows are materialized eagerly.
    """
    sliced = materialize(assign_range_slices(rows, by, order))
    within_slice = Window.partitionBy(*by, SLICE).orderBy(*order)
    across_slices = Window.partitionBy(*by).orderBy(SLICE)
    join_key = struct(*by, SLICE)

    # Only a slice's first and last groups can span other slices, so this table has at most
    # two rows per shuffle partition, regardless of the number of rows and groups.
    cross_slice_results = (
        sliced.groupBy(*by, SLICE)
        .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
        .select(
            join_key.alias("_group_slice"),
            count("*").over(across_slices.rowsBetween(*ALL_ROWS)).alias("_n_slices"),
            *(
                scan.window(col(name), across_slices).alias(f"_across_{name}")
                for name, scan in scans.items()
            ),
        )
        .filter(col("_n_slices") > 1)
    )
    return (
        one_task_per_slice(sliced)
        .withColumns(
            {
                name: scan.window(scan.value, within_slice)
                for name, scan in scans.items()
            }
        )
        .join(broadcast(cross_slice_results), join_key == col("_group_slice"), "left")
        .select(
            *rows.columns,
            *(
                scan.combine(col(name), col(f"_across_{name}")).alias(name)
                for name, scan in scans.items()
            ),
        )
    )


def rank_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    rank_column: str = "place",
    top: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group by ``order``, optionally keeping the ``top`` rows."""
    if top is not None and top <= _MAX_PUSHDOWN_LIMIT:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        ranked = rows.withColumn(rank_column, row_number)
    else:
        ranked = scan_groups(rows, by, order, **{rank_column: row_position()})
    top_rows = ranked if top is None else ranked.filter(col(rank_column) <= top)
    return top_rows.withColumn(rank_column, col(rank_column).cast("bigint"))
