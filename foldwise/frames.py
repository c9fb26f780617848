"""Move bounded results, such as model weights and fold metrics, between Spark and Python."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum rows per sort or aggregation task, used when the row count is known in advance.
ROWS_PER_TASK = 500_000


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows to the driver, or return ``None`` if there are more than ``limit``."""
    collected = rows.take(limit + 1)
    return collected if len(collected) <= limit else None


def get_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core with at most ``ROWS_PER_TASK`` rows per task.

    Spark sizes tasks by input bytes, which does not account for row explosion within a task.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
