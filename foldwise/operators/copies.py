"""Preserve duplicate rows, and rows with duplicate keys, through a join and an aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, count, explode, isnull, lit, xxhash64

# Together with the ``keep`` columns, these identify a row of ``deduplicate_with_counts``.
DEDUP_COLUMNS = ["_content", "_copies"]


def deduplicate_with_counts(
    rows: DataFrame, keep: Sequence[str], inputs: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``(*keep, *inputs)``, adding a hash of the inputs and an occurrence count."""
    content_hash = xxhash64(*inputs, *map(isnull, inputs)).alias("_content")
    columns = dict.fromkeys([*keep, *inputs])
    return rows.groupBy(*columns).agg(
        content_hash, count("*").cast("int").alias("_copies")
    )


def restore_duplicates(results: DataFrame) -> DataFrame:
    """Replicate each result row by its original occurrence count."""
    replicated = results.withColumn("_copy", explode(array_repeat(lit(0), "_copies")))
    return replicated.drop("_copy", *DEDUP_COLUMNS)
