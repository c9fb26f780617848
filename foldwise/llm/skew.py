"""Joins and lookups for skewed data, where a hot key (e.g. a duplicated text) may dominate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, log2

from foldwise.operators.joins import in_large_group, salted_join

_MIN_HOT_KEY_ROWS = 1_000


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key, salting hot keys across all tasks.

    Detecting hot keys takes an extra scan of ``rows``, so it should be cheap to recompute.
    """
    is_hot = in_large_group(rows, [on], _MIN_HOT_KEY_ROWS)
    if is_hot is None:
        return rows.join(lookup, on, how)
    return salted_join(rows, lookup, [on], how, spread_by=spread_by, only=is_hot)


def get_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest positive ``n``, avoiding a global sort."""
    log_bucket = floor(4 * log2("n"))
    total = 0
    for bucket, n_rows in sorted(
        counts.groupBy(log_bucket).count().collect(), reverse=True
    ):
        total += n_rows
        if total > limit:
            return counts.filter(log_bucket > bucket)
    return counts
