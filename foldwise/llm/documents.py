"""Document keys, document ordering and column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_COLUMNS = ["doc_rank", "doc_digest"]
KEY_SCHEMA = "doc_rank BIGINT, doc_digest BIGINT"

_NULL_ID_RANK = 2**63 - 1


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``KEY_COLUMNS`` and ``columns``.

    The key identifies and orders documents even if ids are null or duplicated. It sorts by
    ``doc_id`` with nulls last. Different texts with the same id are separate documents, ordered by
    hash. Rows with the same id and text share a key.
    """
    return docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_RANK)).alias("doc_rank"),
        xxhash64("doc_id", "text").alias("doc_digest"),
        *columns,
    )


def nest_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS`` and nest all input columns in ``row`` to avoid name collisions."""
    return select_with_key(docs, struct("*").alias("row"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise inline the expression into array lambdas and evaluate it per element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def window_starts(items: Column, width: Column | int, step: Column | int = 1) -> Column:
    """Return the 1-based start of each window of ``width`` items; empty if the array is shorter."""
    last_start = size(items) - width + 1
    return when(last_start >= 1, sequence(lit(1), last_start, lit(step))).otherwise(
        array()
    )


def window_hashes(items: Column, width: int) -> Column:
    """Return a 64-bit hash for each sliding window of ``width`` items in an array."""
    return bind_once(
        items,
        lambda bound: transform(
            window_starts(bound, width),
            lambda start: xxhash64(F.slice(bound, start, width)),
        ),
    )
