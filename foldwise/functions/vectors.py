"""Column expressions for categorical features and Spark ML vectors."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    crc32,
    get,
    lit,
    sequence,
    size,
    unwrap_udt,
)

from foldwise.functions.literals import nested_literal

_MAX_LINEAR_SCAN_VALUES = 64
_VALUES_PER_BUCKET = 4


def category_code(column: str, vocab: Sequence[str]) -> Column:
    """Return the value's 1-based index in ``vocab``, or 0 for null and unseen values."""
    value = col(column).cast("string")
    if len(vocab) <= _MAX_LINEAR_SCAN_VALUES:
        code = array_position(nested_literal(list(vocab), "ARRAY<STRING>"), value).cast(
            "int"
        )
    else:
        code = _bucketed_index_lookup(value, vocab)
    return coalesce(code, lit(0))


def _bucketed_index_lookup(value: Column, vocab: Sequence[str]) -> Column:
    """Look up the index in CRC32 hash buckets, since Spark scans arrays and maps linearly."""
    buckets = [
        {"values": [], "codes": []} for _ in range(len(vocab) // _VALUES_PER_BUCKET)
    ]
    for code, category in enumerate(vocab, start=1):
        bucket = buckets[zlib.crc32(category.encode()) % len(buckets)]
        bucket["values"].append(category)
        bucket["codes"].append(code)
    hash_table = nested_literal(
        buckets, "ARRAY<STRUCT<values: ARRAY<STRING>, codes: ARRAY<INT>>>"
    )
    row_bucket = hash_table[(crc32(value) % len(buckets)).cast("int")]
    return get(
        row_bucket["codes"], array_position(row_bucket["values"], value).cast("int") - 1
    )


def get_active_slots(vector: Column) -> Column:
    """Return a vector's stored ``(slot, slot_value)`` pairs without densifying it."""
    unwrapped = unwrap_udt(vector)
    slots = coalesce(
        unwrapped["indices"], sequence(lit(0), size(unwrapped["values"]) - 1)
    )
    return arrays_zip(slots.alias("slot"), unwrapped["values"].alias("slot_value"))
