"""Finite-value checks and strict number parsing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import when

# Numeric regex patterns, from strictest to most permissive.
SHORT_INTEGER_PATTERN = r"[0-9]{1,9}"
UNSIGNED_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. The result is never null.

    Spark orders NaN above infinity, so two comparisons suffice, and both can be pushed down to a
    Parquet scan.
    """
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def parse_number(
    text: Column, pattern: str = DECIMAL_PATTERN, data_type: str = "double"
) -> Column:
    """Cast ``text`` to ``data_type`` if it fully matches ``pattern``, otherwise return null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))
