"""Helpers for arrays of uniquely named ``(name, val)`` entries: run tags, params and metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    sort_array,
    try_element_at,
)


def get_entry_value(entries: Column | str, name: str) -> Column:
    """Return the value for ``name``, or null if the array is null or the name is missing."""
    return try_element_at(map_from_entries(entries), lit(name))


def has_entry(entries: str, name: str) -> Column:
    """Check whether ``name`` is present, even if its value is null."""
    return coalesce(array_contains(col(entries)["name"], name), lit(False))


def merge_entries(preferred: Column, fallback: Column) -> Column:
    """Merge two entry arrays and sort by name. ``preferred`` takes precedence on conflicts."""

    def to_map(entries: Column) -> Column:
        entries = coalesce(entries, array())
        return map_from_arrays(entries["name"], entries)

    merged = map_zip_with(
        to_map(preferred), to_map(fallback), lambda _, a, b: coalesce(a, b)
    )
    return sort_array(map_values(merged))


def to_string_entries(values: Mapping[str, object]) -> list[tuple[str, str | None]]:
    """Convert a mapping to entries with string values, preserving ``None``."""
    return [
        (name, None if value is None else str(value)) for name, value in values.items()
    ]
