"""Parse a CSV line while preserving its actual field count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

_FIELD_PATTERN = r'("[^"]*"[^,]*|[^,]*),'
_LEADING_QUOTES_PATTERN = r'\A"([^"]*)"'


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, including trailing empty fields.

    A leading double quote escapes commas up to the closing quote, and both quotes are stripped.
    Unlike ``from_csv``, which pads or truncates lines to fit a schema, this lets callers detect
    malformed lines.
    """
    quoted = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    unquoted = transform(
        quoted, lambda field: regexp_replace(field, _LEADING_QUOTES_PATTERN, "$1")
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))
