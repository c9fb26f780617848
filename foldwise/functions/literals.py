"""Literal columns for nested data types."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of ``data_type``.

    ``lit`` would need one expression and one JVM call per element. A JSON string is sent once
    and constant-folded during query planning.
    """
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
