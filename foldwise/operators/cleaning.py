"""Clean and parse CSV lines into typed columns, flagging malformed lines with a reason."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, get, lit, size, trim, when
from pyspark.sql.types import NumericType, StructType

from foldwise.functions.csv_fields import parse_csv_fields
from foldwise.functions.numbers import parse_number


def parse_lines(lines: DataFrame, schema: str, null_value: str = "?") -> DataFrame:
    """Parse ``line_text`` into the numeric and text columns of ``schema`` and add ``reason``.

    Fields are trimmed of spaces; empty fields and ``null_value`` become null. Blank lines and
    headers are skipped. Headers are detected by their first field rather than by position.
    A malformed line gets null columns and the reason ``field_count`` or ``bad_number``.
    """
    struct_type = StructType.fromDDL(schema)
    trimmed = {
        name: trim(get("_fields", i)) for i, name in enumerate(struct_type.names)
    }
    cleaned = {
        name: when(~text.isin("", null_value), text) for name, text in trimmed.items()
    }
    numeric_exprs = {
        field.name: parse_number(
            col(field.name), data_type=field.dataType.simpleString()
        )
        for field in struct_type
        if isinstance(field.dataType, NumericType)
    }
    parse_errors = [
        col(name).isNotNull() & col(f"_{name}").isNull() for name in numeric_exprs
    ]
    reason = when(size("_fields") != len(struct_type), "field_count").when(
        reduce(or_, parse_errors, lit(False)), "bad_number"
    )
    is_valid = col("reason").isNull()
    return (
        lines.filter(trim("line_text") != "")
        # The generator blocks pushdown of the header filter, which would split each line twice.
        .withColumn("_fields", explode(array(parse_csv_fields(col("line_text")))))
        .filter(trimmed[struct_type.names[0]] != struct_type.names[0])
        .withColumns(cleaned)
        .withColumns({f"_{name}": expr for name, expr in numeric_exprs.items()})
        .withColumn("reason", reason)
        .select(
            *lines.columns,
            "reason",
            *(
                when(
                    is_valid, col(f"_{name}" if name in numeric_exprs else name)
                ).alias(name)
                for name in struct_type.names
            ),
        )
    )
