"""Detect invalid values that would cause training or scoring to fail."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from foldwise.functions.numbers import is_finite
from foldwise.spec import FeatureSpec


def _validation_rules(spec: FeatureSpec) -> dict[str, dict[str, Column]]:
    """Return the checks each non-key column must pass, keyed by column and failure reason."""
    columns = [name for name in spec.columns if name != spec.key]
    rules = {name: {"missing": col(name).isNotNull()} for name in columns}
    for name in spec.numeric:
        rules[name]["not_finite"] = is_finite(col(name))
        if spec.non_negative:
            rules[name]["negative"] = col(name) >= 0
    if spec.label and spec.classes:
        rules[spec.label]["unknown_label"] = (
            col(spec.label).cast("string").isin(*spec.classes)
        )
    return rules


@cache
def is_usable(spec: FeatureSpec) -> Column:
    """Return whether a row's label and features pass all validation rules; never null."""
    return reduce(
        and_,
        (
            check
            for rules in _validation_rules(spec).values()
            for check in rules.values()
        ),
    )


def filter_valid_rows(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the rows that pass validation."""
    return rows.filter(is_usable(spec))


def filter_invalid_rows(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return invalid rows, with a ``faults`` array of ``(column_name, reason)`` per failing column.

    The reason is the first failed check among ``missing``, ``not_finite``, ``negative`` and
    ``unknown_label``.
    """
    column_results = [
        struct(
            lit(name).alias("column_name"),
            coalesce(*(when(~check, reason) for reason, check in rules.items())).alias(
                "reason"
            ),
        )
        for name, rules in _validation_rules(spec).items()
    ]
    failures = F.filter(
        array(*column_results), lambda result: result["reason"].isNotNull()
    )
    return rows.filter(~is_usable(spec)).withColumn("faults", failures)


def drop_non_finite(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of ``columns`` is null, NaN or infinite."""
    return rows.filter(reduce(and_, (is_finite(col(name)) for name in columns)))
