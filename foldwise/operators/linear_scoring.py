"""Score rows with many linear models in one pass.

Logistic regression and multinomial naive Bayes are both linear: a class's raw score is the
weighted sum of the nonzero inputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, posexplode, struct, when

from foldwise.frames import collect_at_most
from foldwise.functions.literals import nested_literal
from foldwise.functions.vectors import category_code
from foldwise.operators.copies import (
    DEDUP_COLUMNS,
    deduplicate_with_counts,
    restore_duplicates,
)
from foldwise.operators.joins import salted_join
from foldwise.operators.vocabulary import CATEGORY_KEY, unpivot_model_inputs
from foldwise.spec import INTERCEPT_SLOT, FeatureSpec, Slot

# Maps each input to its weights for class 0 and class 1.
LinearModel = Mapping[Slot, tuple[float, float]]

MAX_INLINE_WEIGHTS = 100_000

_ZERO_WEIGHTS = (0.0, 0.0)


def score_linear(
    rows: DataFrame,
    spec: FeatureSpec,
    models: Sequence[LinearModel],
    keep: Sequence[str],
) -> DataFrame:
    """Return ``(*keep, model, raw_0, raw_1)`` for each input row and model, without a shuffle.

    ``model`` is the index into ``models``. Categories are looked up once per row, and the
    weights are a single array literal, so the plan does not grow with the number of models.
    """
    used_slots = dict.fromkeys(slot for model in models for slot in model)
    layout = [INTERCEPT_SLOT, *map(Slot, spec.numeric)]
    positions = {}
    for column in spec.categorical:
        category_slots = [slot for slot in used_slots if slot.column == column]
        code = category_code(column, [slot.category for slot in category_slots])
        positions[f"_{column}_position"] = code + len(layout)
        layout += [None, *category_slots]

    def compute_raw_score(label: int) -> Column:
        weights = col("_weights")[label]
        numeric_terms = [
            _apply_weight(col(name), weights[i])
            for i, name in enumerate(spec.numeric, start=1)
        ]
        categorical_terms = [weights[col(position)] for position in positions]
        return reduce(add, categorical_terms + numeric_terms, weights[0]).alias(
            f"raw_{label}"
        )

    weight_arrays = [
        list(zip(*(model.get(slot, _ZERO_WEIGHTS) for slot in layout)))
        for model in models
    ]
    exploded_models = posexplode(
        nested_literal(weight_arrays, "ARRAY<ARRAY<ARRAY<DOUBLE>>>")
    )
    return (
        rows.withColumns(positions)
        .select("*", exploded_models.alias("_model", "_weights"))
        .select(
            *keep,
            col("_model").alias("model"),
            compute_raw_score(0),
            compute_raw_score(1),
        )
    )


def score_weight_table(
    rows: DataFrame,
    spec: FeatureSpec,
    weights: DataFrame,
    keep: Sequence[str] = (),
    max_inline: int = MAX_INLINE_WEIGHTS,
) -> DataFrame:
    """Score rows with every model in a ``(run_id, input_column, category, weight_0/1)`` table.

    Returns ``(run_id, <key>, *keep, raw_0, raw_1, prediction)`` per row and model, including rows
    with duplicate keys. Up to ``max_inline`` weights are inlined in the query plan; a larger
    table is joined to the rows instead.
    """
    keep = [spec.key, *keep]
    terms = _resolve_terms(weights, spec)
    models = _collect_inline_models(collect_at_most(terms, max_inline), max_inline)
    if models is None:
        scored = _score_by_join(rows, spec, terms, keep)
    else:
        run_id = nested_literal(list(models), "ARRAY<STRING>")[col("model")]
        scored = score_linear(rows, spec, list(models.values()), keep).withColumn(
            "run_id", run_id
        )
    raw_0, raw_1 = col("raw_0"), col("raw_1")
    prediction = ((raw_1 > raw_0) & ~isnan(raw_1)).cast("double")
    return scored.select("run_id", *keep, raw_0, raw_1, prediction.alias("prediction"))


def _apply_weight(value: Column, weight: Column) -> Column:
    # An unsmoothed naive Bayes weight can be -inf, and 0 * -inf is NaN.
    return when(value == 0, 0.0).otherwise(value * weight)


def _resolve_terms(weights: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Resolve each term's input. Terms that can never match become zero-weight intercepts."""
    column = col("input_column")
    category = col("category")
    is_indicator = column.isin(*spec.categorical) & category.isNotNull()
    is_valid = column.isNull() | column.isin(*spec.numeric) | is_indicator
    return weights.select(
        "run_id",
        when(is_valid, column).alias("column_name"),
        when(is_indicator, category).alias("category"),
        *(
            when(is_valid, col(w)).otherwise(0.0).alias(w)
            for w in ("weight_0", "weight_1")
        ),
    )


def _collect_inline_models(
    terms: list[Row] | None, max_weights: int
) -> dict[str, LinearModel] | None:
    """Return models by run id, or ``None`` if their dense weight matrix exceeds ``max_weights``."""
    if terms is None:
        return None
    models: dict[str, dict[Slot, tuple[float, float]]] = {}
    for run_id, column, category, weight_0, weight_1 in terms:
        model, slot = models.setdefault(run_id, {}), Slot(column, category)
        previous_0, previous_1 = model.get(slot, _ZERO_WEIGHTS)
        model[slot] = (previous_0 + weight_0, previous_1 + weight_1)
    n_slots = len({slot for model in models.values() for slot in model})
    return models if len(models) * n_slots <= max_weights else None


def _score_by_join(
    rows: DataFrame, spec: FeatureSpec, terms: DataFrame, keep: Sequence[str]
) -> DataFrame:
    # A struct join key is null-safe, so intercepts and numeric features match their terms.
    slot = struct(*CATEGORY_KEY).alias("_slot")
    rows = deduplicate_with_counts(rows, keep, spec.features)
    keep = [*keep, *DEDUP_COLUMNS]
    inputs = unpivot_model_inputs(rows, spec, keep).select(*keep, slot, "value")
    # Add a zero-weight intercept so that every model also scores rows matching none of its terms.
    zero_intercepts = terms.selectExpr(
        "run_id", "0D AS weight_0", "0D AS weight_1"
    ).distinct()
    terms = terms.unionByName(zero_intercepts, allowMissingColumns=True)
    terms = terms.select("run_id", slot, "weight_0", "weight_1")
    raw_scores = [
        F.sum(_apply_weight(col("value"), col(f"weight_{label}"))).alias(f"raw_{label}")
        for label in (0, 1)
    ]
    joined = salted_join(inputs, terms, ["_slot"], spread_by=keep)
    return restore_duplicates(joined.groupBy("run_id", *keep).agg(*raw_scores))
