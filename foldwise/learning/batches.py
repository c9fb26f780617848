"""Assemble feature vectors for Spark ML solvers in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from foldwise.functions.literals import nested_literal
from foldwise.functions.vectors import category_code
from foldwise.operators.vocabulary import encode_binary_label
from foldwise.spec import FeatureSpec, Slot

# Maps each categorical feature to its ``category_code`` column and the vocabulary it indexes.
CategoryIndexMap = Mapping[str, tuple[str, Sequence[str]]]


def index_features(
    rows: DataFrame,
    spec: FeatureSpec,
    slots: Sequence[Slot],
    index_map: CategoryIndexMap | None = None,
) -> DataFrame:
    """Return one column per feature in spec order, followed by a 0/1 ``label``.

    Numeric features are cast to double. Categorical features map to their one-hot slot index, or
    -1 if they have none. Precomputed code columns from ``index_map`` are used when present to
    avoid string comparisons.
    """

    def get_slot_index(name: str) -> Column:
        category_by_slot = {
            i: slot.category for i, slot in enumerate(slots) if slot.column == name
        }
        if index_map and index_map[name][0] in rows.columns:
            code_col, vocab = index_map[name]
            slot_by_category = {value: i for i, value in category_by_slot.items()}
            lookup = [-1, *(slot_by_category.get(value, -1) for value in vocab)]
            return nested_literal(lookup, "ARRAY<INT>")[col(code_col)]
        code = category_code(name, list(category_by_slot.values()))
        return when(code > 0, code + (min(category_by_slot, default=0) - 1)).otherwise(
            -1
        )

    inputs = [col(name).cast("double") for name in spec.numeric]
    inputs += map(get_slot_index, spec.categorical)
    return rows.select(
        *(value.alias(f"input_{i}") for i, value in enumerate(inputs)),
        encode_binary_label(spec.label, spec.classes).cast("double").alias("label"),
    )


def assemble_vectors(
    rows: DataFrame,
    spec: FeatureSpec,
    slots: Sequence[Slot],
    schema: StructType,
    index_map: CategoryIndexMap | None = None,
) -> DataFrame:
    """Convert valid rows to ``(label, features)``, matching the encoder with this ``schema``.

    Preserves partitioning and row order. Bypassing the encoder's stages avoids building and
    unpacking an intermediate vector for each categorical feature in every row.
    """
    n_numeric, size = len(spec.numeric), len(slots)
    fields = list(to_arrow_type(schema["features"].dataType))

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_rows, inputs = batch.num_rows, [
                column.to_numpy() for column in batch.columns[:-1]
            ]
            numeric_values = inputs[:n_numeric]
            category_slots = inputs[n_numeric:]
            numeric_slots = [np.full(n_rows, i) for i in range(size - n_numeric, size)]
            indices = np.column_stack([*category_slots, *numeric_slots]).astype(
                np.int32
            )
            values = np.column_stack(
                [*[np.ones(n_rows)] * len(category_slots), *numeric_values]
            )
            is_active = (indices >= 0) & (values != 0)
            offsets = np.append(0, is_active.sum(axis=1).cumsum()).astype(np.int32)
            arrays = [
                pa.array(np.zeros(n_rows, np.int8)),
                pa.array(np.full(n_rows, size, np.int32)),
                pa.ListArray.from_arrays(offsets, indices[is_active]),
                pa.ListArray.from_arrays(offsets, values[is_active]),
            ]
            typed_arrays = [
                array.cast(field.type) for array, field in zip(arrays, fields)
            ]
            sparse_vectors = pa.StructArray.from_arrays(typed_arrays, fields=fields)
            yield pa.record_batch({"label": batch["label"], "features": sparse_vectors})

    return index_features(rows, spec, slots, index_map).mapInArrow(
        assemble_batches, schema
    )
