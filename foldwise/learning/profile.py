"""Compute the counts and sums for a cross-validated experiment in a single aggregation.

Aggregates per fold, class and feature can be rolled up over any set of folds. This gives each
fold its own vocabulary, class balance and naive Bayes statistics without another pass over the
data, and without leaking the validation fold into the training split.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import reduce
from operator import xor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_distinct, when, xxhash64

from foldwise.concurrency import ThreadSafeCache
from foldwise.operators.validation import is_usable
from foldwise.operators.vocabulary import CATEGORY_KEY, unpivot_model_inputs
from foldwise.spec import INTERCEPT_SLOT, FeatureSpec, Slot
from foldwise.workspace import materialize


class TrainingDataError(ValueError):
    """Raised when a model cannot be trained on the data with the given settings."""


class InputSum(NamedTuple):
    """Aggregates of a feature over one class's valid rows, or the intercept over invalid rows."""

    label: str | None
    slot: Slot
    total: float
    lowest: float
    checksum: int


def sort_by_frequency(counts: Mapping[str, float]) -> list[str]:
    """Sort values by descending count, breaking ties by code point."""
    return sorted(counts, key=lambda value: (-counts[value], value))


def build_vocabulary(
    counts: Mapping[Slot, float], spec: FeatureSpec
) -> dict[str, list[str]]:
    """Return each categorical column's values, ordered by ``sort_by_frequency``."""
    return {
        column: sort_by_frequency(
            {s.category: n for s, n in counts.items() if s.column == column}
        )
        for column in spec.categorical
    }


class Profile:
    """Aggregates per fold, class and feature, kept in ``cells`` to support any cardinality.

    Only totals across folds are collected: one row per class and feature, as in a fitted model.
    """

    def __init__(self, cells: DataFrame) -> None:
        self.cells = cells
        self._memo = ThreadSafeCache()

    @classmethod
    def measure(cls, rows: DataFrame, spec: FeatureSpec, fold_column: str) -> Profile:
        """Profile the rows in a single pass."""
        annotated_df = rows.select(
            *spec.features,
            col(fold_column).alias("_fold"),
            when(is_usable(spec), col(spec.label).cast("string")).alias("_class"),
            xxhash64(*spec.columns).alias("_hash"),
        )
        stats_df = (
            unpivot_model_inputs(annotated_df, spec, keep=["_fold", "_class", "_hash"])
            .filter(col("_class").isNotNull() | col("column_name").isNull())
            .groupBy("_fold", "_class", *CATEGORY_KEY)
            .agg(F.sum("value"), F.min("value"), bit_xor("_hash"))
            .toDF("fold", "label", *CATEGORY_KEY, "total", "lowest", "checksum")
        )
        return cls(materialize(stats_df))

    def without_fold(self, fold: int) -> Profile:
        """Return the profile of the training split when ``fold`` is held out."""
        return self._memo.get(
            fold, lambda: Profile(self.cells.filter(col("fold") != fold))
        )

    def count_classes(self) -> int:
        """Count the distinct labels in the valid rows without collecting them."""
        return self.cells.agg(count_distinct("label")).first()[0]

    def totals(self, label: str | None = None) -> Counter[Slot]:
        """Sum each feature over one class or all valid rows. A category's sum is its count."""
        sums: Counter[Slot] = Counter()
        for cell in self._usable:
            if label in (None, cell.label):
                sums[cell.slot] += cell.total
        return sums

    @property
    def class_counts(self) -> Counter[str]:
        """The number of valid rows per class."""
        return Counter(
            {c.label: int(c.total) for c in self._usable if c.slot == INTERCEPT_SLOT}
        )

    @property
    def has_negative_values(self) -> bool:
        """Whether any valid row has a negative numeric feature."""
        return any(cell.lowest < 0 for cell in self._usable)

    @property
    def n_rows(self) -> int:
        """The number of valid rows."""
        return self.class_counts.total()

    @property
    def n_unusable(self) -> int:
        """The number of invalid rows."""
        return int(sum(cell.total for cell in self._sums if cell.label is None))

    @property
    def checksum(self) -> int:
        """An order-independent hash of the row contents."""
        return reduce(
            xor,
            (cell.checksum for cell in self._sums if cell.slot == INTERCEPT_SLOT),
            0,
        )

    @property
    def _usable(self) -> list[InputSum]:
        return [cell for cell in self._sums if cell.label is not None]

    @property
    def _sums(self) -> list[InputSum]:
        return self._memo.get("sums", self._fetch_sums)

    def _fetch_sums(self) -> list[InputSum]:
        sums_df = self.cells.groupBy("label", *CATEGORY_KEY).agg(
            F.sum("total"), F.min("lowest"), bit_xor("checksum")
        )
        return [
            InputSum(label, Slot(column, category), *stats)
            for label, column, category, *stats in sums_df.collect()
        ]
