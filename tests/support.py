"""Test helpers for running DuckDB queries, comparing rows and computing reference values."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.plans.common_sql import CATEGORICALS, NUMERICS

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: Sequence) -> tuple:
    """Return a sort key with non-float columns first so rounding error cannot reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE**1.5
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match within float tolerance, ignoring order but counting duplicates."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""

    def get_schema(table: pa.Table) -> list[tuple[str, pa.DataType]]:
        return [(field.name, field.type) for field in table.schema]

    def iter_rows(table: pa.Table) -> Iterable[tuple]:
        return zip(*table.to_pydict().values())

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    assert_rows(iter_rows(actual), iter_rows(expected))


def pairwise_auc(labels: Iterable[float], scores: Iterable[float]) -> float | None:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels, scores = np.array(list(labels), float), np.array(list(scores), float)
    positives, negatives = (scores[(labels == c) & np.isfinite(scores)] for c in (1, 0))
    if not len(positives) or not len(negatives):
        return None
    concordant = positives[:, None] > negatives
    tied = positives[:, None] == negatives
    return float(concordant.mean() + tied.mean() / 2)


def drop_unseen_categories(rows, fitting, categoricals=CATEGORICALS):
    """Drop rows with any category that is absent from the training rows in ``fitting``."""
    return rows[
        np.all([rows[name].isin(fitting[name]) for name in categoricals], axis=0)
    ]


def feature_slots(rows, categoricals=CATEGORICALS, numerics=NUMERICS):
    """Return ``(column, category)`` for each feature vector slot derived from the training rows."""
    counts = {name: Counter(rows[name]) for name in categoricals}
    vocab = {
        name: sorted(c, key=lambda value: (-c[value], value))
        for name, c in counts.items()
    }
    indicators = [(name, value) for name in vocab for value in vocab[name][:-1]]
    return indicators + [(name, None) for name in numerics]


def design_matrix(rows, slots):
    """Build the feature matrix for ``rows``, with one column per slot."""
    columns = [
        rows[name] if value is None else rows[name] == value for name, value in slots
    ]
    return np.column_stack(columns).astype(float)


def multinomial_terms(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return per-class naive Bayes log priors and log likelihoods with add-one smoothing."""
    sums = np.array([x[y == label].sum(axis=0) + 1 for label in (0, 1)])
    priors = np.array([(y == label).sum() + 1 for label in (0, 1)]) / (len(y) + 2)
    return np.log(priors), np.log(sums / sums.sum(axis=1, keepdims=True))
