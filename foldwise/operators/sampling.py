"""Select model columns and assign rows to named splits and cross-validation folds."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, rand, when, xxhash64

from foldwise.functions.hashing import key_hash
from foldwise.names import check_name_collisions, make_unique_name
from foldwise.spec import FeatureSpec
from foldwise.workspace import materialize

TRAIN = "train"
TEST = "test"

# Default split proportions, seed and number of folds.
SPLIT_WEIGHTS = {TRAIN: 0.7, TEST: 0.3}
SEED = 100
FOLDS = 3

_HASH_BUCKETS = 10_000


def select_features(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Select the key, label, numeric and categorical columns, in that order."""
    return rows.select(spec.columns)


def assign_split(
    rows: DataFrame,
    key: str | None = None,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    column: str = "split",
) -> DataFrame:
    """Add a new ``column`` with each row's split name, without shuffling or stratifying.

    With a ``key``, assignment is hash-based and stays stable as the table grows or is
    rewritten. Without one, it uses a seeded random draw that depends on partitioning and row
    order; materialize the result before reading individual splits.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError(f"split weights must be positive: {weights}")
    check_name_collisions([column], rows.columns)
    total = sum(weights.values())
    bounds = [
        round(_HASH_BUCKETS * cumsum / total) for cumsum in accumulate(weights.values())
    ]
    *leading_splits, (last_name, _) = zip(weights, bounds)
    split = lit(last_name)
    for name, upper_bound in reversed(leading_splits):
        split = when(col(column) < upper_bound, name).otherwise(split)
    bucketed = rows.withColumn(column, _hash_bucket(key, "split", seed, _HASH_BUCKETS))
    return bucketed.withColumn(column, split)


def train_test(
    rows: DataFrame, key: str | None = None, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split rows 70/30 into training and test sets.

    Without a ``key``, the random assignment is materialized so that it stays consistent.
    """
    column = make_unique_name("split", rows.columns)
    split_df = assign_split(rows, key, seed=seed, column=column)
    if key is None:
        split_df = materialize(split_df)
    return filter_split(split_df, TRAIN, column), filter_split(split_df, TEST, column)


def filter_split(split_df: DataFrame, name: str, column: str = "split") -> DataFrame:
    """Return the rows that ``assign_split`` assigned to the split ``name``."""
    return split_df.filter(col(column) == name).drop(column)


def assign_folds(
    rows: DataFrame,
    key: str | None = None,
    folds: int = FOLDS,
    seed: int = SEED,
    column: str = "fold",
) -> DataFrame:
    """Add a new ``column`` with each row's validation fold, independent of its split."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    check_name_collisions([column], rows.columns)
    return rows.withColumn(column, _hash_bucket(key, "fold", seed, folds))


def _hash_bucket(key: str | None, salt: str, seed: int, n_buckets: int) -> Column:
    row_hash = key_hash(key, salt, seed) if key else xxhash64(lit(salt), rand(seed))
    return pmod(row_hash, lit(n_buckets)).cast("int")


def split_counts(split_df: DataFrame) -> dict[str, int]:
    """Return the row count of each non-empty split."""
    return dict(split_df.groupBy("split").count().collect())


def class_balance(split_df: DataFrame, label: str) -> DataFrame:
    """Count rows per split and label, with the split's size and the label's share of it."""
    class_counts = split_df.groupBy("split", label).agg(count("*").alias("n_rows"))
    split_totals = class_counts.groupBy("split").agg(
        F.sum("n_rows").alias("split_rows")
    )
    return class_counts.join(broadcast(split_totals), "split").withColumn(
        "share", col("n_rows") / col("split_rows")
    )
