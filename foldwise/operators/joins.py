"""Join a large table with potentially skewed keys to a lookup table.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
nothing downstream relies on its partitioning. That rarely holds when the lookup is an aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from foldwise.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

# A key is hot if it exceeds this fraction of the rows, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001

_SALT = "_salt"


class LookupTable:
    """A materialized lookup table that is broadcast only if its estimated size is small enough."""

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        self.table = materialize(table)
        self.on = list(on)
        (size_bytes,) = self.table.agg(
            F.sum(octet_length(to_json(struct("*"))))
        ).first()
        self.is_small = (size_bytes or 0) <= max_broadcast_bytes

    def join_to(
        self, rows: DataFrame, how: str = "inner", *, spread_by: Sequence[str]
    ) -> DataFrame:
        """Join with ``rows`` on the left, broadcasting if small and salting hot keys otherwise."""
        if self.is_small:
            return rows.join(broadcast(self.table), self.on, how)
        is_hot = has_hot_key(rows, self.on)
        return salted_join(
            rows, self.table, self.on, how, spread_by=spread_by, only=is_hot
        )


def has_hot_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return a predicate matching every hot key of ``rows``; false positives are possible."""
    # Cast so that a key hashes the same in a table that stores it as another integer type.
    casts = (
        f"try_cast(`{name}` AS {data_type})"
        for name, data_type in rows.select(*on).dtypes
    )
    key_hash = f"xxhash64({', '.join(casts)})"
    (hot_keys,) = (
        rows.selectExpr(f"{key_hash} AS key")
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()
    )
    return (
        expr(f"{key_hash} IN ({', '.join(map(str, hot_keys))})")
        if hot_keys
        else lit(False)
    )


def in_large_group(rows: DataFrame, by: Sequence[str], min_rows: int) -> Column | None:
    """Return a predicate for groups with at least ``min_rows`` rows, or ``None`` if none qualify.

    Counts are exact. Only the 1,000 largest groups are matched, as no smaller group can be hot.
    """
    key_hash = xxhash64(*by) if by else lit(0)
    sizes = (
        rows.select(key_hash.alias("key"))
        .groupBy("key")
        .count()
        .filter(col("count") >= min_rows)
    )
    largest = sizes.orderBy(desc("count"), "key").take(round(1 / _HOT_KEY_FRACTION))
    return key_hash.isin([row.key for row in largest]) if largest else None


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    only: Column | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join on keys salted with a hash of ``spread_by``, distributing each key across tasks.

    ``lookup`` rows are replicated for every salt value, so ``how`` must not keep unmatched lookup
    rows. ``only`` is a predicate on the join keys that restricts which keys are salted.
    If ``n_tasks`` is omitted, Spark chooses the number of join tasks.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    n_salts = lit(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if only is not None:
        n_salts = when(only, n_salts).otherwise(1)
    salted = rows.withColumn(_SALT, pmod(F.hash(*spread_by), n_salts))
    replicated = lookup.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    if n_tasks:
        salted, replicated = (
            df.repartition(n_tasks, *on, _SALT) for df in (salted, replicated)
        )
    # Spark's size estimate ignores the replication, so hint a sort-merge join to avoid a broadcast.
    return salted.join(replicated.hint("merge"), [*on, _SALT], how).drop(_SALT)
