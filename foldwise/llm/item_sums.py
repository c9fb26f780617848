"""Count text items, such as words or byte n-grams, and sum their values per document.

The value table grows with the corpus and is never collected to the driver. A bounded set of the
most frequent items is broadcast, which resolves most occurrences map-side. The remaining rare items
are resolved with a join, so every sum is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, size, zeroifnull

from foldwise.llm.arrays import to_list_array, split_batches
from foldwise.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_with_key,
    text_or_empty,
)
from foldwise.llm.skew import spread_join
from foldwise.workspace import materialize

_SLICE_BYTES = 2**21
_MAX_BUFFERED_COUNTS = 1_000_000


@dataclass(frozen=True)
class Splitter:
    """A function that splits each text into at least one item, and the SQL type of the items."""

    split: Callable[[pa.Array], pa.ListArray]
    item_type: str


def count_items(docs: DataFrame, splitter: Splitter) -> DataFrame:
    """Return each distinct ``item`` in the texts with its occurrence count ``n``."""
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        partial(_count_batches, splitter=splitter),
        f"item {splitter.item_type}, n BIGINT",
    )
    return partial_counts.groupBy("item").agg(F.sum("n").alias("n"))


def sum_item_values(
    docs: DataFrame,
    splitter: Splitter,
    frequent: DataFrame,
    lookup_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sum the item values of each document.

    Returns ``KEY_COLUMNS``, ``n_items``, ``n_valued`` (items that have a value) and ``total``.

    ``frequent`` is an ``(item, value)`` table that the caller must keep small enough to broadcast.
    ``lookup_values`` takes the occurrences of all other items, in an ``item`` column, and returns
    their ``(item, value)`` table.
    """
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(
        frequent.select("item", "value").toArrow()
    )
    schema = (
        f"{KEY_SCHEMA}, n_items BIGINT, total DOUBLE, rare ARRAY<{splitter.item_type}>"
    )
    partial_sums = materialize(
        select_with_key(docs, text_or_empty())
        .mapInArrow(
            partial(_sum_batches, splitter=splitter, frequent=frequent_broadcast),
            schema,
        )
        .distinct()
    )
    rare_items = partial_sums.select(*KEY_COLUMNS, explode("rare").alias("item"))
    # Sum as decimals so that the result does not depend on row order.
    rare_sums = (
        spread_join(
            rare_items,
            lookup_values(rare_items.select("item")),
            "item",
            spread_by=KEY_COLUMNS,
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            count("*").alias("n"),
            F.sum(col("value").cast("decimal(18, 14)")).alias("rest"),
        )
    )
    return partial_sums.join(rare_sums, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS,
        "n_items",
        (col("n_items") - size("rare") + zeroifnull("n")).alias("n_valued"),
        (col("total") + zeroifnull("rest").cast("double")).alias("total"),
    )


def _count_batches(
    batches: Iterator[pa.RecordBatch], splitter: Splitter
) -> Iterator[pa.RecordBatch]:
    """Accumulate partial item counts, flushing them whenever the buffer exceeds its size limit."""
    items, counts = None, np.empty(0, np.int64)
    for batch in split_batches(batches, _SLICE_BYTES):
        batch_items = splitter.split(batch["text"]).values
        combined = pa.chunked_array(
            [batch_items] if items is None else [items, batch_items]
        )
        encoded = combined.dictionary_encode()
        items = encoded.chunks[-1].dictionary
        indices = encoded.chunks[-1].indices.to_numpy()
        previous_counts = counts
        counts = np.bincount(indices, minlength=len(items))
        counts[: len(previous_counts)] += previous_counts
        if (
            len(items) > _MAX_BUFFERED_COUNTS
            or items.nbytes > 16 * _MAX_BUFFERED_COUNTS
        ):
            yield pa.record_batch({"item": items, "n": counts})
            items, counts = None, counts[:0]
    if items is not None:
        yield pa.record_batch({"item": items, "n": counts})


def _sum_batches(
    batches: Iterator[pa.RecordBatch], splitter: Splitter, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    frequent_items = frequent.value["item"]
    values = np.append(frequent.value["value"].to_numpy(), 0.0)
    for batch in split_batches(batches, _SLICE_BYTES):
        items = splitter.split(batch["text"])
        offsets = items.offsets.to_numpy().astype(np.int64)
        positions = pc.index_in(items.values, frequent_items).fill_null(-1).to_numpy()
        rare_indices = np.flatnonzero(positions < 0)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in KEY_COLUMNS},
                "n_items": np.diff(offsets),
                "total": np.add.reduceat(values[positions], offsets[:-1]),
                "rare": to_list_array(
                    items.values.take(rare_indices),
                    np.searchsorted(rare_indices, offsets),
                ),
            }
        )
