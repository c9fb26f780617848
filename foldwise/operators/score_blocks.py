"""Pack scores into sorted blocks, so that a shuffle moves arrays instead of individual scores.

A block holds a subset of one group's distinct scores in ascending order, with the positive and
negative counts for each score.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    percentile_approx,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from foldwise.operators.ordering import SLICE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARRAY_COLUMNS = ["_scores", "_positives", "_negatives"]
_PAYLOAD_FIELDS = [
    ("n_dropped", pa.int64()),
    *((name, pa.binary()) for name in _ARRAY_COLUMNS),
]
_BLOCK_SCHEMA = pa.schema(
    [("_size", pa.int64()), ("_sample", pa.list_(pa.float64())), *_PAYLOAD_FIELDS]
)
_BLOCK_SLICE_SCHEMA = pa.schema([(SLICE, pa.int32()), *_PAYLOAD_FIELDS])
_COUNT_FIELDS = [
    (name, pa.int64()) for name in ("n_positive", "n_negative", "n_dropped")
]
_TOTALS_SCHEMA = pa.schema([*_COUNT_FIELDS, ("_pairs_won", pa.float64())])

_SAMPLES_PER_SLICE = 500

# Large enough to produce long blocks, small enough for a scorer to hold one array per tree.
_SCORING_BATCH_SIZE = 100_000


def pack_scores(scores: DataFrame, by: Sequence[str], size: int) -> DataFrame:
    """Pack ``(*by, is_positive, score)`` rows, ``size`` at a time; null scores count as dropped."""
    sample_step = max(1, size // _SAMPLES_PER_SLICE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, size):
            values, is_positive = (
                chunk["score"].to_numpy(),
                chunk["is_positive"].to_numpy(),
            )
            groups = _row_indices_by_group(chunk.select(by))
            blocks = [
                _pack_block(values[idx], is_positive[idx], sample_step)
                for idx in groups
            ]
            keys = chunk.select(by).take([idx[0] for idx in groups])
            yield from _table_with_keys(keys, blocks, _BLOCK_SCHEMA).to_batches()

    return scores.mapInArrow(
        pack_partition, _schema_with_keys(scores, by, _BLOCK_SCHEMA)
    )


def score_and_pack(
    rows: DataFrame,
    score_fn: Callable[[list[np.ndarray]], Iterable[tuple[dict, np.ndarray]]],
    key_schema: pa.Schema,
    size: int,
) -> DataFrame:
    """Compute scores and pack them like ``pack_scores``, without creating a row per score.

    ``score_fn`` takes the input arrays of a batch of ``(*inputs, label)`` rows and yields each
    group's key, matching ``key_schema``, with one score per row. Scores that are not finite or
    lack a 0 or 1 label count as dropped.
    """
    sample_step = max(1, size // _SAMPLES_PER_SLICE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, min(size, _SCORING_BATCH_SIZE)):
            *inputs, labels = (column.to_numpy() for column in chunk.columns)
            is_positive = labels == 1
            is_labelled = np.isin(labels, (0, 1))
            for key, values in score_fn(inputs):
                masked_scores = np.where(
                    is_labelled & np.isfinite(values), values, np.nan
                )
                block = _pack_block(masked_scores, is_positive, sample_step)
                yield from _table_with_keys(
                    pa.Table.from_pylist([key], key_schema), [block], _BLOCK_SCHEMA
                ).to_batches()

    return rows.mapInArrow(
        pack_partition, from_arrow_schema(pa.schema([*key_schema, *_BLOCK_SCHEMA]))
    )


def slice_blocks(blocks: DataFrame, by: Sequence[str], size: int) -> DataFrame:
    """Range-partition each group's blocks into ascending slices of up to about ``size`` scores."""
    (max_group_size,) = (
        blocks.groupBy(*by)
        .agg(F.sum("_size").alias("_size"))
        .agg(F.max("_size"))
        .first()
    )
    n_slices = math.ceil((max_group_size or 0) / size)
    if n_slices <= 1:
        return blocks.select(*by, lit(0).alias(SLICE), "n_dropped", *_ARRAY_COLUMNS)

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices_by_block = [list(_split_block(block)) for block in batch.to_pylist()]
            block_idx = np.repeat(
                np.arange(len(slices_by_block)), list(map(len, slices_by_block))
            )
            slice_rows = [row for slices in slices_by_block for row in slices]
            yield from _table_with_keys(
                pa.table(batch.select(by).take(block_idx)),
                slice_rows,
                _BLOCK_SLICE_SCHEMA,
            ).to_batches()

    percentiles = [i / n_slices for i in range(1, n_slices)]
    boundaries = (
        blocks.select(struct(*by).alias("_group"), explode("_sample").alias("_score"))
        .groupBy("_group")
        .agg(percentile_approx("_score", percentiles, 100 * n_slices).alias("_cuts"))
    )
    joined = blocks.join(broadcast(boundaries), struct(*by) == col("_group"), "left")
    joined = joined.select(*by, "_cuts", "n_dropped", *_ARRAY_COLUMNS)
    return joined.mapInArrow(
        split_blocks, _schema_with_keys(blocks, by, _BLOCK_SLICE_SCHEMA)
    )


def count_pairs(slices: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts and concordant pairs (``_pairs_won``) per slice; ties count as half."""
    keys = [*by, SLICE]

    def aggregate_slice(table: pa.Table) -> pa.Table:
        unpacked = map(_unpack_block, table.select(_ARRAY_COLUMNS).to_pylist())
        scores, *class_counts = map(np.concatenate, zip(*unpacked))
        _, ranks = np.unique(scores, return_inverse=True)
        positives, negatives = (np.bincount(ranks, counts) for counts in class_counts)
        concordant_pairs = float(
            (positives * (negatives.cumsum() - negatives / 2)).sum()
        )
        n_dropped = sum(table["n_dropped"].to_pylist())
        totals = int(positives.sum()), int(negatives.sum()), n_dropped, concordant_pairs
        return _table_with_keys(
            table.select(keys).slice(0, 1), [totals], _TOTALS_SCHEMA
        )

    return slices.groupBy(*keys).applyInArrow(
        aggregate_slice, _schema_with_keys(slices, keys, _TOTALS_SCHEMA)
    )


def _schema_with_keys(
    rows: DataFrame, keys: Sequence[str], value_schema: pa.Schema
) -> StructType:
    return StructType(
        [*rows.select(*keys).schema, *from_arrow_schema(value_schema)]
    ).toNullable()


def _table_with_keys(
    keys: pa.Table, rows: Sequence[tuple], schema: pa.Schema
) -> pa.Table:
    arrays = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.table([*keys.columns, *arrays], [*keys.column_names, *schema.names])


def _chunk_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= size:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _row_indices_by_group(keys: pa.Table) -> list[np.ndarray]:
    indexed = keys.append_column("_row", pa.array(np.arange(keys.num_rows)))
    groups = indexed.group_by(keys.column_names, use_threads=False).aggregate(
        [("_row", "list")]
    )
    return [indices.values.to_numpy() for indices in groups["_row_list"]]


def _pack_block(values: np.ndarray, is_positive: np.ndarray, sample_step: int) -> tuple:
    has_score = ~np.isnan(values)
    scores, counts = np.unique(values[has_score], return_counts=True)
    ranks = np.searchsorted(scores, np.sort(values[has_score & is_positive]))
    positives = np.bincount(ranks, minlength=len(scores))
    count_dtype = np.min_scalar_type(counts.max(initial=0))
    arrays = (
        scores,
        positives.astype(count_dtype),
        (counts - positives).astype(count_dtype),
    )
    # Start at a hashed offset so that blocks shorter than the step are sampled proportionally.
    sample = scores[
        zlib.crc32(scores[:sample_step].tobytes()) % sample_step :: sample_step
    ]
    return (
        len(scores),
        sample.tolist(),
        int((~has_score).sum()),
        *(a.tobytes() for a in arrays),
    )


def _unpack_block(block: dict) -> list[np.ndarray]:
    scores = np.frombuffer(block["_scores"])
    itemsize = len(block["_positives"]) // len(scores) if len(scores) else 1
    return [
        scores,
        *(np.frombuffer(block[name], f"u{itemsize}") for name in _ARRAY_COLUMNS[1:]),
    ]


def _split_block(block: dict) -> Iterator[tuple]:
    arrays = _unpack_block(block)
    offsets = [0, *np.searchsorted(arrays[0], block["_cuts"] or []), len(arrays[0])]
    for slice_idx, (start, end) in enumerate(pairwise(offsets)):
        n_dropped = 0 if slice_idx else block["n_dropped"]
        if start < end or n_dropped:
            yield slice_idx, n_dropped, *(
                array[start:end].tobytes() for array in arrays
            )
