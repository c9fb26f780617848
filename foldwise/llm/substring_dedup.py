"""Remove duplicate substrings from a corpus, using suffix arrays built column by column.

The suffix array of a whole corpus would not fit in one task, but it is not needed: only suffixes
with a common prefix of ``min_bytes`` bytes matter, and those have the same anchor.

1. Split texts into overlapping segments by anchor. An anchor that occurs only once in the corpus
   cannot be part of a duplicate, so only segments with shared anchors are kept.
2. Partition and sort these segments by anchor, and process them in collections of bounded size.
   Identical segments are deduplicated before and after the shuffle, keeping the first occurrence.
3. Build each collection's Burrows-Wheeler transform and longest common prefix (LCP) array with
   ``bwt``. In each group of suffixes that share ``min_bytes``, all but the earliest are duplicates.

Hashes are only used for partitioning. Substrings are always compared by their bytes.
"""

from __future__ import annotations

import io
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    isnull,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from foldwise.llm.anchors import Segments, find_segments
from foldwise.llm.arrays import (
    group_start_mask,
    flatten_bytes,
    sizes_to_parent_indices,
    concat_ranges,
    rebatch_by_key,
)
from foldwise.llm.bwt import sort_suffixes, get_suffix_rows
from foldwise.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    bind_once,
    select_with_key,
    text_or_empty,
)
from foldwise.llm.skew import spread_join
from foldwise.sources.filesystem import absolute_uri
from foldwise.workspace import materialize, releasing_shuffles, shared_folder

_ANCHOR_SCHEMA = f"{KEY_SCHEMA}, anchor BIGINT, n INT, repeats BOOLEAN, leads BOOLEAN"
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start BIGINT, end BIGINT"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, anchor BIGINT, content BINARY"
_SPAN_COLUMNS = [*KEY_COLUMNS, "start", "end"]
_SEGMENT_COLUMNS = [*_SPAN_COLUMNS, "anchor", "content"]

_MAX_TEXT_BYTES = 2**31
_ANCHORS_PER_BATCH = 500_000
_SEGMENTS_PER_BATCH = 100_000


@dataclass(frozen=True)
class _Settings:
    min_bytes: int
    collection_size: int
    round_folder: str | None

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Segments]:
        anchor_bytes = max(1, self.min_bytes // 3)
        return find_segments(
            data, offsets, self.min_bytes, anchor_bytes, _ANCHORS_PER_BATCH
        )

    def round_file(self) -> BinaryIO:
        return (
            tempfile.TemporaryFile(dir=self.round_folder)
            if self.round_folder
            else io.BytesIO()
        )


def dedup_substrings(
    docs: DataFrame, min_bytes: int = 100, collection_size: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs earlier.

    An earlier occurrence is in a document with a smaller ``doc_id`` or at a smaller offset in the
    same document. Matches may overlap, never cross documents, and are found in the original input,
    not in the deduplicated text.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the maximal spans, as
    zero-based UTF-8 byte offsets ``start`` and exclusive ``end``) and ``kept``, the remaining
    bytes. A span boundary may split a character, so ``kept`` is binary.

    Null text is treated as empty, and texts are never truncated. Null ids sort last, and texts with
    the same id are ordered by a hash. Rows with the same id and text are treated as one document
    and get the same result.

    ``collection_size``, in segments, limits task memory and does not affect the result. If an
    anchor has more occurrences than that, its segments are split into windows that are partitioned
    individually. Suffix sorting uses anonymous temporary files in the shared folder if it is a
    mounted file system. Other stores cannot rewrite a file, so in-memory buffers are used instead.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession
    shared_uri = urlparse(absolute_uri(spark, shared_folder(spark)))
    temp_dir = shared_uri.path if shared_uri.scheme == "file" else None
    settings = _Settings(min_bytes, collection_size, temp_dir)

    # Both joins use all columns of ``texts`` so that Spark can reuse a single shuffle.
    texts = select_with_key(
        docs, "doc_id", text_or_empty().cast("binary").alias("text")
    )
    segments = _sort_deterministically(
        texts.join(_find_shared_anchors(texts, settings), KEY_COLUMNS)
    ).mapInArrow(partial(_extract_segments, settings=settings), _SEGMENT_SCHEMA)
    partition_key = when(isnull("content"), xxhash64(*_SPAN_COLUMNS)).otherwise(
        coalesce("anchor", xxhash64("content"))
    )
    spans = (
        segments.withColumn("anchor", partition_key)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_find_duplicate_spans, settings=settings), _SPAN_SCHEMA)
    )
    text = col("text")
    return texts.join(_merge_spans(spans), KEY_COLUMNS, "left").select(
        "doc_id",
        octet_length(text).cast("bigint").alias("n_bytes"),
        coalesce("spans", array()).alias("removed"),
        when(isnull("spans"), text)
        .otherwise(bind_once(text, _remove_spans))
        .alias("kept"),
    )


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort partitions so task retries form the same batches, which determine shuffle keys."""
    return texts.sortWithinPartitions(KEY_COLUMNS)


def _find_shared_anchors(texts: DataFrame, settings: _Settings) -> DataFrame:
    """Return each document's ``shared`` anchors and the skewed subset of them, ``crowded``."""
    count_fn = partial(_count_anchors, settings=settings)
    anchor_counts = _sort_deterministically(texts).mapInArrow(count_fn, _ANCHOR_SCHEMA)
    # Only one row per anchor and batch is compared across batches. The rest are already flagged.
    anchor_window = Window.partitionBy("anchor", when(~col("leads"), col("doc_digest")))
    with releasing_shuffles(texts.sparkSession):
        shared_anchors = materialize(
            anchor_counts.withColumn(
                "is_shared", col("repeats") | (count("*").over(anchor_window) > 1)
            )
            .filter("is_shared")
            .select(*KEY_COLUMNS, "anchor", "n")
        )
    skewed_anchors = (
        shared_anchors.groupBy("anchor")
        .agg((F.sum("n") > settings.collection_size).alias("is_crowded"))
        .filter("is_crowded")
    )
    return (
        spread_join(
            shared_anchors.drop("n"),
            skewed_anchors,
            "anchor",
            "left",
            spread_by=KEY_COLUMNS,
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            collect_set("anchor").alias("shared"),
            collect_set(when(col("is_crowded"), col("anchor"))).alias("crowded"),
        )
    )


def _count_anchors(
    batches: Iterator[pa.RecordBatch], settings: _Settings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segments in settings.segments(*flatten_bytes(batch["text"])):
            segments = segments.select(np.argsort(segments.anchor, kind="stable"))
            is_first = group_start_mask(segments.anchor)
            group_starts = np.flatnonzero(
                group_start_mask(segments.anchor, segments.text)
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(segments.text[group_starts])
                        for name in KEY_COLUMNS
                    },
                    "anchor": segments.anchor[group_starts],
                    "n": np.diff(group_starts, append=len(is_first)).astype(np.int32),
                    "repeats": ~(is_first & np.roll(is_first, -1))[group_starts],
                    "leads": is_first[group_starts],
                }
            )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], settings: _Settings
) -> Iterator[pa.RecordBatch]:
    """Yield distinct segments with shared anchors, and duplicates as spans with null content."""
    for batch in batches:
        for segments in _iter_shared_segments(batch, settings):
            distinct, duplicates = _dedup_segments(segments)
            is_skewed = pc.is_in(distinct["anchor"], batch["crowded"].flatten())
            yield from (
                *duplicates.to_batches(),
                *distinct.filter(pc.invert(is_skewed)).to_batches(),
            )
            batch_size = max(1, _SEGMENTS_PER_BATCH // settings.min_bytes)
            for skewed_batch in distinct.filter(is_skewed).to_batches(batch_size):
                for table in _dedup_segments(
                    _explode_windows(skewed_batch, settings.min_bytes)
                ):
                    yield from table.to_batches()


def _iter_shared_segments(
    batch: pa.RecordBatch, settings: _Settings
) -> Iterator[pa.Table]:
    data, offsets = flatten_bytes(batch["text"])
    for segments in settings.segments(data, offsets):
        segments = segments.select(
            np.asarray(pc.is_in(segments.anchor, batch["shared"].flatten()))
        )
        for chunk_start in range(0, len(segments.start), _SEGMENTS_PER_BATCH):
            chunk = segments.select(
                slice(chunk_start, chunk_start + _SEGMENTS_PER_BATCH)
            )
            content = _slice_bytes(
                data, chunk.start, chunk.n_windows + settings.min_bytes - 1
            )
            keys = batch.select(KEY_COLUMNS).take(chunk.text)
            yield _build_segment_table(
                keys, chunk.start - offsets[chunk.text], chunk.anchor, content
            )


def _explode_windows(segments: pa.RecordBatch, min_bytes: int) -> pa.Table:
    """Return one segment per window, with a null anchor so that it is partitioned by content."""
    data, offsets = flatten_bytes(segments["content"])
    n_windows = np.diff(offsets) - min_bytes + 1
    content = _slice_bytes(data, concat_ranges(offsets[:-1], n_windows), min_bytes)
    keys = segments.select(KEY_COLUMNS).take(sizes_to_parent_indices(n_windows))
    starts = concat_ranges(segments["start"].to_numpy(), n_windows)
    return _build_segment_table(
        keys, starts, pa.nulls(len(starts), pa.int64()), content
    )


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> pa.Array:
    ranges = zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
    return pa.array([data[start:end].tobytes() for start, end in ranges], pa.binary())


def _build_segment_table(
    keys: pa.RecordBatch,
    starts: np.ndarray,
    anchors: np.ndarray | pa.Array,
    content: pa.Array,
) -> pa.Table:
    ends = starts + pc.binary_length(content).to_numpy()
    return pa.table([*keys.columns, starts, ends, anchors, content], _SEGMENT_COLUMNS)


def _dedup_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the first segment per content, in corpus order, and the duplicates' merged spans."""
    segments = segments.sort_by([(name, "ascending") for name in _SPAN_COLUMNS])
    segments = segments.filter(
        group_start_mask(*(segments[name].to_numpy() for name in _SPAN_COLUMNS))
    )
    content = segments["content"].combine_chunks()
    first_seen = pc.index_in(content, content, skip_nulls=True).fill_null(-1).to_numpy()
    is_first = first_seen == np.arange(len(content))

    duplicates = segments.filter(~is_first)
    starts = _global_positions(duplicates, "start")
    max_ends = np.maximum.accumulate(_global_positions(duplicates, "end"))
    is_new_span = starts > np.concatenate([[-1], max_ends])[:-1]
    keys = duplicates.select(KEY_COLUMNS).filter(is_new_span)
    spans = [
        starts[is_new_span] % _MAX_TEXT_BYTES,
        max_ends[np.roll(is_new_span, -1)] % _MAX_TEXT_BYTES,
    ]
    null_columns = [pa.nulls(len(keys), dtype) for dtype in (pa.int64(), pa.binary())]
    return segments.filter(is_first), pa.table(
        [*keys.columns, *spans, *null_columns], _SEGMENT_COLUMNS
    )


def _global_positions(segments: pa.Table, column: str) -> np.ndarray:
    """Encode (document, byte offset) as sortable integers. Segments must be in corpus order."""
    doc_ranks = np.cumsum(
        group_start_mask(*(segments[name].to_numpy() for name in KEY_COLUMNS))
    )
    return doc_ranks * _MAX_TEXT_BYTES + segments[column].to_numpy()


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], settings: _Settings
) -> Iterator[pa.RecordBatch]:
    for segments in rebatch_by_key(batches, "anchor", settings.collection_size):
        distinct, duplicates = _dedup_segments(segments)
        yield from duplicates.select(_SPAN_COLUMNS).to_batches()
        # Windows within a segment are distinct, so an anchor with one segment has no duplicates.
        _, anchor_idx, counts = np.unique(
            distinct["anchor"], return_inverse=True, return_counts=True
        )
        if len(collection := distinct.filter(counts[anchor_idx] > 1)):
            yield from _find_duplicate_windows(collection, settings).to_batches()


def _find_duplicate_windows(collection: pa.Table, settings: _Settings) -> pa.Table:
    """Return spans of windows that duplicate an earlier one. Segments must be in corpus order."""
    data, offsets = flatten_bytes(collection["content"].combine_chunks())
    with settings.round_file() as source, settings.round_file() as target:
        suffix_order = sort_suffixes(data, offsets, source, target)

    n_windows = np.diff(offsets) - settings.min_bytes + 1
    group_ids = np.cumsum(suffix_order.lcp < settings.min_bytes, dtype=np.int32)[
        get_suffix_rows(suffix_order, n_windows)
    ]
    positions = concat_ranges(_global_positions(collection, "start"), n_windows)
    min_positions = np.full(group_ids.max() + 1, positions.max())
    np.minimum.at(min_positions, group_ids, positions)
    duplicate_idx = np.flatnonzero(min_positions[group_ids] < positions)

    segment_idx = sizes_to_parent_indices(n_windows)[duplicate_idx]
    starts = positions[duplicate_idx] % _MAX_TEXT_BYTES
    run_starts = np.flatnonzero(
        group_start_mask(segment_idx, duplicate_idx - np.arange(len(duplicate_idx)))
    )
    ends = (
        starts[run_starts]
        + np.diff(run_starts, append=len(duplicate_idx))
        + settings.min_bytes
        - 1
    )
    keys = {
        name: collection[name].take(segment_idx[run_starts]) for name in KEY_COLUMNS
    }
    return pa.table({**keys, "start": starts[run_starts], "end": ends})


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy(*KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(text: Column) -> Column:
    spans = col("spans")
    gaps = zip_with(
        array_prepend(spans["end"].cast("array<int>"), 0),
        array_append(spans["start"].cast("array<int>"), octet_length(text)),
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    # Casts between binary and string preserve the bytes, even if they are not valid UTF-8.
    return array_join(gaps, "").cast("binary")
