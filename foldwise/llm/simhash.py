"""Detect near-duplicate documents using SimHash fingerprints and pigeonhole blocking.

Each fingerprint is split into ``max_distance + key_blocks`` blocks. Two fingerprints within Hamming
distance ``max_distance`` match on at least ``key_blocks`` blocks, so they share a bucket for some
combination of that many blocks. The defaults give 35 keys of about 27 bits, which limits random
collisions to a few hundred per key across tens of billions of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from foldwise.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    sizes_to_parent_indices,
    concat_ranges,
    release_memory,
    iter_text_slices,
)
from foldwise.llm.components import EDGE_SCHEMA, find_component_roots, build_star_edges
from foldwise.llm.documents import (
    KEY_COLUMNS,
    select_with_key,
    nest_rows_with_key,
    text_or_empty,
)
from foldwise.llm.skew import spread_join
from foldwise.llm.words import split_lowercase_words
from foldwise.workspace import materialize

_HASH_SEED = 42
_SLICE_BYTES = 2**19
_MAX_BUFFERED_PAIRS = 100_000


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key_blocks: int = 3,
    tile_size: int = 1_024,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``KEY_COLUMNS``, ``doc_id``, ``fingerprint``, ``component_id``
    (the group's smallest ``doc_id``) and ``is_first`` (whether this is the group's first document).

    Null texts and texts with no words have fingerprint zero and are matched normally. Texts are
    never truncated. Rows are matched by text only, never by id, and duplicate rows get the same
    result. Null ids sort last; ``component_id`` is null only if every id in the group is null.

    ``key_blocks`` and ``tile_size`` affect performance only. Fingerprints are deduplicated before
    comparison. Buckets larger than ``tile_size`` are split into tiles compared in separate tasks.
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(select_with_key(docs, "doc_id", fingerprint))
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*KEY_COLUMNS, "doc_id")).alias("first")
        )
    )
    tiles = _build_bucket_tiles(
        deduplicated, _build_block_masks(max_distance, key_blocks), tile_size
    )
    edges = tiles.mapInArrow(
        partial(_find_near_duplicate_edges, max_distance=max_distance), EDGE_SCHEMA
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(
        deduplicated.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    first_docs = members.groupBy("root").agg(F.min("first").alias("first"))
    groups = spread_join(
        members.drop("first"), first_docs, "root", spread_by=["fingerprint"]
    )
    return spread_join(
        fingerprints, groups, "fingerprint", spread_by=KEY_COLUMNS
    ).select(
        *fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        (col("first").dropFields("doc_id") == struct(*KEY_COLUMNS)).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate group, preserving all columns."""
    first_docs = group_near_duplicates(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    deduplicated = (
        nest_rows_with_key(docs)
        .dropDuplicates(KEY_COLUMNS)
        .join(first_docs.select(KEY_COLUMNS).distinct(), KEY_COLUMNS)
    )
    return deduplicated.select("row.*")


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a non-null text's SimHash: the bitwise majority of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms one shingle.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts, _SLICE_BYTES)
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(texts[s], shingle_words) for s in slices]
            )
        )

    return simhash_udf(text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_lowercase_words(texts)
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    starts = concat_ranges(words.offsets.to_numpy()[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)

    # Append a space to every word so that each shingle is a contiguous slice of one buffer.
    data, offsets = flatten_bytes(pc.binary_join_element_wise(words.values, b"", b" "))
    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist(), strict=True)
    hashes = np.fromiter((digest(buffer[a:b], _HASH_SEED) for a, b in spans), np.uint64)

    nonempty = np.flatnonzero(n_shingles)
    hash_offsets = sizes_to_offsets(n_shingles)[nonempty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, hash_offsets)
        fingerprints[nonempty[2 * bit_counts > n_shingles[nonempty]]] |= np.uint64(
            1 << bit
        )
    return fingerprints.view(np.int64)


def _build_block_masks(max_distance: int, key_blocks: int) -> list[int]:
    n_blocks = max_distance + key_blocks
    if max_distance < 0 or key_blocks < 1 or n_blocks > 64:
        raise ValueError(
            "need max_distance >= 0, key_blocks >= 1 and at most 64 blocks in all"
        )
    bit_offsets = [64 * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bit_offsets)]
    key_masks = [sum(subset) for subset in combinations(block_masks, key_blocks)]
    return np.array(key_masks, np.uint64).view(np.int64).tolist()


def _build_bucket_tiles(
    fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Split buckets into bounded-size tiles so that any two fingerprints in a bucket share a tile.

    Tiles are sorted within partitions, so task retries see the same batches and emit the same edges.
    """
    keys = [xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    entries = fingerprints.select("fingerprint", explode(array(*keys)).alias("bucket"))
    candidate_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    n_splits = ceil(col("count") / tile_size)
    return (
        spread_join(entries, candidate_buckets, "bucket", spread_by=["fingerprint"])
        .withColumn("own", pmod(xxhash64("fingerprint"), n_splits))
        .withColumn("other", explode(sequence(lit(0), n_splits - 1)))
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
        .groupBy("bucket", "low", "high")
        .agg(collect_list("fingerprint").alias("members"))
        .sortWithinPartitions("bucket", "low", "high")
        .select("members")
    )


def _find_near_duplicate_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within tiles and emit only a spanning forest of matching pairs."""
    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        tile_sizes = np.diff(batch["members"].offsets)
        tile_end = sizes_to_offsets(tile_sizes)[1:][sizes_to_parent_indices(tile_sizes)]
        pairs, n_pairs = [np.empty((2, 0), np.int64)], 0
        indices = np.arange(len(fingerprints))
        for shift in range(1, tile_sizes.max()):
            indices = indices[indices + shift < tile_end[indices]]
            diff_bits = (fingerprints[indices] ^ fingerprints[indices + shift]).view(
                np.uint64
            )
            matches = indices[np.bitwise_count(diff_bits) <= max_distance]
            pairs.append(
                np.stack([fingerprints[matches], fingerprints[matches + shift]])
            )
            n_pairs += len(matches)
            if n_pairs > _MAX_BUFFERED_PAIRS:
                pairs = [np.stack(build_star_edges(*np.hstack(pairs)))]
                n_pairs = 0
        yield pa.record_batch(
            list(build_star_edges(*np.hstack(pairs))), names=["node", "parent"]
        )
    release_memory()
