"""Write packed sequences as binary shards in a shuffled training order, and read them back.

A keyed permutation assigns each sequence a slot without sorting or coordination. Each shard holds a
fixed range of slots of ``window`` little-endian token ids each, so a trainer can read the files
sequentially and resume from any step with a single seek.

A completed folder contains ``shard-*.bin``, a Parquet ``index`` and ``manifest.json``, which is
written last. It may be any path or URI accessible to Spark and ``pyarrow.fs`` on every executor.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from foldwise.llm.arrays import group_start_mask, to_list_array, flatten_bytes, mix64
from foldwise.sources.filesystem import absolute_uri, list_names
from foldwise.sources.task_files import resolve_filesystem
from foldwise.workspace import releasing_shuffles

INDEX_SCHEMA = """
    slot BIGINT, sequence_id BIGINT, shard BIGINT, byte_offset BIGINT, n_tokens BIGINT,
    record_crc32 BIGINT, doc_ids ARRAY<BIGINT>
"""

_MANIFEST_FILE = "manifest.json"
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Manifest:
    """Metadata that a reader needs to locate a slot."""

    n_sequences: int
    window: int
    id_type: str
    pad_id: int
    shard_sequences: int
    key: str

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.window * np.dtype(self.id_type).itemsize

    @property
    def n_shards(self) -> int:
        """The number of shard files; only the last may be partially filled."""
        return -(-self.n_sequences // self.shard_sequences)

    def n_slots(self, shard: int) -> int:
        """Return the number of sequences in a shard."""
        return min(
            self.shard_sequences, self.n_sequences - shard * self.shard_sequences
        )


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(size)`` determined by ``key``.

    A Feistel network permutes the range up to the next power of four. Out-of-range results are
    permuted again until in range (cycle-walking), which takes at most four passes on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"numbers must lie in range({size})")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    half_mask = np.uint64(2**half_bits - 1)
    digest = hashlib.blake2b(key.encode(), digest_size=8 * _FEISTEL_ROUNDS).digest()
    slots = indices.astype(np.uint64)
    pending = np.arange(len(slots))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & half_mask
        for round_key in np.frombuffer(digest, "<u8"):
            left, right = right, left ^ (mix64(right + round_key) & half_mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def write_shards(
    segments: DataFrame,
    folder: str,
    key: str,
    *,
    window: int,
    id_type: np.dtype,
    pad_id: int = 0,
    shard_sequences: int = 4_096,
    passes: int = 4,
) -> DataFrame:
    """Write the sequences from ``pack_documents`` to an empty ``folder`` and return their index.

    The index has one row per sequence: ``slot``, ``sequence_id``, ``shard``, ``byte_offset``,
    ``n_tokens`` (excluding padding), ``record_crc32`` (checksum of the slot) and ``doc_ids``.
    Null and duplicate ids are preserved. Empty input produces a manifest and no shards.

    Each shard is built in memory by one task and moved to its final name only when complete. Task
    retries write identical bytes. Slots are written in ``passes`` ranges, so shuffle files hold
    only one range's tokens at a time.
    """
    spark = segments.sparkSession
    folder = absolute_uri(spark, folder)
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    max_id, max_len = segments.agg(
        F.max("sequence_id"), F.max(expr("offset + length"))
    ).first()
    if (max_len or 0) > window:
        raise ValueError(
            f"a sequence of {max_len} tokens does not fit a window of {window}"
        )
    n_sequences = 0 if max_id is None else max_id + 1
    manifest = Manifest(
        n_sequences, window, np.dtype(id_type).str, pad_id, shard_sequences, key
    )

    @arrow_udf("bigint")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permute(sequence_ids.to_numpy(), n_sequences, key))

    # Mark the UDF nondeterministic, or Spark inlines it into each pass's filter and runs it twice.
    slot = assign_slots.asNondeterministic()("sequence_id").alias("slot")
    with_slots = segments.select(
        "sequence_id", "offset", "doc_id", "ids", slot
    ).withColumn("shard", expr(f"slot div {shard_sequences}").cast("int"))
    pass_boundaries = sorted(
        {manifest.n_shards * i // passes for i in range(passes + 1)}
    )
    with releasing_shuffles(spark):
        for start, end in pairwise(pass_boundaries if n_sequences else [0, 1]):
            pass_segments = with_slots.filter(col("shard").between(start, end - 1))
            shards = pass_segments.repartitionById(end - start, "shard").groupBy(
                "shard"
            )
            index = shards.applyInArrow(
                lambda rows: _write_shard(rows, folder, manifest), INDEX_SCHEMA
            )
            index.write.parquet(f"{folder}/index", mode="append")
    _publish(folder, _MANIFEST_FILE, json.dumps(asdict(manifest), indent=2).encode())
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_manifest(folder: str) -> Manifest:
    """Read the manifest from a completed output folder."""
    filesystem, path = resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{path}/{_MANIFEST_FILE}") as stream:
        return Manifest(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded sequences in training order from ``first_slot``. No SparkSession is required.

    Raises ``OSError`` if a shard has the wrong size, since that would misalign all later slots.
    """
    if first_slot < 0:
        raise ValueError("first_slot must not be negative")
    manifest = read_manifest(folder)
    filesystem, path = resolve_filesystem(folder)
    first_shard, n_skipped = divmod(
        min(first_slot, manifest.n_sequences), manifest.shard_sequences
    )
    for shard in range(first_shard, manifest.n_shards):
        name = shard_name(shard)
        expected_bytes = manifest.n_slots(shard) * manifest.stride
        with filesystem.open_input_file(f"{path}/{name}") as file:
            if file.size() != expected_bytes:
                raise OSError(
                    f"{name} has {file.size()} bytes instead of {expected_bytes}"
                )
            file.seek(n_skipped * manifest.stride if shard == first_shard else 0)
            yield from np.frombuffer(file.read(), manifest.id_type).reshape(
                -1, manifest.window
            )


def _write_shard(segments: pa.Table, folder: str, manifest: Manifest) -> pa.Table:
    """Write ``segments`` as one shard and return its index rows."""
    segments = segments.sort_by([("slot", "ascending"), ("offset", "ascending")])
    shard = segments["shard"][0].as_py()
    first_slot = shard * manifest.shard_sequences
    n_slots = manifest.n_slots(shard)
    data, byte_offsets = flatten_bytes(segments["ids"].combine_chunks())
    ids = data.view(manifest.id_type)

    row_offsets = np.append(
        np.flatnonzero(group_start_mask(segments["slot"].to_numpy())), len(segments)
    )
    local_slots = segments["slot"].to_numpy()[row_offsets[:-1]] - first_slot
    n_tokens = np.zeros(n_slots, np.int64)
    n_tokens[local_slots] = np.diff(byte_offsets[row_offsets]) // ids.itemsize
    records = np.full((n_slots, manifest.window), manifest.pad_id, manifest.id_type)
    records[np.arange(manifest.window) < n_tokens[:, None]] = ids
    _publish(folder, shard_name(shard), records)
    return pa.table(
        {
            "slot": first_slot + local_slots,
            "sequence_id": segments["sequence_id"].take(row_offsets[:-1]),
            "shard": np.full(len(local_slots), shard),
            "byte_offset": local_slots * manifest.stride,
            "n_tokens": n_tokens[local_slots],
            "record_crc32": [zlib.crc32(records[slot]) for slot in local_slots],
            "doc_ids": to_list_array(segments["doc_id"].combine_chunks(), row_offsets),
        }
    )


def _publish(folder: str, name: str, content: bytes | np.ndarray) -> None:
    filesystem, path = resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{path}/{name}")
