"""Test the keyed permutation and the lossless round trip through binary shards."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from foldwise.llm import jobs
from foldwise.llm.packing import PackingRule, pack_documents
from foldwise.llm.shards import (
    permute,
    read_manifest,
    read_sequences,
    shard_name,
    write_shards,
)
from tests.llm.corpus import DOCS_SCHEMA, random_text


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1_000, 65_537])
def test_permute_is_bijective(size):
    assert np.array_equal(
        np.sort(permute(np.arange(size), size, "key")), np.arange(size)
    )


def test_permute_depends_on_key_and_supports_random_access():
    indices = np.arange(5_000)
    slots_a = permute(indices, 5_000, "one")
    slots_b = permute(indices, 5_000, "other")
    assert np.abs(np.corrcoef([indices, slots_a, slots_b]) - np.eye(3)).max() < 0.05
    assert np.array_equal(
        permute(indices[[4_321, 7]], 5_000, "one"), slots_a[[4_321, 7]]
    )
    assert permute(np.array([10**15 - 1]), 10**15, "one")[0] < 10**15
    with pytest.raises(ValueError):
        permute(np.array([5]), 5, "one")


def assert_round_trip(segments, folder, window, id_type, **options):
    index = write_shards(
        segments, str(folder), "key", window=window, id_type=id_type, **options
    )
    token_bytes = defaultdict(bytes)
    doc_ids = defaultdict(list)
    for segment in segments.orderBy("offset").collect():
        token_bytes[segment.sequence_id] += segment.ids
        doc_ids[segment.sequence_id].append(segment.doc_id)
    entries = sorted(index.collect())
    stride = window * id_type.itemsize
    assert [entry.slot for entry in entries] == list(range(len(token_bytes)))
    slots = permute(
        np.array([entry.sequence_id for entry in entries], int), len(token_bytes), "key"
    )
    assert slots.tolist() == list(range(len(token_bytes)))
    for entry, sequence in zip(entries, read_sequences(str(folder)), strict=True):
        record = (folder / shard_name(entry.shard)).read_bytes()[entry.byte_offset :][
            :stride
        ]
        assert (
            record
            == sequence.tobytes()
            == token_bytes[entry.sequence_id].ljust(stride, b"\0")
        )
        assert entry.n_tokens * id_type.itemsize == len(token_bytes[entry.sequence_id])
        assert entry.record_crc32 == zlib.crc32(record)
        assert entry.doc_ids == doc_ids[entry.sequence_id]


def test_shards_round_trip_and_reads_resume_from_any_slot(frame, vocabulary, tmp_path):
    rng = random.Random(8)
    docs = frame([(n, random_text(rng, 8)) for n in range(40)], DOCS_SCHEMA)
    segments = pack_documents(docs, vocabulary, PackingRule(128))
    folder = tmp_path / "my shards"
    assert_round_trip(
        segments, folder, 128, vocabulary.id_type, shard_sequences=16, passes=3
    )

    manifest = read_manifest(str(folder))
    sequences = np.array(list(read_sequences(str(folder))))
    assert len(list(folder.glob("*shard-*"))) == manifest.n_shards > 3
    for slot in (1, 16, 37, len(sequences) - 1, len(sequences), len(sequences) + 5):
        resumed = np.array(list(read_sequences(str(folder), slot))).reshape(-1, 128)
        assert np.array_equal(resumed, sequences[slot:])
    with pytest.raises(FileExistsError):
        write_shards(
            segments, str(folder), "key", window=128, id_type=vocabulary.id_type
        )
    with pytest.raises(ValueError, match="does not fit"):
        write_shards(
            segments,
            str(tmp_path / "narrow"),
            "key",
            window=8,
            id_type=vocabulary.id_type,
        )

    # Truncate a shard to simulate an interrupted copy.
    (folder / shard_name(1)).write_bytes(
        (folder / shard_name(1)).read_bytes()[: -manifest.stride]
    )
    with pytest.raises(OSError, match="bytes instead of"):
        list(read_sequences(str(folder)))


def test_handles_edge_cases(odd_docs, no_docs, vocabulary, tmp_path):
    for name, docs in {"odd": odd_docs, "none": no_docs}.items():
        segments = pack_documents(docs, vocabulary)
        assert_round_trip(segments, tmp_path / name, 2_048, vocabulary.id_type)
    assert read_manifest(str(tmp_path / "none")).n_shards == 0


def test_job_writes_shards_to_output_directory(spark, data_dir, tmp_path):
    index = sorted(
        jobs.training_shards(spark, data_dir, output=str(tmp_path)).collect()
    )
    checksums = [zlib.crc32(sequence) for sequence in read_sequences(str(tmp_path))]
    assert checksums == [entry.record_crc32 for entry in index]
    n_docs = spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert len({doc_id for entry in index for doc_id in entry.doc_ids}) == n_docs
