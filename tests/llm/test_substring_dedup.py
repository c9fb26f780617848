"""Test column-wise suffix sorting and substring deduplication against brute-force references."""

import hashlib
import io
import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest

from foldwise.llm import bwt, jobs
from foldwise.llm.arrays import sizes_to_offsets
from foldwise.llm.substring_dedup import dedup_substrings
from foldwise.sources.datasets import load
from tests.llm.corpus import DOCS_SCHEMA, in_corpus_order, random_text


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\x01\xff", bytes(range(256))])
@pytest.mark.parametrize(
    ("longest", "block"), [(1, 5), (12, 7), (40, 10_000), (300, 500)]
)
def test_sort_suffixes_matches_naive_sort(monkeypatch, alphabet, longest, block):
    monkeypatch.setattr(bwt, "_BLOCK_SUFFIXES", block)
    rng = random.Random(longest)
    strings = [
        bytes(rng.choices(alphabet, k=rng.randint(1, longest))) for _ in range(25)
    ]
    lengths = np.array([len(string) for string in strings])
    data = np.frombuffer(b"".join(strings), np.uint8)
    order = bwt.sort_suffixes(
        data, sizes_to_offsets(lengths), io.BytesIO(), io.BytesIO()
    )

    positions = [(string, i) for string in strings for i in range(len(string))]
    suffixes = [b""] * len(order.bwt)
    for row, (string, i) in zip(
        bwt.get_suffix_rows(order, lengths), positions, strict=True
    ):
        suffixes[row] = string[i:]
        assert i == 0 or order.bwt[row] == string[i - 1]
    assert suffixes == sorted(
        [b""] * len(strings) + [string[i:] for string, i in positions]
    )
    assert order.lcp[1:].tolist() == [
        len(commonprefix(pair)) for pair in pairwise(suffixes)
    ]


def expected_results(docs, min_bytes=100):
    rows = in_corpus_order(docs)
    seen = set()
    results = {}
    for doc_id, text in dict.fromkeys(rows):
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                is_removed[start : start + min_bytes] = b"\x01" * min_bytes
            seen.add(data[start : start + min_bytes])
        runs = groupby(range(len(data)), is_removed.__getitem__)
        spans = [list(run) for removed, run in runs if removed]
        deduped = bytes(
            byte for byte, removed in zip(data, is_removed, strict=True) if not removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            tuple((s[0], s[-1] + 1) for s in spans),
            deduped,
        )
    return Counter(results[row] for row in rows)


def actual_results(docs, **settings):
    rows = dedup_substrings(docs, **settings).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


@pytest.mark.parametrize(
    ("min_bytes", "collection_size"), [(1, 20_000), (9, 20_000), (9, 15), (14, 200)]
)
def test_deduplicates_random_small_alphabet_text(
    frame, many_slices, min_bytes, collection_size
):
    rng = random.Random(min_bytes)
    rows = [(n, "".join(rng.choices("abé", k=rng.randrange(150)))) for n in range(80)]
    docs = frame(rows, DOCS_SCHEMA).repartition(3)
    actual = actual_results(docs, min_bytes=min_bytes, collection_size=collection_size)
    assert actual == expected_results(docs, min_bytes)


@pytest.mark.parametrize("collection_size", [20_000, 20], ids=["whole", "crowded"])
def test_deduplicates_shared_passages_and_periodic_text(frame, collection_size):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh ", k=300))
    rows = [
        (n, f"{random_text(rng, 3)}{n}{passage[: 60 + n]}{n}{random_text(rng, 3)}")
        for n in range(90)
    ]
    rows += [(100, "a" * 70_000), (101, "ab " * 500), (102, "a" * 100), (103, "a" * 99)]
    # These adjacent documents reach the minimum match length only when concatenated.
    rows += [(104, passage[:70]), (105, passage[70:140])]
    docs = frame(rows, DOCS_SCHEMA)
    assert actual_results(docs, collection_size=collection_size) == expected_results(
        docs
    )


def test_handles_edge_cases(odd_docs, no_docs):
    assert actual_results(odd_docs) == expected_results(odd_docs)
    assert dedup_substrings(no_docs).collect() == []


def test_job_matches_reference_on_sample_data(spark, data_dir):
    result = jobs.suffix_array_dedup(spark, data_dir)
    assert sorted(map(tuple, result.collect())) == sorted(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in expected_results(
            load(spark, data_dir, "documents")
        )
    )
