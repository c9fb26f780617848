"""Test tokenization and cut selection against reference implementations, and packing round trips."""

import os
import random
import zlib
from functools import cache
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from foldwise.llm import jobs
from foldwise.llm.packing import PackingRule, choose_cuts, pack_documents
from foldwise.llm.tokens import Vocabulary
from foldwise.sources.datasets import load
from tests.llm.corpus import DOCS_SCHEMA, in_corpus_order, random_text


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def in_sequence_order(segments):
    return sorted(
        segments.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )


def assert_round_trip(docs, vocabulary, rule):
    segments = in_sequence_order(pack_documents(docs, vocabulary, rule))
    rows = in_corpus_order(docs)
    expected = [
        (doc_id, len(ids) + 1, pos, token)
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(vocabulary, [t for _, t in rows]), strict=True
        )
        for pos, token in enumerate([*ids, vocabulary.end_id])
    ]
    assert expected == [
        (segment.doc_id, segment.doc_tokens, pos, token)
        for segment in segments
        for pos, token in enumerate(
            np.frombuffer(segment.ids, vocabulary.id_type), segment.start
        )
    ]
    for expected_id, (sequence_id, group) in enumerate(
        groupby(segments, lambda s: s.sequence_id)
    ):
        offset = 0
        for segment in group:
            assert segment.offset == offset and segment.length > 0
            offset += segment.length
        assert sequence_id == expected_id and offset <= rule.window
    return segments


def test_encodes_over_a_million_consecutive_whitespace_characters(vocabulary):
    texts = ["before", "one" + " \n" * 550_000 + "two words", "after"]
    assert vocabulary.encoder()(pa.array(texts)).to_pylist() == reference_token_ids(
        vocabulary, texts
    )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(file):
    vocabulary = Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file), 1
    )
    assert bool(vocabulary.ranks) == file.startswith("byte")
    rng = random.Random(5)
    encode = vocabulary.encoder()
    base_alphabet = [
        *"    \n\t\r\x00\x1c\x85\xa0\u2003\u2028'.!a1é«",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    alphabets = [
        base_alphabet,
        [*base_alphabet, "\u3000", "😀"],
        [*base_alphabet, *map(chr, range(0x500))],
    ]
    for batch_size, alphabet in product((0, 1, 600), alphabets):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(25)))
            for _ in range(batch_size)
        ]
        assert encode(pa.array(texts, pa.string())).to_pylist() == reference_token_ids(
            vocabulary, texts
        )


@pytest.mark.parametrize("seed", range(20))
def test_choose_cuts_minimizes_total_cost(seed):
    rng, window = random.Random(seed), 20
    positions = np.cumsum([0] + [rng.randint(1, 12) for _ in range(60)]).tolist()
    penalties = {pos: rng.choice([0, 3, 3, 25]) for pos in positions}

    def step_cost(start, end):
        return window - (end - start) + penalties[end]

    @cache
    def min_cost(end):
        starts = [start for start in positions if 0 < end - start <= window]
        return min(
            (min_cost(start) + step_cost(start, end) for start in starts), default=0
        )

    cuts = choose_cuts(positions, list(penalties.values()), window)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= window
    assert sum(step_cost(*step) for step in pairwise(cuts)) == min_cost(positions[-1])


def test_splits_at_sentence_boundaries_regardless_of_partitioning(
    frame, vocabulary, many_slices
):
    rng = random.Random(6)
    docs = frame(
        [(n * 10**15, random_text(rng, rng.randint(1, 150))) for n in range(60)],
        DOCS_SCHEMA,
    )
    rule = PackingRule(window=4_096, block_tokens=40_000)
    segments = assert_round_trip(docs, vocabulary, rule)
    assert segments == in_sequence_order(
        pack_documents(docs.repartition(5), vocabulary, rule)
    )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    truncated = [
        segment.ids
        for segment in segments
        if segment.start + segment.length < segment.doc_tokens
    ]
    last_chars = {
        tokenizer.decode(np.frombuffer(ids, vocabulary.id_type))[-1]
        for ids in truncated
    }
    assert last_chars and last_chars <= {".", "\n"}


def test_packs_text_without_sentence_boundaries(frame, vocabulary):
    assert_round_trip(
        frame([(1, "word " * 500), (2, "x")], DOCS_SCHEMA), vocabulary, PackingRule(64)
    )


def test_handles_edge_case_rows(odd_docs, no_docs, vocabulary):
    assert_round_trip(odd_docs, vocabulary, PackingRule())
    assert pack_documents(no_docs, vocabulary).collect() == []


def test_job_checksums_segments_and_limits_padding(spark, larger_data_dir, vocabulary):
    texts = dict(
        load(spark, larger_data_dir, "documents").select("doc_id", "text").collect()
    )
    ids_by_doc = dict(
        zip(texts, reference_token_ids(vocabulary, texts.values()), strict=True)
    )
    segments = in_sequence_order(jobs.sequence_packing(spark, larger_data_dir))
    for segment in segments:
        token_ids = np.array([*ids_by_doc[segment.doc_id], 1], "<u4")[
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(token_ids)
    n_tokens = sum(segment.length for segment in segments)
    assert n_tokens == sum(len(token_ids) + 1 for token_ids in ids_by_doc.values())
    assert n_tokens / (2_048 * (segments[-1].sequence_id + 1)) > 0.98
