"""Test benchmark matching against a brute-force sliding-window scan and on injected copies."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from foldwise.llm.bit_votes import MAX_VOTES, with_bitwise_majority
from foldwise.llm.decontamination import (
    MatchRule,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    keeps_clashing_columns,
    edge_case_rows,
    uses_python_udf,
    words,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def bitwise_majority(hashes):
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0) > len(hashes)).tobytes())


def shingles(tokens):
    return Counter(tokens[i : i + 5] for i in range(len(tokens) - 4))


def expected_matches(docs, items):
    """Return the best IDF-weighted shingle overlap in any window per matching (doc, item) pair."""
    docs, items = (
        {n: tuple(re.findall(r"\w+", t.lower())) for n, t in x} for x in (docs, items)
    )
    item_frequency = Counter(
        shingle for item in items.values() for shingle in shingles(item)
    )
    best_scores = {}
    for item_id, item in items.items():
        weights = {
            shingle: count
            * math.ceil(1_000 * math.log1p(len(items) / item_frequency[shingle]))
            for shingle, count in shingles(item).items()
        }
        window_size = len(item) + 2 * (len(item) // 10)
        for doc_id, doc in docs.items():
            for start in range(len(doc)):
                window = doc[start : start + window_size]
                similarity = sum(weights.get(s, 0) for s in shingles(window)) / sum(
                    weights.values()
                )
                if similarity >= 0.8:
                    best_scores[doc_id, item_id] = max(
                        similarity, best_scores.get((doc_id, item_id), 0)
                    )
    return best_scores


def test_bitwise_majority_matches_reference(frame):
    rng = random.Random(0)
    votes = [[rng.getrandbits(64) for _ in range(n)] for n in range(MAX_VOTES + 1)]
    rows = [
        (n, np.array(v, np.uint64).view(np.int64).tolist()) for n, v in enumerate(votes)
    ]
    result = with_bitwise_majority(
        frame(rows, "n INT, votes ARRAY<BIGINT>"), "votes", "winner"
    ).collect()
    assert [row.winner % 2**64 for row in sorted(result)] == [
        bitwise_majority(v) for v in votes
    ]


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(max_index_rows=300)], ids=["default", "in_shares"]
)
def test_indexed_search_matches_brute_force(frame, rule):
    rng = random.Random(4)
    template = "which of the following is the best answer".split()
    items = [words(rng, n) for n in (5, 9, 14, 23, 37, 58, 150)]
    items += [template + words(rng, 30) for _ in range(2)]
    texts, exact_pairs = [], set()
    for item_id, item in enumerate(items):
        for prefix_len in range(9):
            exact_pairs.add((len(texts), item_id))
            texts.append(words(rng, prefix_len) + item + words(rng, prefix_len % 3))
        for replacement in ([], ["edit"], ["two", "more"]):
            pos = rng.randrange(len(item))
            texts.append(
                words(rng, 20) + item[:pos] + replacement + item[pos + 1 :] + ["end"]
            )
        texts.append(words(rng, 20) + item[: len(item) // 2] + words(rng, 90))
    docs, items = ([(n, " ".join(t)) for n, t in enumerate(x)] for x in (texts, items))

    matches = find_benchmark_matches(
        frame(docs, DOCS_SCHEMA), frame(items, ITEMS_SCHEMA), rule
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in matches.collect()}
    assert actual == pytest.approx(expected_matches(docs, items))
    assert all(actual[pair] == 1 for pair in exact_pairs)
    assert min(actual.values()) < 1
    assert not uses_python_udf(matches)


@pytest.mark.parametrize("vocabulary_size", [3, 500], ids=["repetitive", "varied"])
def test_finds_truncated_and_edited_copies(frame, vocabulary_size):
    # The items and their perturbed copies are synthetic test data.
    rng = random.Random(8)
    vocab = [f"w{n}" for n in range(vocabulary_size)]
    items, texts = [rng.choices(vocab, k=n) for n in (15, 28, 36, 44, 52, 59)], []
    for item in items * 6:
        pos, truncated_len = (
            rng.randrange(len(item)),
            math.ceil(0.8 * (len(item) - 4)) + 4,
        )
        edits = [
            item[:pos] + ["x"] * n + item[pos + n_deleted :]
            for n, n_deleted in [(3, 0), (3, 3), (5, 5)]
        ]
        fragmented = item[: pos + 4] + ["x"] * len(item) + item[pos:]
        for variant in (
            item[:truncated_len],
            item[-truncated_len:],
            item[:10] * 5,
            fragmented,
            *edits,
        ):
            texts.append(
                rng.choices(vocab, k=rng.randrange(90)) + variant + ["end"] * (pos % 9)
            )
    docs, items = ([(n, " ".join(t)) for n, t in enumerate(x)] for x in (texts, items))

    matches = find_benchmark_matches(
        frame(docs, DOCS_SCHEMA), frame(items, ITEMS_SCHEMA)
    ).collect()
    expected = expected_matches(docs, items)
    assert len(expected) > 100
    assert {(r.doc_id, r.item_id): r.similarity for r in matches} == pytest.approx(
        expected
    )


def test_matching_ignores_case_punctuation_and_whitespace(frame):
    items = frame([(1, "What is the capital city of Öland, and why?")], ITEMS_SCHEMA)
    docs = frame(
        [(7, "Quiz time:WHAT  is the\ncapital-city of ÖLAND and why (ten points)")],
        DOCS_SCHEMA,
    )
    (match,) = find_benchmark_matches(docs, items).collect()
    assert (match.doc_id, match.item_id, match.similarity, match.first_word) == (
        7,
        1,
        1.0,
        3,
    )


@pytest.mark.parametrize(
    ("rule", "trivial"),
    [(MatchRule(), []), (MatchRule(min_short_bytes=0), [(3, 3, 1.0, 1)])],
)
def test_finds_short_and_cjk_items(frame, rule, trivial):
    # The questions are synthetic test data.
    items = [
        "Who wrote Hamlet?",
        "Photosynthesis",
        "中国的首都是哪里",
        "Yes",
        "?!",
        "a b c d e",
    ]
    texts = [
        "Quiz: who WROTE hamlet",
        "photosynthesis",
        "他问中国的首都是哪里呢",
        "Yes, who wrote about Hamlet in 中国的首都?",
        "a b c d e",
    ]
    docs = frame(list(enumerate(texts)), DOCS_SCHEMA)
    items = frame(list(enumerate(items)), ITEMS_SCHEMA)
    matches = find_benchmark_matches(docs, items, rule).collect()
    actual = sorted(
        (row.doc_id, row.item_id, row.similarity, row.first_word) for row in matches
    )
    assert actual == [
        (0, 0, 1.0, 2),
        (1, 1, 1.0, 1),
        (2, 2, 1.0, 3),
        *trivial,
        (4, 5, 1.0, 1),
    ]


def test_finds_long_item_by_full_text_or_passage(frame):
    rng = random.Random(6)
    long_item = words(rng, 20_004)
    filler = words(rng, 30)
    texts = [
        filler + long_item,
        filler + long_item[7_000:8_004] + filler,
        long_item[-1_004:],
        long_item[:300] + filler,
    ]
    docs = frame([(n, " ".join(text)) for n, text in enumerate(texts)], DOCS_SCHEMA)
    matches = find_benchmark_matches(
        docs, frame([(9, " ".join(long_item))], ITEMS_SCHEMA)
    ).collect()
    actual = sorted(
        (row.doc_id, row.item_id, row.similarity, row.first_word) for row in matches
    )
    assert actual == [(0, 9, 1.0, 31), (1, 9, 1.0, 31), (2, 9, 1.0, 1)]


def test_handles_edge_case_rows(frame, odd_docs):
    texts = dict(edge_case_rows())
    shared_passage = " ".join(texts[6].split()[10:40])
    long_doc_suffix = " ".join(texts[-9].split()[-25:])
    item_rows = [
        (1, shared_passage),
        (1, shared_passage),
        (None, long_doc_suffix),
        (2, None),
        (3, ""),
        (4, "One"),
    ]
    flags = flag_contaminated(odd_docs, frame(item_rows, ITEMS_SCHEMA)).collect()
    assert len(flags) == len(edge_case_rows())
    assert Counter((r.doc_id, *r["items"]) for r in flags if r.contaminated) == Counter(
        [(6, 1), (6, 1), (7, 1), (None, 1), (-9,)]
    )
    clean_rows = drop_contaminated(odd_docs, frame(item_rows, ITEMS_SCHEMA)).collect()
    assert Counter(r.doc_id for r in clean_rows) == Counter(
        r.doc_id for r in flags if not r.contaminated
    )
    assert keeps_clashing_columns(clean_rows)


def test_handles_empty_inputs(frame, no_docs):
    rows = [(1, "one two three four five six")]
    assert flag_contaminated(no_docs, frame(rows, ITEMS_SCHEMA)).collect() == []
    assert (
        drop_contaminated(frame(rows, DOCS_SCHEMA), frame([], ITEMS_SCHEMA)).count()
        == 1
    )
