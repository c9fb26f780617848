"""Test byte-level PPM scores against a reference implementation and unigram scores against SQL."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from foldwise.llm import jobs
from foldwise.llm.documents import KEY_COLUMNS, select_with_key
from foldwise.llm.jobs_sql import WORD_MODEL_SCORES_SQL
from foldwise.llm.ppm import score_ppm, train_ppm
from foldwise.llm.unigram import score_unigrams
from tests.llm.corpus import DOCS_SCHEMA, edge_case_rows, random_text
from tests.support import assert_same_rows, run_sql

END_SYMBOL = 256


def context_symbol_pairs(text, order):
    symbols = [END_SYMBOL] * order + list((text or "").encode().lower()) + [END_SYMBOL]
    return [
        (tuple(symbols[i - order : i]), symbols[i]) for i in range(order, len(symbols))
    ]


def build_reference_scorer(train_texts, order):
    counts_by_context = defaultdict(Counter)
    for text in train_texts:
        for context, symbol in context_symbol_pairs(text, order):
            for backoff in range(order + 1):
                counts_by_context[context[backoff:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            if counts := counts_by_context[context[backoff:]]:
                total = len(counts) + sum(
                    n for candidate, n in counts.items() if candidate not in excluded
                )
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (END_SYMBOL + 1 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*pair)) for pair in context_symbol_pairs(text, order)
    )


def scores_by_text(docs, scores):
    return {
        row.text: row
        for row in select_with_key(docs, "text").join(scores, KEY_COLUMNS).collect()
    }


def assert_matches_reference_scores(docs, train_docs, order, **settings):
    reference_scorer = build_reference_scorer(
        [row.text for row in train_docs.collect()], order
    )
    scores = scores_by_text(
        docs, score_ppm(docs, train_ppm(train_docs, order), **settings)
    )
    expected = {row.text: reference_scorer(row.text) for row in docs.collect()}
    assert {text: row.score for text, row in scores.items()} == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize(
    ("order", "broadcast"), [(4, 10**6), (4, 50), (0, 0), (1, 30), (6, 500)]
)
def test_ppm_scores_match_reference(frame, order, broadcast):
    rng = random.Random(order)
    rows = [(n, random_text(rng, 4)) for n in range(40)] + [
        (40, "Never seen: QXJ 😀"),
        (41, ""),
    ]
    docs = frame(rows, DOCS_SCHEMA)
    assert_matches_reference_scores(
        docs, docs.filter("doc_id < 30"), order, max_broadcast_grams=broadcast
    )


def test_ppm_scoring_handles_edge_case_rows(odd_docs, no_docs):
    assert_matches_reference_scores(
        odd_docs, odd_docs.filter("doc_id IS NULL OR doc_id > 5"), 4
    )
    assert_matches_reference_scores(odd_docs, no_docs, 4)
    assert score_ppm(no_docs, train_ppm(no_docs)).collect() == []


@pytest.mark.parametrize("broadcast", [10**6, 20])
def test_unigram_scoring_handles_edge_case_rows(odd_docs, no_docs, broadcast):
    tokens_by_text = {
        text: [*(text or "").encode().lower().split(), None]
        for _, text in edge_case_rows()
    }
    counts = Counter(
        t
        for doc_id, text in edge_case_rows()
        if doc_id != -9
        for t in tokens_by_text[text]
    )
    train_docs = odd_docs.filter("doc_id IS NULL OR doc_id != -9")
    scores = scores_by_text(odd_docs, score_unigrams(odd_docs, train_docs, broadcast))
    for text, tokens in tokens_by_text.items():
        row, n = scores[text], counts.total()
        assert (row.n_tokens, row.train_tokens) == (len(tokens), n)
        assert row.n_known == sum(token in counts for token in tokens)
        expected = sum(
            math.log10((counts[token] + 1) / (n + len(counts) + 1)) for token in tokens
        )
        assert row.base_score == pytest.approx(expected)
    assert score_unigrams(no_docs, no_docs, broadcast).collect() == []


def test_job_matches_sql_and_compresses_held_out_texts(spark, data_dir):
    result = jobs.language_model_scores(spark, data_dir).toArrow()
    expected = run_sql(WORD_MODEL_SCORES_SQL, data_dir)
    assert_same_rows(result.select(expected.column_names), expected)
    held_out_bits = [
        row["bits_per_symbol"] for row in result.to_pylist() if row["held_out"]
    ]
    assert 1 < mean(held_out_bits) < 4
