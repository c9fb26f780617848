"""Test sentence-level toxicity scores learned from document labels, using made-up toxic terms."""

import math
import random
from collections import Counter

import pytest

from foldwise.llm import jobs
from foldwise.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from foldwise.sources.datasets import load
from tests.llm.corpus import DOCS_SCHEMA, LABELS_SCHEMA, edge_case_rows, random_sentence


def test_document_score_is_noisy_or_of_sentence_scores(frame):
    model = ToxicityModel(-4.0, {"zork": 5.0, "blég*": 2.0})
    text = "Café 3.5 first. You «ZORK», zork BLÉGS!\n\n...\nbléggy end"
    (row,) = score_toxicity(frame([(1, text)], DOCS_SCHEMA), model).collect()
    probs = [1 / (1 + math.exp(-log_odds)) for log_odds in (3, -2)]
    assert row.n_sentences == 3
    assert row.score == pytest.approx(1 - math.prod(1 - prob for prob in probs))
    assert row.offending == [(17, "You «ZORK», zork BLÉGS!\n", pytest.approx(probs[0]))]


def test_locates_toxic_sentences_from_document_labels(frame):
    rng = random.Random(10)
    rows = []
    toxic_by_doc = {}
    for doc_id in range(600):
        sentences = [random_sentence(rng) for _ in range(rng.choice([2, 8, 40]))]
        if doc_id % 5 == 0:
            i = rng.randrange(len(sentences))
            toxic_term = rng.choice(["zork", "blegs", "quux"])
            toxic_by_doc[doc_id] = sentences[i] = sentences[i].replace(
                " ", f" {toxic_term} ", 1
            )
        rows.append((doc_id, " ".join(sentences)))
    rows.append((600, " ".join(random_sentence(rng) for _ in range(3_000))))
    docs = frame(rows, DOCS_SCHEMA)
    model = fit_toxicity_model(
        docs, frame([(n, int(n in toxic_by_doc)) for n in range(400)], LABELS_SCHEMA)
    )
    for row in score_toxicity(docs.filter("doc_id >= 400"), model).collect():
        assert (row.score >= jobs.MIN_TOXICITY) == (row.doc_id in toxic_by_doc)
        flagged = [sentence.text.strip() for sentence in row.offending]
        assert flagged == (
            [toxic_by_doc[row.doc_id]] if row.doc_id in toxic_by_doc else []
        )


def test_handles_edge_cases(frame, odd_docs, no_docs):
    labels = frame(
        [(1, 1), (2, 0), (4, None), (6, 1), (6, 1), (8, 0), (None, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    rows = score_toxicity(odd_docs, fit_toxicity_model(odd_docs, labels)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if row.doc_id in (1, 2, 3)} == {0}
    untrained = fit_toxicity_model(no_docs, frame([], LABELS_SCHEMA))
    assert (
        max(row.score for row in score_toxicity(odd_docs, untrained).collect()) < 1e-6
    )
    assert score_toxicity(no_docs, untrained).collect() == []


def test_job_is_accurate_on_held_out_labels(spark, larger_data_dir):
    scores = jobs.toxicity_scores(spark, larger_data_dir).filter("held_out")
    rows = scores.join(load(spark, larger_data_dir, "labels"), "doc_id").collect()
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
