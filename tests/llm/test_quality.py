"""Test text statistics against a brute-force reference and quality models on held-out labels."""

import random
import re
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull

from foldwise.llm import jobs
from foldwise.llm.documents import WORD_PATTERN
from foldwise.llm.jobs_sql import FIXED_QUALITY_CHECKS_SQL
from foldwise.llm.labelled import sample_labelled_docs
from foldwise.llm.quality_model import (
    fit_additive_model,
    fit_quality_model,
    score_quality,
)
from foldwise.llm.quality_rules import (
    Condition,
    DecisionList,
    apply_rules,
    fit_decision_list,
    learn_rules,
)
from foldwise.llm.text_statistics import FEATURES
from foldwise.sources.datasets import load
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    keeps_clashing_columns,
    edge_case_rows,
    uses_python_udf,
)
from tests.support import assert_same_rows, run_sql

EDGE_CASE_LABELS = [
    (1, 0),
    (2, 0),
    (3, 0),
    (4, None),
    (5, 7),
    (6, 1),
    (6, 1),
    (7, 1),
    (7, 0),
]
EDGE_CASE_LABELS += [(8, 1), (-9, 1), (None, 1), (99, 0)]


def reference_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_statistics_match_brute_force(frame):
    rng = random.Random(9)
    parts = ["a ", "a ", "a ", "b#\n", "É😀\t", "\n", "a\r\n"]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randrange(120)))) for n in range(10, 150)
    ]
    rows += edge_case_rows()
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    result = apply_rules(frame(rows, DOCS_SCHEMA), DecisionList(()))
    assert Counter(map(tuple, result.select(columns).collect())) == Counter(
        (doc_id, *reference_counts(text or "")) for doc_id, text in rows
    )


def test_decision_list_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.random((6_000, len(FEATURES)))
    is_bad = (features[:, 3] > 0.8) | ((features[:, 0] <= 0.3) & (features[:, 5] > 0.6))
    rules = fit_decision_list(features, is_bad ^ (rng.random(6_000) < 0.01)).rules
    assert [
        {(c.feature, c.above, round(c.threshold, 1)) for c in rule}
        for rule in rules[:2]
    ] == [
        {("symbols_per_word", True, 0.8)},
        {("words", False, 0.3), ("capital_share", True, 0.6)},
    ]
    assert len(rules) <= 4


def test_reports_first_matching_rule(frame):
    uppercase_rule = (
        Condition("capital_share", True, 0.5),
        Condition("words", False, 3),
    )
    rules = DecisionList((uppercase_rule, (Condition("symbols_per_word", True, 0.4),)))
    docs = frame(
        [(1, "BUY# NOW#"), (2, "buy# now#"), (3, "BUY IT ALL NOW"), (4, "hi")],
        DOCS_SCHEMA,
    )
    assert sorted(
        apply_rules(docs, rules, 2).select("doc_id", "rule", "kept").collect()
    ) == [
        (1, "capital_share > 0.5 and words <= 3", False),
        (2, "symbols_per_word > 0.4", False),
        (3, None, True),
        (4, None, False),
    ]


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(1).random((6_000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 2] > 0.5)) & (features[:, 1] > 0.1)

    def fit_and_evaluate(n_pairs):
        model = fit_additive_model(features[:4_000], labels[:4_000], n_pairs)
        return (
            model,
            ((model.probabilities(features[4_000:]) >= 0.5) == labels[4_000:]).mean(),
        )

    (_, baseline_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert model.terms[-1].features == (0, 2)
    assert baseline_accuracy < 0.65 and pairwise_accuracy > 0.95


def test_sample_is_bounded_deterministic_and_skips_invalid_labels(frame, odd_docs):
    docs = frame([(n, str(n)) for n in range(2_000)], DOCS_SCHEMA)
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("label"))
    sample = sorted(sample_labelled_docs(docs, labels, 50).collect())
    assert len(sample) == 50
    assert sample == sorted(
        sample_labelled_docs(docs, labels.repartition(5), 50).collect()
    )
    edge_case_sample = sample_labelled_docs(
        odd_docs, frame(EDGE_CASE_LABELS, LABELS_SCHEMA), 50
    ).collect()
    assert Counter(row.label for row in edge_case_sample) == {0: 3, 1: 3}


def test_classifier_handles_edge_cases(frame, odd_docs, no_docs):
    scored = score_quality(
        odd_docs, fit_quality_model(odd_docs, frame(EDGE_CASE_LABELS, LABELS_SCHEMA))
    )
    rows = scored.collect()
    scores = {row.row.doc_id: row.score for row in rows}
    assert len(rows) == len(edge_case_rows()) and keeps_clashing_columns(
        [row.row for row in rows]
    )
    assert 0 < scores[1] == scores[2] < 0.5 < scores[7] < 1
    untrained = fit_quality_model(no_docs, frame([], LABELS_SCHEMA))
    assert {row.score for row in score_quality(odd_docs, untrained).collect()} == {0.5}
    assert score_quality(no_docs, untrained).collect() == []


def test_rules_handle_edge_cases(frame, odd_docs, no_docs):
    verdicts = apply_rules(
        odd_docs, learn_rules(odd_docs, frame(EDGE_CASE_LABELS, LABELS_SCHEMA))
    ).collect()
    by_id = {row.doc_id: row for row in verdicts}
    assert len(verdicts) == len(edge_case_rows())
    assert by_id[1].rule and not by_id[1].kept and by_id[7].kept and by_id[-9].kept
    untrained = learn_rules(no_docs, frame([], LABELS_SCHEMA))
    assert untrained.rules == () and apply_rules(no_docs, untrained).collect() == []


def recalls(predictions, spark, data_dir):
    """Return the recall for good and bad documents, in that order, on held-out labels."""
    training_labels = jobs.load_training_labels(spark, data_dir, "quality")
    held_out_labels = load(spark, data_dir, "labels").join(
        training_labels, "doc_id", "left_anti"
    )
    rows = (
        predictions.toDF("doc_id", "verdict").join(held_out_labels, "doc_id").collect()
    )
    return [
        mean(r.verdict == label for r in rows if r.quality == label) for label in (1, 0)
    ]


def test_classifier_has_high_recall_on_held_out_labels(spark, larger_data_dir):
    scores = jobs.quality_scores(spark, larger_data_dir).filter("held_out")
    recall_good, recall_bad = recalls(
        scores.select("doc_id", "predicted"), spark, larger_data_dir
    )
    assert recall_good > 0.98 and recall_bad > 0.9


def test_rules_have_high_recall_and_fixed_checks_match_sql(spark, larger_data_dir):
    verdicts = jobs.quality_rule_verdicts(spark, larger_data_dir)
    recall_good, recall_bad = recalls(
        verdicts.select("doc_id", isnull("rule")), spark, larger_data_dir
    )
    assert recall_good > 0.98 and recall_bad > 0.9
    expected = run_sql(FIXED_QUALITY_CHECKS_SQL, larger_data_dir)
    assert_same_rows(verdicts.select(expected.column_names).toArrow(), expected)
    assert not uses_python_udf(verdicts)


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_scores_depend_only_on_text_and_training_labels(spark, data_dir, tmp_path, job):
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - {0}, {0}) AS {0}"
    flipped = labels.selectExpr(
        "doc_id", flip_expr.format("quality"), flip_expr.format("toxic")
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(
        job(spark, data_dir).collect()
    )
