"""Sentence-level toxicity scoring from document labels, using multiple-instance learning.

A sentence's toxicity probability is a logistic function of its terms, and a document is toxic
unless all its sentences are clean (noisy-OR). Maximising the likelihood of the document labels
therefore trains a sentence classifier without any sentence labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, log, make_valid_utf8, xxhash64

from foldwise.llm.arrays import (
    group_start_mask,
    to_list_array,
    sizes_to_parent_indices,
    sigmoid,
    split_batches,
)
from foldwise.llm.documents import text_or_empty
from foldwise.llm.labelled import MAX_EXAMPLES, sample_labelled_docs
from foldwise.llm.sentences import Sentences, split_sentences
from foldwise.workspace import stored_for_block

_SCORE_SCHEMA = """
    doc_id BIGINT, score DOUBLE, n_sentences BIGINT,
    offending ARRAY<STRUCT<start: BIGINT, text: STRING, score: DOUBLE>>
"""
_BAG_SCHEMA = "label INT, sentences ARRAY<ARRAY<INT>>"

_SLICE_BYTES = 2**21
_STEPS = 400
_LEARNING_RATE = 0.2
# Fraction of terms dropped per step, so one toxic term cannot explain away a document's others.
_DROPOUT = 0.2
# Probability of a toxic label that no sentence explains, so noise need not be attributed to a term.
_LABEL_NOISE = 0.005
# Minimum odds ratio of a toxic label for a term to be a candidate feature.
_MIN_ODDS_RATIO = 3.0
# The evidence (toxic document count * log odds ratio) at which a term's penalty is ``sparsity``.
_REFERENCE_EVIDENCE = 10.0
# Fixed intercept of the sentence log-odds.
_BIAS = -9.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model of sentence log-odds: ``bias`` plus the ``weights`` of its distinct terms.

    A sentence with no known terms is clean, so length alone never makes a text toxic.
    """

    bias: float
    weights: dict[str, float]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 20_000,
    sparsity: float = 1.0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` whole documents, where ``label`` 1 means toxic.

    Spark selects the ``max_terms`` terms most associated with toxic documents and filters each
    sentence to those terms; only these short lists are collected to the driver. Weights are
    non-negative, so polite words cannot offset toxic ones. ``sparsity`` scales the L1 penalty,
    which is lower for more strongly associated terms. Duplicate texts count once.

    See ``sample_labelled_docs`` for label edge cases. With no toxic examples, every text scores 0.
    """
    sample = sample_labelled_docs(docs, labels, max_examples)
    texts = sample.select(make_valid_utf8("text").alias("text"), "label").distinct()
    with stored_for_block(texts) as examples:
        n_examples, n_toxic = examples.agg(count("*"), F.sum("label")).first()
        if not n_toxic:
            return ToxicityModel(_BIAS, {})
        terms, evidence = _select_toxic_terms(
            examples, n_toxic, n_examples - n_toxic, max_terms
        )
        bags = examples.mapInArrow(partial(_build_bags, terms=terms), _BAG_SCHEMA)
        bag_table = (
            bags.withColumn("order", xxhash64(*bags.columns)).toArrow().sort_by("order")
        )
    weights = _maximise_likelihood(
        bag_table, sparsity * (_REFERENCE_EVIDENCE / evidence) ** 2
    )
    term_weights = zip(terms.to_pylist(), weights.tolist(), strict=True)
    return ToxicityModel(
        _BIAS, {term: weight for term, weight in term_weights if weight}
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Score every row and locate its offending sentences, without a shuffle.

    Returns ``doc_id``, ``score`` (0 to 1), ``n_sentences`` and ``offending``: the ``start`` (UTF-8
    byte offset), ``text`` and ``score`` of each sentence scoring at least ``sentence_threshold``.

    Texts that are null, empty or have no words score 0, and texts are never truncated. Rows are
    scored independently, so null ids and duplicate rows are preserved.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    score_fn = partial(_score_batches, model=model, threshold=sentence_threshold)
    return texts.mapInArrow(score_fn, _SCORE_SCHEMA)


def _select_toxic_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms most associated with toxic labels, and their evidence scores."""
    toxic_count = F.sum("toxic")
    clean_count = F.sum("n") - F.sum("toxic")
    odds_ratio = (
        (toxic_count + 0.5)
        * (n_clean - clean_count + 0.5)
        / ((clean_count + 0.5) * (n_toxic - toxic_count + 0.5))
    )
    top_terms = (
        examples.mapInArrow(_count_terms, "term STRING, n BIGINT, toxic BIGINT")
        .groupBy("term")
        .agg(toxic_count.alias("toxic"), odds_ratio.alias("odds_ratio"))
        .filter(
            (col("toxic") >= min(2, n_toxic)) & (col("odds_ratio") >= _MIN_ODDS_RATIO)
        )
        .withColumn("evidence", col("toxic") * log("odds_ratio"))
        .orderBy(desc("evidence"), "term")
        .take(limit)
    )
    terms = pa.array([row.term for row in top_terms], pa.string())
    return terms, np.array([row.evidence for row in top_terms])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        sentences = split_sentences(batch["text"])
        sentence_idx, term_ids, terms = sentences.terms()
        doc_idx, term_ids = _distinct_pairs(sentences.owner[sentence_idx], term_ids)
        toxic_term_ids = term_ids[batch["label"].to_numpy()[doc_idx] == 1]
        counts = [
            np.bincount(ids, minlength=len(terms)) for ids in (term_ids, toxic_term_ids)
        ]
        yield pa.record_batch([terms, *counts], names=["term", "n", "toxic"])


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    return np.divmod(pairs[group_start_mask(pairs)], 2**32)


def _match_known_terms(
    sentences: Sentences, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (sentence index, ``vocabulary`` index) pairs for matching terms."""
    sentence_idx, term_ids, terms = sentences.terms()
    vocab_idx = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[term_ids]
    return _distinct_pairs(sentence_idx[vocab_idx >= 0], vocab_idx[vocab_idx >= 0])


def _build_bags(
    batches: Iterator[pa.RecordBatch], terms: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Encode each document as term indices per sentence, skipping sentences with no known terms."""
    for batch in split_batches(batches, _SLICE_BYTES):
        sentences = split_sentences(batch["text"])
        sentence_idx, vocab_idx = _match_known_terms(sentences, terms)
        group_starts = np.flatnonzero(group_start_mask(sentence_idx))
        term_lists = to_list_array(
            vocab_idx.astype(np.int32), np.append(group_starts, len(vocab_idx))
        )
        list_offsets = np.searchsorted(
            sentences.owner[sentence_idx[group_starts]], np.arange(len(batch) + 1)
        )
        yield pa.record_batch(
            {
                "label": batch["label"],
                "sentences": to_list_array(term_lists, list_offsets),
            }
        )


def _maximise_likelihood(bags: pa.Table, penalties: np.ndarray) -> np.ndarray:
    """Fit term weights by maximising the noisy-OR likelihood with projected Adam."""
    is_toxic = bags["label"].to_numpy() == 1
    bag_sentences = bags["sentences"].combine_chunks()
    sentence_terms = bag_sentences.flatten()
    bag_idx, sentence_idx = (
        sizes_to_parent_indices(np.diff(lists.offsets))
        for lists in (bag_sentences, sentence_terms)
    )
    term_ids = sentence_terms.flatten().to_numpy()
    n_terms = len(penalties)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        log_odds = _BIAS + np.bincount(sentence_idx, weights[term_ids], len(bag_idx))
        # A bag's hazard is the negative log-probability that all its sentences are clean.
        hazard = _LABEL_NOISE + np.bincount(
            bag_idx, np.logaddexp(0, log_odds), len(bags)
        )
        hazard_grad = np.where(is_toxic, -1 / np.expm1(np.minimum(hazard, 50)), 1)
        return np.bincount(
            term_ids, (hazard_grad[bag_idx] * sigmoid(log_odds))[sentence_idx], n_terms
        )

    rng = np.random.default_rng(0)
    weights, first_moment, second_moment = np.zeros((3, n_terms))
    for step in range(1, _STEPS + 1):
        keep_mask = rng.random(n_terms) >= _DROPOUT
        grad = compute_gradient(weights * keep_mask) * keep_mask / (1 - _DROPOUT)
        # Warm up the L1 penalty, which would otherwise dominate every term's initial gradient.
        grad += penalties * min(1, 4 * step / _STEPS)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / _STEPS)
        weights = np.maximum(weights - learning_rate * direction, 0)
    return weights


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel, threshold: float
) -> Iterator[pa.RecordBatch]:
    terms = pa.array(list(model.weights), pa.string())
    weights = np.array(list(model.weights.values()))
    for batch in split_batches(batches, _SLICE_BYTES):
        sentences = split_sentences(batch["text"])
        sentence_idx, vocab_idx = _match_known_terms(sentences, terms)
        weight_sums = np.bincount(
            sentence_idx, weights[vocab_idx], len(sentences.owner)
        )
        log_odds = np.where(weight_sums > 0, model.bias + weight_sums, -np.inf)
        hazard = np.bincount(sentences.owner, np.logaddexp(0, log_odds), len(batch))
        scores = sigmoid(log_odds)
        offending_idx = np.flatnonzero(scores >= threshold)
        offending = pa.StructArray.from_arrays(
            [
                sentences.start[offending_idx],
                sentences.text.take(offending_idx),
                scores[offending_idx],
            ],
            names=["start", "text", "score"],
        )
        list_offsets = np.searchsorted(
            sentences.owner[offending_idx], np.arange(len(batch) + 1)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": np.abs(np.expm1(-hazard)),
                "n_sentences": np.bincount(sentences.owner, minlength=len(batch)),
                "offending": to_list_array(offending, list_offsets),
            }
        )
