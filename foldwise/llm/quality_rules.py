"""Readable quality rules, learned by sequential covering and applied as one ``CASE`` expression.

As in Cohen's RIPPER, a rule is grown on two thirds of the examples by adding the threshold of the
highest information gain, and pruned on the other third. The examples that it covers are set aside,
and the next rule is learned from the rest.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from foldwise.llm.documents import text_or_empty
from foldwise.llm.labelled import MAX_EXAMPLES, collect_labelled_features
from foldwise.llm.text_statistics import FEATURES, feature, text_counts


@dataclass(frozen=True)
class Condition:
    """A feature above a threshold, or at most at it."""

    feature: str
    above: bool
    threshold: float

    def test(self, value: Column | np.ndarray) -> Column | np.ndarray:
        """Whether the feature's ``value`` meets the condition."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. The first whose conditions all hold rejects a text; if none does, it stays."""

    rules: tuple[Rule, ...]

    def describe(self) -> list[str]:
        """The rules as text, in order."""
        return [" and ".join(map(str, rule)) for rule in self.rules]

    def rejecting_rule(self, counts: Column) -> Column:
        """The text of the first rule that holds for a struct of ``text_counts``, or null."""
        verdict = when(lit(False), "")
        for rule, text in zip(self.rules, self.describe(), strict=True):
            tests = (
                condition.test(feature(counts, condition.feature)) for condition in rule
            )
            verdict = verdict.when(reduce(operator.and_, tests), text)
        return verdict


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules that reject the documents with ``label`` 0, from at most ``max_examples``.

    See ``labelled_sample`` for odd labels. Without bad examples there are no rules.
    """
    features, is_good = collect_labelled_features(docs, labels, max_examples)
    return fit_decision_list(features, ~is_good)


def apply_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Judge every row by two fixed checks and the learned rules, with built-in functions only.

    Returns ``doc_id``, the ``text_counts``, ``base_failed`` (too few words, or too many of them in
    repeats), ``rule`` (the learned rule that rejects the text, if any) and ``kept``.

    A null text has no words and fails like an empty one. Texts of any length count whole. Rows are
    judged one by one, so null ids and repeated rows pass through.
    """
    counts = col("counts")
    too_repetitive = (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    return (
        docs.select("doc_id", text_counts(text_or_empty()).alias("counts"))
        .select(
            "doc_id",
            "counts.*",
            ((counts["n_words"] < min_words) | too_repetitive).alias("base_failed"),
            rules.rejecting_rule(counts).alias("rule"),
        )
        .withColumn("kept", ~col("base_failed") & isnull("rule"))
    )


def fit_decision_list(
    features: np.ndarray, is_bad: np.ndarray, seed: int = 0
) -> DecisionList:
    """Add rules until the bad examples are covered or a new rule is no better than chance."""
    rules = []
    draws = np.random.default_rng(seed)
    while is_bad.any():
        pruning = np.zeros(len(is_bad), bool)
        for members in (np.flatnonzero(is_bad), np.flatnonzero(~is_bad)):
            pruning[draws.permutation(members)[2::3]] = True
        grown = _grow_rule(features[~pruning], is_bad[~pruning])
        rule = _prune_rule(grown, features[pruning], is_bad[pruning])
        covered = _coverage_mask(rule, features)
        evidence = covered & pruning if (covered & pruning).any() else covered
        if not rule or is_bad[evidence].mean() <= 0.5:
            break
        rules.append(rule)
        features = features[~covered]
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _coverage_mask(rule: Rule, features: np.ndarray) -> np.ndarray:
    columns = dict(zip(FEATURES, features.T, strict=True))
    tests = (condition.test(columns[condition.feature]) for condition in rule)
    return reduce(operator.and_, tests, np.ones(len(features), bool))


def _grow_rule(features: np.ndarray, is_bad: np.ndarray) -> Rule:
    rule: Rule = ()
    while not is_bad.all() and (condition := _find_best_condition(features, is_bad)):
        rule += (condition,)
        covered = _coverage_mask((condition,), features)
        features = features[covered]
        is_bad = is_bad[covered]
    return rule


def _find_best_condition(features: np.ndarray, is_bad: np.ndarray) -> Condition | None:
    """The threshold of the highest positive FOIL gain; on ties, the one in the widest gap."""
    best, best_merit = None, (0.0, np.inf)
    for name, column in zip(FEATURES, features.T, strict=True):
        values, levels = np.unique(column, return_inverse=True)
        if len(values) < 2:
            continue
        low = np.cumsum([np.bincount(levels, is_bad), np.bincount(levels)], axis=1)
        for above, (bad, total) in (
            (False, low[:, :-1]),
            (True, low[:, -1:] - low[:, :-1]),
        ):
            gains = bad * np.log2(np.maximum(bad, 1) / total / is_bad.mean())
            at = gains.argmax()
            merit = (
                round(gains[at], 9),
                (values[at + 1] - values[at]) / np.ptp(values),
            )
            if merit > best_merit:
                best = Condition(name, above, float(values[at : at + 2].mean()))
                best_merit = merit
    return best


def _prune_rule(rule: Rule, features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """The shortest start of ``rule`` that is right most often on examples it was not grown on."""

    def worth(start: Rule) -> int:
        return np.where(is_bad, 1, -1)[_coverage_mask(start, features)].sum()

    if not is_bad.any():
        return rule
    return max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=worth, default=()
    )
