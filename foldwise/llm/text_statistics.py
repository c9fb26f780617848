"""Language-agnostic text statistics, computed with built-in functions and without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from foldwise.llm.documents import WORD_PATTERN, bind_once, window_hashes

REPEAT_WINDOW = 8

# Each feature is a (numerator, denominator) pair of ``text_counts`` fields. None means a raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}

_CHAR_COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_stops": "[.!?]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
}


def text_counts(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are delimited by ASCII whitespace.

    - ``n_words``, ``n_distinct_words``: total and distinct words.
    - ``word_chars``: code points in words.
    - ``n_echo_words``: words equal to the previous word.
    - ``n_repeat_words``: words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_symbols``, ``n_stops``, ``n_capitals``, ``n_digits``: character counts.
    """

    def build_counts(words: Column, hashes: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_distinct_words": size(array_distinct(hashes)),
            "n_echo_words": size(
                F.filter(hashes, lambda h, i: h == get(hashes, i - 1))
            ),
            "n_repeat_words": bind_once(
                window_hashes(hashes, REPEAT_WINDOW), _count_words_in_repeats
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHAR_COUNT_PATTERNS.items()
            },
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: bind_once(
            transform(words, lambda word: xxhash64(word)),
            lambda hashes: bind_once(
                non_blank_lines, lambda lines: build_counts(words, hashes, lines)
            ),
        ),
    )


def feature(counts: Column, name: str) -> Column:
    """Compute one of the ``FEATURES`` from a ``text_counts`` struct, or 0 if there are no words."""
    numerator, denominator = FEATURES[name]
    return counts[numerator] / (
        greatest(counts[denominator], lit(1)) if denominator else 1
    )


def feature_array(text: Column) -> Column:
    """Return an array of all ``FEATURES`` for a non-null text, in definition order."""
    return bind_once(
        text_counts(text), lambda counts: array(*(feature(counts, f) for f in FEATURES))
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_entries, i - 1)
            next_entry = get(sorted_entries, i + 1)
            return (entry["hash"] == prev_entry["hash"]) | (
                entry["hash"] == next_entry["hash"]
            )

        return sort_array(F.filter(sorted_entries, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(windows, lambda h, i: struct(h.alias("hash"), i.alias("start")))
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
        bind_once(
            bind_once(sort_array(entries), find_duplicate_starts), count_covered_words
        )
    )
