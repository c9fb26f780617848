"""Test winnowing-based line deduplication against a brute-force search of consecutive lines."""

import random
import sys
from collections import Counter, defaultdict

import pytest

from foldwise.llm.documents import WHITESPACE
from foldwise.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    DOCS_SCHEMA,
    in_corpus_order,
    keeps_clashing_columns,
    uses_python_udf,
)


def iter_line_runs(text, max_lines):
    lines = [line.strip(WHITESPACE) for line in (text or "").split("\n")]
    nonblank_indices = [i for i, line in enumerate(lines) if line]
    for length in range(1, max_lines + 1):
        for start in range(len(nonblank_indices) - length + 1):
            indices = nonblank_indices[start : start + length]
            yield indices, tuple(lines[i] for i in indices)


def expected_texts(docs, min_run=3, min_bytes=100, min_docs=5):
    rows = in_corpus_order(docs)
    seen = set()
    cleaned = {}
    docs_by_run = defaultdict(set)
    for doc_id, text in rows:
        for _, run in iter_line_runs(text, min_run):
            docs_by_run[run].add((doc_id, text))
    for doc_id, text in dict.fromkeys(rows):
        lines = (text or "").split("\n")
        removed = set()
        for indices, run in iter_line_runs(text, min_run):
            is_long = len(run) == min_run or len("".join(run).encode()) >= min_bytes
            if run in seen and (is_long or len(docs_by_run[run]) >= min_docs):
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        cleaned[doc_id, text] = (doc_id, text and deduped_text, len(removed))
    return Counter(cleaned[row] for row in rows)


def actual_texts(result):
    return Counter(
        (r.row.doc_id, r.row.text, len(r.removed_lines)) for r in result.collect()
    )


@pytest.mark.parametrize(("min_run", "gram_lines"), [(3, 2), (5, 1), (6, 3), (1, 1)])
def test_removes_duplicate_runs_after_first_occurrence(frame, min_run, gram_lines):
    rng = random.Random(min_run)
    lines = ["a", "b", " b\r", "c", "d", ""]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(30)))) for n in range(120)]
    docs = frame(rows, DOCS_SCHEMA)
    expected = expected_texts(docs, min_run)
    assert any(n_removed for _, _, n_removed in expected)
    assert actual_texts(dedup_lines(docs, min_run, gram_lines)) == expected

    # Every line has a high document frequency, which would mask a run that winnowing missed.
    disabled_thresholds = {"min_bytes": sys.maxsize, "min_docs": sys.maxsize}
    winnowed = dedup_lines(docs, min_run, gram_lines, **disabled_thresholds)
    assert actual_texts(winnowed) == expected_texts(
        docs, min_run, **disabled_thresholds
    )


def test_removes_long_duplicates_of_one_or_two_lines(frame):
    long_line = " ".join("a" * 51)
    first_half = " ".join("b" * 25)
    second_half = "c " * 26
    cjk_line = "字" * 40
    rows = [
        (1, f"{long_line}\nx\n{first_half}\n{second_half}"),
        (2, f"p\n{long_line}\nq"),
        (3, f"r\n{first_half}\n\n{second_half}\ns"),
        (4, f"{first_half}\nt"),
        (5, f"{cjk_line}\nu\n{cjk_line}"),
    ]
    texts = dict(dedup_lines(frame(rows, DOCS_SCHEMA)).select("row.*").collect())
    assert texts == {**dict(rows), 2: "p\nq", 3: "r\ns", 5: f"{cjk_line}\nu"}


def test_removes_short_lines_with_high_document_frequency(frame):
    common = [(n, f"menu\nbody {n}\nhome\n\nabout") for n in range(5)]
    rare = [(n, f"Yes.\nbody {n}\nYes.") for n in range(5, 9)] * 2
    actual = dedup_lines(frame(common + rare, DOCS_SCHEMA)).select("row.*").collect()
    expected = [common[0], *((n, f"body {n}") for n in range(1, 5)), *rare]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_extends_matches_in_both_directions_and_keeps_short_runs(frame):
    rows = [(1, "x\na\nb\nc\nd\ne\ny"), (2, "p\na\nb\n\nc\nd\ne\nq"), (3, "r\nb\nc\ns")]
    result = {r.row.doc_id: r for r in dedup_lines(frame(rows, DOCS_SCHEMA)).collect()}
    assert [result[n].row.text for n in (1, 2, 3)] == [rows[0][1], "p\nq", rows[2][1]]
    assert (result[2].n_lines, result[2].removed_lines) == (8, [2, 3, 4, 5, 6, 7])


def test_keeps_only_first_occurrence_of_boilerplate_footer(frame):
    rows = [(n, f"body {n}\nhome\nabout\ncontact") for n in range(2_000)]
    texts = dict(dedup_lines(frame(rows, DOCS_SCHEMA)).select("row.*").collect())
    assert texts == {0: rows[0][1], **{n: f"body {n}" for n in range(1, 2_000)}}


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = dedup_lines(odd_docs)
    assert actual_texts(result) == expected_texts(odd_docs)
    assert keeps_clashing_columns(result.select("row.*").collect())
    assert not uses_python_udf(result)
    assert dedup_lines(no_docs).collect() == []
