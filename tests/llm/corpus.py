"""Synthetic test documents: random text and edge-case rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from foldwise.llm.documents import KEY_COLUMNS, select_with_key

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, label INT"

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = [
    *KEY_COLUMNS,
    *"row score label fingerprint removed features words counts ids item anchor _salt".split(),
    "a.b",
]

_SYLLABLES = "ka lo mi ne su ta ri vo pe du zé ñu ba go hi".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_sentence(rng: random.Random) -> str:
    return " ".join(words(rng, rng.randint(4, 14))).capitalize() + "."


def random_text(rng: random.Random, n_sentences: int) -> str:
    return "".join(
        random_sentence(rng) + rng.choice("   \n") for _ in range(n_sentences)
    ).strip()


def edge_case_rows(
    long_doc_sentences: int = 3_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty, blank and very long texts, and duplicate ids, texts and rows."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 20)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c\n"),
        (4, "One"),
        (5, "Ünï İçödé 😀   x\x00y  <|endoftext|> 漢字。Two  spaces \n\n end "),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, duplicate_text),
        (8, random_text(rng, 5)),
        (8, random_text(rng, 5)),
        (-9, random_text(rng, long_doc_sentences)),
        (None, duplicate_text),
        (None, random_text(rng, 5)),
        (None, None),
    ]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def keeps_clashing_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_NAMES)


def in_corpus_order(docs: DataFrame) -> list[tuple[int | None, str | None]]:
    """Return the rows sorted by id (nulls last), breaking ties by digest as the library does."""
    digests = {
        (r.doc_id, r.text): r.doc_digest
        for r in select_with_key(docs, "doc_id", "text").collect()
    }
    rows = [(row.doc_id, row.text) for row in docs.select("doc_id", "text").collect()]
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, digests[row]))


def uses_python_udf(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow"))
