"""End-to-end tests for the corpus CLI commands. The toxic term is synthetic test data."""

import os
import random
from itertools import count

import numpy as np
import pytest
from tokenizers import Tokenizer

from foldwise.llm.cli import main
from foldwise.llm.jobs import TOKENIZER_FILE
from foldwise.llm.shards import read_sequences
from tests.llm.corpus import DOCS_SCHEMA, random_text, words


@pytest.fixture
def paths(tmp_path):
    return (f"{tmp_path}/{index}" for index in count())


@pytest.fixture
def table(frame, paths):
    def write_table(rows, schema=DOCS_SCHEMA):
        frame(rows, schema).coalesce(1).write.parquet(path := next(paths))
        return path

    return write_table


@pytest.fixture
def command(spark, paths):
    def run_command(input_path, *args):
        main([*args, "--input", input_path, "--output", output_path := next(paths)])
        return output_path

    return run_command


@pytest.mark.parametrize(
    ("kind", "label", "is_flagged"),
    [
        ("quality", "good", "score < 0.5"),
        ("rules", "good", "rule IS NOT NULL"),
        ("toxicity", "toxic", "score >= 0.7"),
    ],
)
def test_saved_classifier_scores_unseen_documents(
    spark, table, command, kind, label, is_flagged
):
    rng = random.Random(1)
    rows = [(n, random_text(rng, 6) + " #### zork ####" * (n % 2)) for n in range(130)]
    labels_path = table(
        [(n, 1 - n % 2, n % 2) for n in range(120)], "doc_id INT, good INT, toxic INT"
    )
    model_path = command(
        table(rows[:120]), "fit", kind, "--labels", labels_path, "--label", label
    )
    scores = spark.read.parquet(
        command(table(rows[120:]), "score", "--model", model_path)
    )
    assert {row.doc_id for row in scores.filter(is_flagged).collect()} == set(
        range(121, 130, 2)
    )


def test_saved_language_model_assigns_fewer_bits_to_in_domain_text(
    spark, table, command
):
    model_path = command(
        table([(1, "the cat sat on the mat " * 9)]), "fit-language", "--order", "2"
    )
    scores_path = command(
        table([(2, "the mat sat"), (3, "qzx jvk wpf")]), "score", "--model", model_path
    )
    in_domain, out_of_domain = sorted(spark.read.parquet(scores_path).collect())
    assert (in_domain.doc_id, out_of_domain.doc_id) == (2, 3)
    assert 2 * in_domain.bits_per_symbol < out_of_domain.bits_per_symbol


def test_chained_cleaning_commands_produce_expected_shards(spark, table, command):
    rng = random.Random(2)
    first, second, passage, item = (" ".join(words(rng, 30)) for _ in range(4))
    footer = "\nhome\nabout\ncontact"
    texts = [
        first + footer,
        first + footer,
        f"{second}({passage}){footer}",
        f"[{passage}]",
        item,
    ]
    docs_path = table(list(enumerate(texts)))
    for granularity in ("documents", "lines", "substrings"):
        docs_path = command(docs_path, "dedup", granularity)
    benchmark_path = table([(0, item)], "item_id INT, text STRING")
    docs_path = command(docs_path, "decontaminate", "--benchmark", benchmark_path)
    expected = {0: first + footer, 2: f"{second}({passage})", 3: "[]"}
    assert dict(spark.read.parquet(docs_path).collect()) == expected

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    shards_path = command(
        docs_path,
        "shard",
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        "50256",
        "--key",
        "k",
    )
    (token_ids,) = read_sequences(shards_path)
    text = Tokenizer.from_file(tokenizer_path).decode(
        np.trim_zeros(token_ids).tolist(), False
    )
    assert text.split("<|endoftext|>") == [*expected.values(), ""]


def test_rejects_existing_output_path(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["dedup", "lines", "--input", "unread", "--output", str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
