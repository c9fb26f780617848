"""Command line: run one corpus step, from Parquet documents (doc_id, text) to a new folder."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from foldwise.llm.decontamination import drop_contaminated
from foldwise.llm.documents import KEY_COLUMNS, select_with_key
from foldwise.llm.labelled import MAX_EXAMPLES
from foldwise.llm.line_dedup import dedup_lines
from foldwise.llm.model_files import load_model, save_model
from foldwise.llm.packing import DEFAULT_RULE, PackingRule, pack_documents
from foldwise.llm.ppm import PpmModel, score_ppm, train_ppm
from foldwise.llm.quality_model import AdditiveModel, fit_quality_model, score_quality
from foldwise.llm.quality_rules import DecisionList, apply_rules, learn_rules
from foldwise.llm.shards import write_shards
from foldwise.llm.simhash import drop_near_duplicates
from foldwise.llm.substring_dedup import dedup_substrings
from foldwise.llm.tokens import Vocabulary
from foldwise.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from foldwise.session import get_session
from foldwise.sources.filesystem import exists

Command = Callable[[DataFrame, argparse.Namespace], None]

_TRAINERS = {
    "quality": fit_quality_model,
    "rules": learn_rules,
    "toxicity": fit_toxicity_model,
}


def _fit(docs: DataFrame, args: argparse.Namespace) -> None:
    spark = docs.sparkSession
    labels = spark.read.parquet(args.labels).select(
        "doc_id", col(args.label).alias("label")
    )
    save_model(
        spark, _TRAINERS[args.kind](docs, labels, args.max_examples), args.output
    )


def _fit_language(docs: DataFrame, args: argparse.Namespace) -> None:
    save_model(docs.sparkSession, train_ppm(docs, args.order), args.output)


def _score(docs: DataFrame, args: argparse.Namespace) -> None:
    match model := load_model(docs.sparkSession, args.model):
        case AdditiveModel():
            scores = score_quality(docs, model).select("row.doc_id", "score")
        case DecisionList():
            scores = apply_rules(docs, model)
        case ToxicityModel():
            scores = score_toxicity(docs, model)
        case PpmModel():
            scores = (
                select_with_key(docs, "doc_id")
                .join(score_ppm(docs, model), KEY_COLUMNS)
                .drop(*KEY_COLUMNS)
            )
    scores.write.parquet(args.output)


def _dedup(docs: DataFrame, args: argparse.Namespace) -> None:
    match args.unit:
        case "documents":
            deduped_df = drop_near_duplicates(docs)
        case "lines":
            deduped_df = dedup_lines(docs).select("row.*")
        case "substrings":
            # Splitting a multi-byte character leaves invalid UTF-8, which is replaced with U+FFFD.
            text = make_valid_utf8(col("kept").cast("string")).alias("text")
            deduped_df = dedup_substrings(docs).select("doc_id", text)
    deduped_df.write.parquet(args.output)


def _decontaminate(docs: DataFrame, args: argparse.Namespace) -> None:
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    drop_contaminated(docs, benchmark).write.parquet(args.output)


def _shard(docs: DataFrame, args: argparse.Namespace) -> None:
    vocabulary = Vocabulary.from_file(args.tokenizer, args.end_id)
    packed_df = pack_documents(docs, vocabulary, PackingRule(args.window))
    write_shards(
        packed_df, args.output, args.key, window=args.window, id_type=vocabulary.id_type
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m foldwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("--input", required=True, help="Parquet documents")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(command=command)
        return subparser

    fit = add_command("fit", _fit, "fit a classifier to labelled documents and save it")
    fit.add_argument("kind", choices=_TRAINERS)
    fit.add_argument(
        "--labels", required=True, help="Parquet rows with a doc_id and a label"
    )
    fit.add_argument(
        "--label", default="label", help="column that is 1 if good, or if toxic"
    )
    fit.add_argument("--max-examples", type=int, default=MAX_EXAMPLES)

    fit_language = add_command(
        "fit-language", _fit_language, "train a byte language model and save it"
    )
    fit_language.add_argument("--order", type=int, default=4, help="bytes of context")

    score = add_command("score", _score, "score every document with a saved model")
    score.add_argument("--model", required=True, help="folder of the model")

    dedup = add_command(
        "dedup", _dedup, "remove near-duplicate documents, repeated lines or substrings"
    )
    dedup.add_argument("unit", choices=["documents", "lines", "substrings"])

    decontaminate = add_command(
        "decontaminate", _decontaminate, "drop documents that contain a benchmark item"
    )
    decontaminate.add_argument(
        "--benchmark", required=True, help="Parquet items (item_id, text)"
    )

    shard = add_command(
        "shard", _shard, "pack documents and write them as shuffled binary shards"
    )
    shard.add_argument("--tokenizer", required=True, help="a tokenizers JSON file")
    shard.add_argument(
        "--end-id", type=int, required=True, help="token that ends a document"
    )
    shard.add_argument(
        "--key", required=True, help="any text; it selects the training order"
    )
    shard.add_argument("--window", type=int, default=DEFAULT_RULE.window)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, failing fast if the output path already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    args.command(spark.read.parquet(args.input), args)
