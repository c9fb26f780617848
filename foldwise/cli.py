"""Command line: train on census CSV files, rank the recorded runs, and score new rows."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from foldwise.learning.algorithms.base import PROBABILITY, RAW
from foldwise.learning.prediction import predict
from foldwise.operators.runs import DEFAULT_EXPERIMENT, leaderboard, search_runs
from foldwise.plans.experiments import compare_classifiers
from foldwise.plans.loading import declare_census_table
from foldwise.session import get_session
from foldwise.sources.run_store import RunStore


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    census_df = declare_census_table(spark, args.csv, header=args.header)
    store = RunStore(spark, args.store)
    runs_df = compare_classifiers(
        census_df, store, experiment=args.experiment, score=args.score
    )
    runs_df.orderBy("place").show(truncate=False)


def _leaderboard(spark: SparkSession, args: argparse.Namespace) -> None:
    runs_df = search_runs(RunStore(spark, args.store).runs.read(), args.experiment)
    ranked_df = leaderboard(runs_df, args.metric, args.top).drop("model_path")
    ranked_df.orderBy("place").show(args.top, truncate=False)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    model = RunStore(spark, args.store).load_model(args.run)
    input_df = spark.read.parquet(args.input)
    predict(model, input_df, keep=args.keep).write.parquet(args.output)
    print(
        f"scored {spark.read.parquet(args.output).count()} of {input_df.count()} rows"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foldwise", description=__doc__)
    parser.add_argument("--store", required=True, help="folder of the run store")
    subparsers = parser.add_subparsers(required=True)

    train = subparsers.add_parser(
        "train", help="tune, save and rank all four classifiers"
    )
    train.add_argument("--csv", required=True, help="census CSV file or folder")
    train.add_argument("--header", required=True, action=argparse.BooleanOptionalAction)
    train.add_argument("--experiment", default=DEFAULT_EXPERIMENT)
    train.add_argument("--score", default=RAW, choices=[RAW, PROBABILITY])
    train.set_defaults(command=_train)

    rank = subparsers.add_parser("leaderboard", help="show an experiment's best runs")
    rank.add_argument("--experiment", default=DEFAULT_EXPERIMENT)
    rank.add_argument("--metric", default="auc")
    rank.add_argument("--top", type=int, default=20)
    rank.set_defaults(command=_leaderboard)

    score = subparsers.add_parser(
        "score", help="score Parquet rows with a run's saved model"
    )
    score.add_argument("--run", required=True, help="run id")
    score.add_argument(
        "--input", required=True, help="Parquet rows with the feature columns"
    )
    score.add_argument("--output", required=True, help="new folder for the scores")
    score.add_argument("--keep", nargs="*", default=[], help="input columns to copy")
    score.set_defaults(command=_score)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or get_session(), args)
