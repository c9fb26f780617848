"""Test the CLI end to end, from CSV input to scored output."""

import pytest

from foldwise.cli import main
from foldwise.operators.runs import leaderboard
from foldwise.operators.validation import filter_valid_rows
from foldwise.sources.census import CENSUS
from foldwise.sources.datasets import load
from foldwise.sources.run_store import RunStore


def test_train_requires_explicit_header_flag():
    with pytest.raises(SystemExit):
        main(["--store", "unused", "train", "--csv", "unused"])


@pytest.mark.slow
def test_train_rank_and_score(spark, data_dir, tmp_path, capsys):
    records = load(spark, data_dir, "census_records")
    records.drop(CENSUS.key).write.csv(f"{tmp_path}/csv")
    filter_valid_rows(records, CENSUS).drop(CENSUS.label).write.parquet(
        f"{tmp_path}/new"
    )
    store_args = ["--store", f"{tmp_path}/store"]

    main(
        [
            *store_args,
            "train",
            "--csv",
            f"{tmp_path}/csv",
            "--no-header",
            "--experiment",
            "first",
        ]
    )
    best_run = leaderboard(RunStore(spark, store_args[1]).runs.read(), top=1).first()
    capsys.readouterr()
    main([*store_args, "leaderboard", "--experiment", "first", "--top", "1"])
    assert best_run.run_id in capsys.readouterr().out and best_run.auc > 0.75

    path_args = ["--input", f"{tmp_path}/new", "--output", f"{tmp_path}/scores"]
    main(
        [
            *store_args,
            "score",
            "--run",
            best_run.run_id,
            *path_args,
            "--keep",
            CENSUS.key,
        ]
    )
    scores = spark.read.parquet(f"{tmp_path}/scores")
    assert scores.columns == [CENSUS.key, "raw_0", "raw_1", "probability", "prediction"]
    assert (
        f"scored {scores.count()} of" in capsys.readouterr().out
        and scores.count() > 900
    )
