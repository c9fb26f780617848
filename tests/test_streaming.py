"""Tests for streaming jobs with late data, duplicates, restarts and replayed micro-batches."""

from datetime import date, datetime
from functools import partial

import pytest

from foldwise.sources.datasets import SCHEMAS
from foldwise.sources.run_store import RunStore
from foldwise.spec import FeatureSpec
from foldwise.streaming.daily_auc import DailyAuc
from foldwise.streaming.ingest import CsvIngest
from foldwise.streaming.leaderboard import LiveLeaderboard
from foldwise.streaming.scoring import LiveScores
from foldwise.streaming.tuning import TuningProgress
from tests.support import assert_rows


def make_day_end_timestamp(day):
    return datetime(2025, 1, day, 23, 59)


def remove_last_checkpoint_commit(folder):
    """Simulate a crash between the sink write and Spark's checkpoint commit."""
    for commits_dir in folder.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Return a helper that appends rows to the source and processes them with a new job instance.

    With ``crash=True``, the job runs twice and replays its last micro-batch.
    """

    def append_and_process(make_job, schema, rows, crash=False):
        frame(rows, schema).write.mode("append").parquet(f"{tmp_path}/landing")
        stream_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/landing")
        if crash:
            make_job(spark, f"{tmp_path}/job").catch_up(stream_df)
            remove_last_checkpoint_commit(tmp_path / "job")
        job = make_job(spark, f"{tmp_path}/job")
        job.catch_up(stream_df)
        return job

    return append_and_process


def test_each_csv_file_is_ingested_exactly_once(spark, tmp_path):
    def run_ingest():
        job = CsvIngest(spark, f"{tmp_path}/job", "x DOUBLE, y STRING")
        pattern = r"/([0-9]+)\.csv$"
        job.catch_up(job.watch(str(landing_dir), header=True, file_id_pattern=pattern))
        return job.file_report(FeatureSpec("y", ("x",), (), classes=("no", "yes")))

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    assert run_ingest().isEmpty()
    (landing_dir / "1.csv").write_text("\nx,y\n1, yes\n1, yes\nx,y\n")
    (landing_dir / "2.csv").write_text("5,only a first line\n")
    assert_rows(run_ingest(), [(1, 3, 1, 2)])
    remove_last_checkpoint_commit(tmp_path / "job")
    (landing_dir / "3.csv").write_text("x,y\n2\n")
    assert_rows(run_ingest(), [(1, 3, 1, 2), (3, 1, 1, 0)])


def test_late_record_does_not_overwrite_newer_score(spark, frame, deliver, tmp_path):
    weights_df = frame([(1, "m", "x", None, 0.0, 2.0)], SCHEMAS["model_weights"])
    spec = FeatureSpec(None, ("x",), (), "arrival_id")
    schema = "arrival_id BIGINT, person_id BIGINT, sent_at TIMESTAMP_NTZ, x DOUBLE"
    run_batch = partial(
        deliver, partial(LiveScores, spec=spec, weights=weights_df), schema
    )

    run_batch(
        [
            (1, 7, make_day_end_timestamp(5), 1.0),
            (2, 8, None, 2.0),
            (3, 9, make_day_end_timestamp(1), 3.0),
        ]
    )
    second_batch = [
        (4, 7, make_day_end_timestamp(2), 4.0),
        (5, 7, make_day_end_timestamp(9), None),
        (6, 8, make_day_end_timestamp(1), 6.0),
        (7, 9, make_day_end_timestamp(1), 7.0),
    ]
    job = run_batch([*second_batch, second_batch[-1]], crash=True)
    assert_rows(
        job.scores.read(), [("m", 7, 1, 2.0), ("m", 8, 6, 12.0), ("m", 9, 7, 14.0)]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/job/unscorable"), [second_batch[1]])


def test_leaderboard_promotes_next_run_when_top_run_fails_or_auc_drops(deliver):
    run_batch = partial(deliver, LiveLeaderboard, SCHEMAS["tracking_calls"])
    calls = [
        (
            10 * run_index + step,
            run_id,
            make_day_end_timestamp(5),
            call_type,
            "auc",
            None,
            0.9 - run_index / 10,
        )
        for run_index, run_id in enumerate("abcd")
        for step, call_type in enumerate(["start", "metric", "end"])
    ]
    assert_rows(
        run_batch(calls).top().select("place", "run_id"), [(1, "a"), (2, "b"), (3, "c")]
    )
    updates = [
        (90, "a", make_day_end_timestamp(6), "end", None, "FAILED", None),
        (91, "b", make_day_end_timestamp(1), "metric", "auc", None, 0.1),
        (92, "c", make_day_end_timestamp(5), "metric", "auc", None, 0.2),
    ]
    top_runs_df = run_batch(updates + calls[:3], crash=True).top()
    assert_rows(
        top_runs_df.drop("experiment"), [(1, "b", 0.8), (2, "d", 0.6), (3, "c", 0.2)]
    )


def test_grid_point_completes_across_restarts_without_double_counting(deliver):
    def make_trial(run_id, param_index, fold, auc, logged_day=1):
        return run_id, param_index, [], fold, auc, 0, make_day_end_timestamp(logged_day)

    run_batch = partial(deliver, TuningProgress, SCHEMAS["trials"])
    first_batch = [make_trial("r", 0, fold, 0.5) for fold in range(3)]
    first_batch += [
        make_trial("r", 1, 0, 0.6, logged_day=4),
        make_trial("idle", 0, 0, 0.9),
    ]
    idle_row = ("idle", 1, 0, make_day_end_timestamp(1), None, None)
    assert_rows(
        run_batch(first_batch).progress.read(),
        [("r", 4, 1, make_day_end_timestamp(4), 0, 0.5), idle_row],
    )
    second_batch = [
        first_batch[3],
        make_trial("r", 1, 1, 0.7),
        make_trial("r", 1, 2, 0.8),
        make_trial("r", 1, 3, 0.0, 9),
    ]
    assert_rows(
        run_batch(second_batch, crash=True).progress.read(),
        [("r", 6, 2, make_day_end_timestamp(4), 1, 0.7), idle_row],
    )


def test_late_prediction_is_counted_once_on_its_event_date(deliver):
    def make_prediction(label, probability, scored_day):
        return (
            "r",
            1,
            label,
            None,
            [0.0, probability],
            make_day_end_timestamp(scored_day),
        )

    run_batch = partial(deliver, DailyAuc, SCHEMAS["predictions"])
    run_batch(
        [
            make_prediction(1.0, 1.0, 1),
            make_prediction(0.0, 0.2, 1),
            make_prediction(1.0, 1.5, 30),
        ],
        crash=True,
    )
    job = run_batch([make_prediction(0.0, 0.9991, 1)], crash=True)
    assert_rows(
        job.days.read(),
        [
            ("r", date(2025, 1, 1), 1, 2, 0, 0.75),
            ("r", date(2025, 1, 30), 0, 0, 1, None),
        ],
    )
    assert job.histograms.read().count() == 3
    rewritten_df = job.spark.read.parquet(job.histograms.log.live()[-1])
    assert_rows(rewritten_df.select("scored_on").distinct(), [(date(2025, 1, 1),)])


def test_leaderboard_reflects_run_store_updates(spark, tmp_path):
    store = RunStore(spark, f"{tmp_path}/store")
    leaderboard = LiveLeaderboard(spark, f"{tmp_path}/job")

    def refresh_top_runs():
        leaderboard.catch_up(store.runs.call_stream())
        return leaderboard.top().select("run_id", "auc")

    assert refresh_top_runs().isEmpty() and store.runs.calls().isEmpty()
    with store.start_run() as run:
        run.metrics["auc"] = 0.7
    assert_rows(refresh_top_runs(), [(run.run_id, 0.7)])
    store.open_run(run_id=run.run_id)
    assert refresh_top_runs().isEmpty()
