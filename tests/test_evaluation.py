"""Exact and approximate AUC and ROC curves."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, input_file_name

from foldwise.operators import sketches
from foldwise.operators.auc import (
    auc_per_category,
    auc_per_score,
    histogram_auc,
    label_scores,
    roc_auc,
)
from foldwise.operators.monitoring import most_used_run
from foldwise.operators.roc import best_operating_point, roc_curve
from foldwise.operators.sketches import approximate_auc, sketch_curve
from foldwise.plans import evaluation
from tests.support import assert_rows, pairwise_auc

SCORES_SCHEMA = "label DOUBLE, score DOUBLE"
TIED_SCORES = [(1.0, 0.9), (1.0, 0.7), (0.0, 0.7), (1.0, 0.4), (0.0, 0.3), (0.0, 0.1)]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (TIED_SCORES, (3, 3, 0, 5 / 6)),
        (
            TIED_SCORES
            + [(0.0, nan), (1.0, -inf), (None, 1.0), (2.0, 1.0), (1.0, None)],
            (3, 3, 5, 5 / 6),
        ),
        ([(1.0, 0.0), (0.0, -0.0)], (1, 1, 0, 0.5)),
        ([(1.0, 0.2), (1.0, 0.3)], (2, 0, 0, None)),
        ([], (0, 0, 0, None)),
    ],
)
def test_auc_matches_known_values(frame, many_slices, rows, expected):
    assert_rows(roc_auc(frame(rows, SCORES_SCHEMA)), [expected])


@pytest.fixture
def noisy(spark):
    return spark.range(1_500).selectExpr(
        "double(id % 4 = 0) AS label",
        "pmod(hash(id), 300) + if(id % 4 = 0, 90D, 0D) AS score",
    )


def test_auc_matches_pairwise_auc_and_unbinned_spark_evaluator(noisy, many_slices):
    auc = roc_auc(noisy).first().auc
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert auc == pytest.approx(pairwise_auc(*zip(*noisy.collect())), abs=1e-12)
    assert auc == pytest.approx(evaluator.evaluate(noisy), abs=1e-12)


def test_auc_depends_only_on_score_order(noisy, many_slices):
    transformed_df = noisy.withColumns(
        {"rising": exp("score"), "negated": -col("score")}
    )
    original, exponentiated, negated = auc_per_score(
        transformed_df, ["score", "rising", "negated"]
    ).first()
    assert exponentiated.auc == original.auc == pytest.approx(1 - negated.auc)


@pytest.mark.parametrize("n_scores", [1, 3, 200])
def test_auc_per_category_counts_ties_across_slices(spark, many_slices, n_scores):
    scores = spark.range(1_200).selectExpr(
        "double(pmod(hash(id, 1), 3) = 0) AS label",
        f"if(id % 50 = 0, NULL, double(pmod(hash(id), {n_scores}))) AS score",
        "array(string(id % 2), string(nullif(id % 11, 0))) AS values",
    )
    names, rows = ["parity", "rest"], scores.collect()
    results = auc_per_category(scores, "values", names).collect()
    assert len(results) == 2 + 11
    for group in results:
        group_rows = [
            r
            for r in rows
            if r["values"][names.index(group.column_name)] == group.category
        ]
        labels, group_scores = zip(
            *((r.label, r.score) for r in group_rows if r.score is not None)
        )
        assert (group.n_positive, group.n_negative) == (
            labels.count(1),
            labels.count(0),
        )
        assert group.n_dropped == len(group_rows) - len(labels)
        assert group.auc == pytest.approx(pairwise_auc(labels, group_scores), abs=1e-12)


def test_histogram_auc_does_not_overflow_on_large_counts(frame):
    counts = frame(
        [(0.0, 10**12, 3 * 10**12, 0), (1.0, 3 * 10**12, 10**12, 0)],
        "score DOUBLE, n_positive BIGINT, n_negative BIGINT, n_dropped BIGINT",
    )
    assert histogram_auc(counts, []).first().auc == pytest.approx(0.75)


def test_label_scores_accepts_array_and_vector_columns(frame):
    df = frame([(1.0, [7.0, 3.0])], "label DOUBLE, raw ARRAY<DOUBLE>")
    for predictions in (df, df.withColumn("raw", array_to_vector(col("raw")))):
        assert_rows(label_scores(predictions, "raw"), [(1.0, 3.0)])


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        ({"a": [1], "b": [1, 2, 3]}, "b"),
        ({"a": [1] * 9, "b": [1, 2], "c": [1, 2, 2]}, "b"),
        ({"a": [1, 2], "b": [1, 2, 2]}, "a"),
        ({}, None),
    ],
)
def test_most_used_run_ignores_duplicate_records(frame, records, expected):
    rows = [(run_id, record) for run_id in records for record in records[run_id]]
    assert most_used_run(frame(rows, "run_id STRING, record_id BIGINT")) == expected


def test_roc_curve_and_operating_point_match_known_values(frame, many_slices):
    points = [
        (None, 0, 0),
        (0.9, 0, 1),
        (0.7, 1, 2),
        (0.4, 1, 3),
        (0.3, 2, 3),
        (0.1, 3, 3),
    ]
    columns = ["threshold", "fp", "tp"]
    scores = frame(TIED_SCORES, SCORES_SCHEMA)
    assert_rows(roc_curve(scores, drop_intermediate=False).select(columns), points)
    assert_rows(roc_curve(scores).select(columns), points[:4] + points[5:])
    assert_rows(best_operating_point(scores), [(0.4, 3, 1, 0, 2)])


def test_single_class_has_no_curve_or_operating_point(frame):
    scores = frame([(1.0, 0.2), (0.0, nan)], SCORES_SCHEMA)
    for operator in (roc_curve, best_operating_point, sketch_curve):
        assert operator(scores).isEmpty()


def test_dropping_intermediate_points_preserves_auc(noisy, many_slices):
    fpr, tpr = np.array(sorted(roc_curve(noisy).select("fpr", "tpr").collect())).T
    assert (fpr[0], tpr[0], fpr[-1], tpr[-1]) == (0, 0, 1, 1) and (
        np.diff(tpr) >= 0
    ).all()
    assert np.trapezoid(tpr, fpr) == pytest.approx(
        roc_auc(noisy).first().auc, abs=1e-12
    )


@pytest.fixture
def hard_scores(spark, monkeypatch):
    """Return scores that fixed bins approximate poorly, in enough partitions to shard sketches."""
    monkeypatch.setattr(sketches, "_HUGE_GROUP_ROWS", 10_000)
    df = spark.range(0, 60_000, 1, 70).selectExpr(
        "id",
        "double(id % 5 = 0) AS label",
        "pmod(hash(id), 1000000) / 1e6 + label / 3 AS x",
    )
    distributions = {
        "wide": "exp(500 * x)",
        "narrow": "1 + x * 1e-9",
        "one huge tie": "if(x BETWEEN 0.2 AND 0.9, 0.5, x)",
        "few values": "floor(x * 3)",
        "rare positives": "if(label = 0 OR id < 20, x, NULL)",
        "tiny": "if(id < 7, x, NULL)",
        "medium": "if(id < 3333, x, NULL)",
        "no score": "NULL",
    }
    stack_args = ", ".join(
        f"'{name}', double({score})" for name, score in distributions.items()
    )
    return df.selectExpr(
        "label", f"stack({len(distributions)}, {stack_args}) AS (run_id, score)"
    )


def assert_close_to_exact(approx_rows, exact_rows):
    assert len(approx_rows) == len(exact_rows)
    for approx_row, exact_row in zip(sorted(approx_rows), sorted(exact_rows)):
        assert approx_row[:-1] == exact_row[:-1]
        assert approx_row[-1] == pytest.approx(exact_row[-1], abs=0.0014)


def assert_sketches_approximate_curves(curves, scores):
    scores = (
        scores.toPandas().replace([inf, -inf], nan).dropna().query("label in (0, 1)")
    )
    scores_by_run = {
        run_id: rows
        for run_id, rows in scores.groupby("run_id")
        if rows.label.nunique() == 2
    }
    curves_by_run = dict(
        list(curves.toPandas().sort_values("point_no").groupby("run_id"))
    )
    assert curves_by_run.keys() == scores_by_run.keys()
    for run_id, points in curves_by_run.items():
        rates = points[["fpr", "tpr"]].to_numpy()
        assert 2 <= len(points) <= 250 and list(points.point_no) == list(
            range(len(points))
        )
        assert rates[0].tolist() == [0, 0] and rates[-1].tolist() == [1, 1]
        assert (np.diff(rates, axis=0) >= 0).all() and (
            np.diff(points.threshold[1:]) < 0
        ).all()
        assert (
            np.abs(
                rates[1:] - exact_rates(scores_by_run[run_id], points.threshold[1:])
            ).max()
            < 0.001
        )
        exact_curve = exact_rates(
            scores_by_run[run_id], scores_by_run[run_id].score.unique()
        )
        assert np.abs(exact_curve[:, None] - rates).max(axis=2).min(axis=1).max() < 0.01


def exact_rates(rows, thresholds):
    scores_by_class = [np.sort(rows.score[rows.label == label]) for label in (0, 1)]
    return np.column_stack(
        [1 - np.searchsorted(s, thresholds) / len(s) for s in scores_by_class]
    )


def test_approximate_auc_is_within_error_bound(hard_scores):
    assert_close_to_exact(
        approximate_auc(hard_scores, ["run_id"]).collect(),
        roc_auc(hard_scores, ["run_id"]).collect(),
    )


def test_sketch_curves_are_within_error_bounds(hard_scores):
    assert_sketches_approximate_curves(
        sketch_curve(hard_scores, ["run_id"]), hard_scores
    )


def test_sketch_jobs_approximate_exact_results_on_stored_predictions(
    spark, larger_data_dir
):
    assert_close_to_exact(
        evaluation.auc_binned(spark, larger_data_dir).collect(),
        evaluation.auc_by_run(spark, larger_data_dir).drop("n_dropped").collect(),
    )
    assert_sketches_approximate_curves(
        evaluation.roc_curve_sketch(spark, larger_data_dir),
        evaluation.label_scores(spark, larger_data_dir),
    )


def test_stored_curves_are_range_partitioned_by_run_id(
    spark, larger_data_dir, many_slices
):
    by_file = evaluation.roc_curve_store(spark, larger_data_dir).groupBy(
        input_file_name()
    )
    ranges = sorted(
        bounds for _, *bounds in by_file.agg(F.min("run_id"), F.max("run_id")).collect()
    )
    assert len(ranges) > 4 and all(
        prev[1] <= curr[0] for prev, curr in zip(ranges, ranges[1:])
    )
