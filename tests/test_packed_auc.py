"""Tests for exact AUC over sorted score blocks and task sizing when scoring saved models."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from foldwise import frames
from foldwise.operators import model_review
from foldwise.operators.auc import packed_auc, roc_auc
from foldwise.operators.score_blocks import count_pairs, pack_scores, slice_blocks
from foldwise.sources.datasets import SCHEMAS
from tests.support import assert_rows
from tests.toy_problem import SPEC, make_toy_df

SCORES_SCHEMA = "run STRING, part INT, label DOUBLE, score DOUBLE"


@pytest.mark.parametrize("size", [50, 100_000])
def test_packed_auc_matches_roc_auc(frame, size):
    rng = np.random.default_rng(1)
    edge_cases = [None, nan, inf, -inf, 0.0, -0.0, 0.5]
    rows = [
        (None, None, label, score)
        for label in (0.0, 1.0, 2.0, None)
        for score in edge_cases
    ]
    rows += [
        ("a", i % 2, float(rng.integers(2)), round(rng.normal(), 2))
        for i in range(2_000)
    ]
    rows += [("tied", 0, float(i % 3 == 0), 1.0) for i in range(5_000)]
    rows += [("dropped", 0, 1.0, nan), ("one class", 0, 1.0, 2.0)]
    scores_df = frame(rows, SCORES_SCHEMA).repartition(3)
    group_cols = ["run", "part"]
    assert_rows(
        packed_auc(scores_df, group_cols, size),
        roc_auc(scores_df, group_cols).collect(),
    )


def test_empty_input_returns_no_groups(frame):
    assert packed_auc(frame([], SCORES_SCHEMA), ["run"]).collect() == []


def test_large_group_is_split_into_balanced_slices(spark):
    scores_df = spark.range(40_000).selectExpr(
        "0 AS run", "id % 3 = 0 AS is_positive", "1 + hash(id) / 1e15 AS score"
    )
    slices_df = slice_blocks(pack_scores(scores_df, ["run"], 4_000), ["run"], 4_000)
    sizes = [
        row.n_positive + row.n_negative
        for row in count_pairs(slices_df, ["run"]).collect()
    ]
    assert sum(sizes) == 40_000 and max(sizes) < 5_000


def test_permutation_importance_bounds_partition_size(spark, frame, monkeypatch):
    original_saved_model_aucs = model_review.saved_model_aucs
    max_partition_sizes = []

    def saved_model_aucs_spy(input_df, *args):
        partition_counts_df = input_df.groupBy(spark_partition_id()).count()
        max_partition_sizes.append(partition_counts_df.agg(F.max("count")).first()[0])
        return original_saved_model_aucs(input_df, *args)

    monkeypatch.setattr(frames, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(model_review, "saved_model_aucs", saved_model_aucs_spy)
    df = make_toy_df(spark, range(3_000))
    weights_df = frame([(1, "m", "u", None, 0.0, 1.0)], SCHEMAS["model_weights"])
    nodes_df = frame([], SCHEMAS["model_nodes"])
    result_df = model_review.permutation_importance(df, SPEC, weights_df, nodes_df)
    assert_rows(result_df.filter("shuffled_auc != auc").select("column_name"), [("u",)])
    assert max_partition_sizes[0] < 1_500
