"""Tests that model tables score the same whether or not they can be inlined in the query plan."""

import random
from statistics import mean

import pytest

from foldwise.operators.arrivals import classify_persons, get_scorable_forms
from foldwise.operators.linear_scoring import score_weight_table
from foldwise.operators.tree_scoring import score_node_table
from foldwise.plans import scoring_sql
from foldwise.sources.census import ARRIVALS, CENSUS
from foldwise.sources.datasets import SCHEMAS, load
from foldwise.sources.quarantine import quarantine_rows, score_to_table
from foldwise.sources.tables import VersionedTable
from foldwise.spec import FeatureSpec
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_rows, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=2)


@pytest.mark.parametrize("max_inline", [1, 10_000])
@pytest.mark.parametrize(
    ("score", "table", "sql"),
    [
        (score_weight_table, "model_weights", scoring_sql.SCORE_SAVED_LINEAR),
        (score_node_table, "model_nodes", scoring_sql.SCORE_SAVED_TREES),
    ],
    ids=["linear", "trees"],
)
def test_scoring_matches_sql_with_and_without_inlining(
    spark, odd_dir, score, table, sql, max_inline
):
    forms_df = get_scorable_forms(load(spark, odd_dir, "census_arrivals"), ARRIVALS)
    scored_df = score(
        forms_df, ARRIVALS, load(spark, odd_dir, table), max_inline=max_inline
    )
    assert_same_rows(scored_df.toArrow(), run_sql(sql, odd_dir))


@pytest.mark.parametrize("max_inline", [0, 10_000])
def test_rows_with_duplicate_keys_are_scored_independently(frame, max_inline):
    df = frame([(1, 3.0), (1, 3.0), (1, 9.0)], "id INT, threshold DOUBLE")
    spec = FeatureSpec(None, ("threshold",), (), "id")
    terms = [(1, "m", None, None, 0.0, 1.0), (2, "m", "threshold", None, 0.0, 2.0)]
    tree = [("m", 0, 1, "threshold", 5.0, None, 4, 4)]
    tree += [("m", 0, 2, None, None, None, 3, 1), ("m", 0, 3, None, None, None, 1, 3)]
    weights_df = frame(terms, SCHEMAS["model_weights"])
    nodes_df = frame(tree, SCHEMAS["model_nodes"])
    linear_scores_df = score_weight_table(df, spec, weights_df, max_inline=max_inline)
    assert_rows(linear_scores_df.select("raw_1"), [(7.0,), (7.0,), (19.0,)])
    tree_scores_df = score_node_table(df, spec, nodes_df, max_inline=max_inline)
    assert_rows(tree_scores_df.select("probability"), [(0.25,), (0.25,), (0.75,)])


def build_random_tree(rng, node_no=1, low=0.0, high=1.0):
    """Build a tree that bisects x, keyed by node number, with some early leaves and missing children."""
    midpoint = (low + high) / 2
    is_leaf = node_no >= 256 or (node_no >= 16 and rng.random() < 0.1)
    tree = {
        node_no: (None if is_leaf else "x", midpoint, None, rng.randint(1, 9), node_no)
    }
    for child, bounds in (
        (2 * node_no, (low, midpoint)),
        (2 * node_no + 1, (midpoint, high)),
    ):
        if not is_leaf and (node_no < 16 or rng.random() < 0.9):
            tree |= build_random_tree(rng, child, *bounds)
    return tree


def predict_positive_probability(tree, x, node_no=1):
    column, threshold, _, negatives, positives = tree[node_no]
    child = 2 * node_no + (x > threshold)
    if column and child in tree:
        return predict_positive_probability(tree, x, child)
    return positives / (negatives + positives)


def test_tree_spanning_multiple_batches_is_counted_once(frame):
    rng = random.Random(3)
    models = {
        "forest": [build_random_tree(rng), build_random_tree(rng)],
        "tree": [build_random_tree(rng)],
    }
    assert all(len(tree) > 128 for trees in models.values() for tree in trees)
    nodes = [
        (run_id, tree_no, node_no, *node)
        for run_id, trees in models.items()
        for tree_no, tree in enumerate(trees)
        for node_no, node in tree.items()
    ]
    values = [(n, n / 256) for n in range(257)]
    scored_rows = score_node_table(
        frame(values, "id INT, x DOUBLE"),
        FeatureSpec(None, ("x",), (), "id"),
        frame(nodes, SCHEMAS["model_nodes"]),
        max_inline=128,
    ).collect()
    expected = {
        (run_id, n): mean(predict_positive_probability(tree, x) for tree in trees)
        for run_id, trees in models.items()
        for n, x in values
    }
    assert len(scored_rows) == len(expected)
    assert {
        (row.run_id, row.id): row.probability for row in scored_rows
    } == pytest.approx(expected)


def test_scores_tree_at_max_depth_allowed_by_node_numbering(frame):
    chain = [("m", 0, 2**n - 1, "x", float(n), None, 63 - n, n) for n in range(64)]
    df = frame([(1, 5.0), (2, 40.5), (3, 99.0)], "id INT, x DOUBLE")
    spec = FeatureSpec(None, ("x",), (), "id")
    nodes_df = frame(chain, SCHEMAS["model_nodes"])
    scored_df = score_node_table(df, spec, nodes_df).select("id", "probability")
    assert_rows(scored_df, [(1, 5 / 63), (2, 41 / 63), (3, 1.0)])


def test_each_form_is_scored_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    arrivals_df = load(spark, odd_dir, "census_arrivals")
    scored_df = score_to_table(
        arrivals_df, ARRIVALS, lambda forms_df, _: forms_df, str(tmp_path)
    )
    unscorable_df = VersionedTable(
        spark, f"{tmp_path}/unscorable", "arrival_id BIGINT"
    ).read()
    assert not unscorable_df.isEmpty()
    all_ids = arrivals_df.select("arrival_id").distinct().collect()
    assert_rows(scored_df.select("arrival_id").union(unscorable_df), all_ids)


def test_each_record_is_valid_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    records_df = load(spark, odd_dir, "census_records")
    valid_df, quarantined_df = quarantine_rows(records_df, CENSUS, str(tmp_path))
    assert (
        not valid_df.isEmpty() and quarantined_df.filter("size(faults) = 0").isEmpty()
    )
    assert_rows(valid_df.union(quarantined_df.drop("faults")), records_df.collect())


def test_scoring_without_models_returns_no_rows(spark, odd_dir):
    tables = ("census_arrivals", "model_weights", "model_nodes")
    arrivals_df, weights_df, nodes_df = (load(spark, odd_dir, name) for name in tables)
    assert classify_persons(arrivals_df, ARRIVALS, None, weights_df, nodes_df).isEmpty()
    assert score_weight_table(arrivals_df, ARRIVALS, weights_df.limit(0)).isEmpty()
