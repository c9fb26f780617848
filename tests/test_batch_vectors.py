"""Test that the feature vectors passed to solvers match the saved pipeline's output."""

from dataclasses import replace

import pytest

from foldwise.learning.batches import assemble_vectors
from foldwise.learning.training_set import TrainingSet
from tests.toy_problem import SPEC, make_toy_df


@pytest.mark.parametrize(
    ("spec", "policy", "kept"),
    [
        (SPEC, "error", "true"),
        (SPEC, "keep", "true"),
        (SPEC, "skip", "shape = 'box'"),
        (replace(SPEC, numeric=()), "skip", "true"),
        (replace(SPEC, categorical=()), "skip", "true"),
    ],
)
def test_batch_vectors_match_encoder_output_in_order(spark, spec, policy, kept):
    training = TrainingSet.from_rows(make_toy_df(spark).filter(kept), spec, policy)
    encoded = training.encode(training.rows)
    assembled = assemble_vectors(training.rows, spec, training.slots, encoded.schema)
    actual, expected = (
        [(label, features.toArray().tolist()) for label, features in df.collect()]
        for df in (assembled, encoded)
    )
    assert actual == expected and assembled.schema == encoded.schema
