"""Tests that task size stays bounded when comparing saved models with a retrained model."""

from foldwise import frames
from foldwise.learning.experiment import RunSettings
from foldwise.operators import model_review
from foldwise.plans import reviews


def test_holdout_partition_count_scales_with_score_count(spark, data_dir, monkeypatch):
    original_saved_model_aucs = model_review.saved_model_aucs
    partition_counts = []

    def saved_model_aucs_spy(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_saved_model_aucs(df, *args)

    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(model_review, "saved_model_aucs", saved_model_aucs_spy)
    monkeypatch.setattr(
        reviews, "default_run", lambda algorithm: RunSettings([algorithm.candidate()])
    )
    saved_models = (
        reviews.retrain_and_promote(spark, data_dir)
        .filter("model_id != 'retrained'")
        .collect()
    )
    assert (
        100 < sum(model.n_test for model in saved_models) <= 100 * partition_counts[0]
    )
