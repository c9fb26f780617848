"""Test save/load round trips for corpus models. The toxic terms are synthetic test data."""

import json

import numpy as np
import pytest

from foldwise.llm.model_files import load_model, save_model
from foldwise.llm.ppm import train_ppm
from foldwise.llm.quality_model import fit_additive_model
from foldwise.llm.quality_rules import Condition, DecisionList
from foldwise.llm.text_statistics import FEATURES
from foldwise.llm.toxicity import ToxicityModel
from tests.llm.corpus import DOCS_SCHEMA

SHORT_AND_NUMERIC = (
    Condition("words", False, 19.5),
    Condition("digit_share", True, 1 / 3),
)


@pytest.mark.parametrize(
    "model",
    [
        DecisionList((SHORT_AND_NUMERIC, SHORT_AND_NUMERIC[1:])),
        DecisionList(()),
        ToxicityModel(-9.0, {"zork": 0.1 + 0.2, "blég*": 2.0, "漢字": 1e-300}),
        ToxicityModel(-9.0, {}),
    ],
)
def test_rules_and_term_weights_round_trip(spark, tmp_path, model):
    save_model(spark, model, f"{tmp_path}/my model")
    assert load_model(spark, f"{tmp_path}/my model") == model


def test_quality_model_round_trips_and_rejects_mismatched_features(spark, tmp_path):
    x_train, x_test = np.random.default_rng(0).random((2, 300, len(FEATURES)))
    x_train[:, 2] = 0
    model = fit_additive_model(
        x_train, (x_train[:, 0] > 0.5) ^ (x_train[:, 1] > 0.5), cycles=3
    )
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert np.array_equal(loaded.probabilities(x_test), model.probabilities(x_test))

    metadata = json.loads((tmp_path / "metadata/model.json").read_text())
    metadata["features"].reverse()
    (tmp_path / "other/metadata").mkdir(parents=True)
    (tmp_path / "other/metadata/model.json").write_text(json.dumps(metadata))
    with pytest.raises(ValueError, match="other text statistics"):
        load_model(spark, f"{tmp_path}/other")


def test_language_model_round_trip_preserves_trie(spark, frame, tmp_path):
    model = train_ppm(
        frame([(1, "Abracadabra"), (2, None)], DOCS_SCHEMA), order=2, fold_case=False
    )
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.order, loaded.fold_case) == (2, False)
    assert loaded.trie.dtypes == model.trie.dtypes
    assert sorted(loaded.trie.collect()) == sorted(model.trie.collect())


def test_partially_saved_model_cannot_be_loaded_or_overwritten(spark, tmp_path):
    (tmp_path / "trie").mkdir()
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        save_model(spark, DecisionList(()), str(tmp_path))
