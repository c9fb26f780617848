"""Save and load fitted corpus models, so that a model can be fit once and score many corpora.

A model folder contains a human-readable ``metadata/model.json``. A language model's trie grows with
its corpus, so it is stored separately as the Parquet table ``trie``. The JSON is written last and
atomically, so a partially saved model cannot be loaded.
"""

from __future__ import annotations

import json
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from foldwise.llm.ppm import PpmModel
from foldwise.llm.quality_model import AdditiveModel, Term
from foldwise.llm.quality_rules import Condition, DecisionList
from foldwise.llm.text_statistics import FEATURES
from foldwise.llm.toxicity import ToxicityModel
from foldwise.sources.filesystem import try_create_folder, exists, list_names, read_text

CorpusModel = AdditiveModel | DecisionList | ToxicityModel | PpmModel

_METADATA_DIR = "metadata"
_MODEL_FILE = "model.json"
_TRIE_DIR = "trie"


def save_model(spark: SparkSession, model: CorpusModel, folder: str) -> None:
    """Write ``model`` to a new or empty ``folder`` on any file system that Spark can access."""
    model_json = json.dumps(
        _serialize_model(model), default=_to_serializable, ensure_ascii=False, indent=1
    )
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    if isinstance(model, PpmModel):
        model.trie.write.parquet(f"{folder}/{_TRIE_DIR}")
    if not try_create_folder(
        spark, f"{folder}/{_METADATA_DIR}", _MODEL_FILE, model_json
    ):
        raise FileExistsError(f"another model was saved to {folder} meanwhile")


def load_model(spark: SparkSession, folder: str) -> CorpusModel:
    """Load the model saved in ``folder``. Its scores are identical to the original model's."""
    path = f"{folder}/{_METADATA_DIR}/{_MODEL_FILE}"
    if not exists(spark, path):
        raise FileNotFoundError(f"{folder} holds no complete model")
    match json.loads(read_text(spark, path)):
        case {
            "kind": "quality",
            "features": features,
            "intercept": intercept,
            "terms": terms,
        }:
            if features != list(FEATURES):
                raise ValueError(
                    f"the model in {folder} was fitted on other text statistics"
                )
            return AdditiveModel(
                intercept, tuple(_deserialize_term(**term) for term in terms)
            )
        case {"kind": "rules", "rules": rules}:
            return DecisionList(
                tuple(
                    tuple(Condition(**condition) for condition in rule)
                    for rule in rules
                )
            )
        case {"kind": "toxicity", "bias": bias, "weights": weights}:
            return ToxicityModel(bias, weights)
        case {"kind": "language", "order": order, "fold_case": fold_case}:
            return PpmModel(
                order, fold_case, spark.read.parquet(f"{folder}/{_TRIE_DIR}")
            )
    raise ValueError(f"{path} describes no corpus model")


def _serialize_model(model: CorpusModel) -> dict[str, Any]:
    match model:
        case AdditiveModel():
            return {"kind": "quality", "features": list(FEATURES), **vars(model)}
        case DecisionList():
            return {"kind": "rules", **vars(model)}
        case ToxicityModel():
            return {"kind": "toxicity", **vars(model)}
        case PpmModel():
            return {
                "kind": "language",
                "order": model.order,
                "fold_case": model.fold_case,
            }
    raise TypeError(f"{type(model).__name__} is no corpus model")


def _to_serializable(part: np.ndarray | Term | Condition) -> list | dict:
    return part.tolist() if isinstance(part, np.ndarray) else vars(part)


def _deserialize_term(
    features: list[int], edges: list[list[float]], table: list
) -> Term:
    return Term(tuple(features), tuple(map(np.array, edges)), np.array(table))
