"""Binary-classification experiments on large tables: prepare, tune, evaluate, record and score."""

from foldwise.learning.algorithms import (
    ALGORITHMS,
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
)
from foldwise.learning.experiment import RunSettings, run_experiment, run_experiments
from foldwise.learning.fitting import fit
from foldwise.learning.prediction import class_column, predict
from foldwise.learning.profile import TrainingDataError
from foldwise.learning.training_set import TrainingSet
from foldwise.learning.tuning import cross_validate, rank_candidates
from foldwise.operators.auc import label_scores, roc_auc
from foldwise.operators.roc import roc_curve
from foldwise.operators.runs import leaderboard, search_runs
from foldwise.operators.sampling import train_test
from foldwise.sources.csv_tables import drop_table, read_table, register_csv
from foldwise.sources.model_files import list_artifacts, load_model, save_model
from foldwise.sources.run_store import RunStore
from foldwise.spec import FeatureSpec

__all__ = [
    "ALGORITHMS",
    "DECISION_TREE",
    "LOGISTIC_REGRESSION",
    "NAIVE_BAYES",
    "RANDOM_FOREST",
    "FeatureSpec",
    "RunSettings",
    "RunStore",
    "TrainingDataError",
    "TrainingSet",
    "class_column",
    "cross_validate",
    "drop_table",
    "fit",
    "label_scores",
    "leaderboard",
    "list_artifacts",
    "load_model",
    "predict",
    "rank_candidates",
    "read_table",
    "register_csv",
    "roc_auc",
    "roc_curve",
    "run_experiment",
    "run_experiments",
    "save_model",
    "search_runs",
    "train_test",
]
