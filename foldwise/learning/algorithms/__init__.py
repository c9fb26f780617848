"""The four supported classifiers and their default hyperparameters."""

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)

from foldwise.learning.algorithms.linear import LogisticAlgorithm, NaiveBayesAlgorithm
from foldwise.learning.algorithms.trees import (
    DecisionTreeAlgorithm,
    RandomForestAlgorithm,
)

# Each algorithm's name in the run store, default parameter grid and untuned hyperparameters.
LOGISTIC_REGRESSION = LogisticAlgorithm(
    "Logistic Regression",
    LogisticRegression,
    axes={
        "regParam": (0.01, 0.5, 2.0),
        "elasticNetParam": (0.0, 0.5, 1.0),
        "maxIter": (1, 5, 10),
    },
    untuned={"regParam": 0.01, "maxIter": 10},
)
DECISION_TREE = DecisionTreeAlgorithm(
    "Decision Tree",
    DecisionTreeClassifier,
    axes={"maxDepth": (1, 2, 6, 10), "maxBins": (20, 40, 80)},
    untuned={"maxDepth": 6},
)
NAIVE_BAYES = NaiveBayesAlgorithm(
    "Naive Bayes",
    NaiveBayes,
    axes={"smoothing": (0.0, 0.5, 1.0, 2.0, 5.0, 10.0, 20.0)},
    untuned={"smoothing": 1.0},
)
RANDOM_FOREST = RandomForestAlgorithm(
    "Random Forest",
    RandomForestClassifier,
    axes={"maxDepth": (2, 4, 6), "maxBins": (20, 60), "numTrees": (5, 20)},
    untuned={"maxDepth": 6, "numTrees": 20},
)

ALGORITHMS = (LOGISTIC_REGRESSION, DECISION_TREE, NAIVE_BAYES, RANDOM_FOREST)
