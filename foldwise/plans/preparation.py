"""Jobs that split, validate and encode census records. Encoders are fit on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from foldwise.learning.encoding import OnInvalid, describe_slots, explode_nonzero_slots
from foldwise.learning.training_set import TrainingSet
from foldwise.operators import vocabulary
from foldwise.operators.arrivals import get_scorable_forms
from foldwise.operators.sampling import (
    FOLDS,
    TEST,
    TRAIN,
    assign_folds,
    assign_split,
    class_balance,
    filter_split,
)
from foldwise.operators.validation import filter_valid_rows
from foldwise.sources.census import ARRIVALS, CENSUS
from foldwise.sources.datasets import load
from foldwise.sources.quarantine import quarantine_rows
from foldwise.workspace import output_folder


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's label and features with a deterministic 70/30 ``split`` by ID hash."""
    split_df = assign_split(load(spark, data_dir, "census_records"), CENSUS.key)
    return split_df.select(CENSUS.key, "split", CENSUS.label, *CENSUS.features)


def census_sets(
    spark: SparkSession,
    data_dir: str,
    on_invalid: OnInvalid = OnInvalid.SKIP,
    folds: int | None = FOLDS,
) -> tuple[TrainingSet, DataFrame]:
    """Return the training set and test rows from ``keyed_split``."""
    records = keyed_split(spark, data_dir)
    training = TrainingSet.from_rows(
        filter_split(records, TRAIN), CENSUS, on_invalid, folds=folds
    )
    return training, filter_split(records, TEST)


def _load_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(keyed_split(spark, data_dir), CENSUS)


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's row count and class balance, including misspelt and null labels."""
    return class_balance(keyed_split(spark, data_dir), CENSUS.label)


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training record to one of three cross-validation folds."""
    training = filter_split(keyed_split(spark, data_dir), TRAIN)
    return assign_folds(training, CENSUS.key).select(CENSUS.key, "fold")


def training_row_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write valid records, quarantine invalid ones and return one row per validation error."""
    records = load(spark, data_dir, "census_records")
    output_dir = output_folder(spark, output, "validated-records")
    _, quarantined = quarantine_rows(records, CENSUS, output_dir)
    return quarantined.select(CENSUS.key, inline("faults"))


def fold_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unseen categories that would make scoring fail on a validation fold or the test set."""
    records_with_folds = assign_folds(_load_valid_records(spark, data_dir), CENSUS.key)
    return vocabulary.unseen_in_holdouts(
        records_with_folds, CENSUS.categorical, CENSUS.key
    )


def arrival_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary categories in incoming forms for each saved linear model."""
    arrivals = load(spark, data_dir, "census_arrivals")
    weights = load(spark, data_dir, "model_weights")
    return vocabulary.unseen_by_models(arrivals, weights, CENSUS.categorical)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical column's training values by descending frequency."""
    training = filter_split(_load_valid_records(spark, data_dir), TRAIN)
    return vocabulary.fit_vocabulary(training, CENSUS.categorical)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's label both by training frequency and by the fixed class order."""
    records = keyed_split(spark, data_dir)
    training = filter_split(records, TRAIN)
    binary_label = vocabulary.encode_binary_label(CENSUS.label, CENSUS.classes).alias(
        "pinned_label"
    )
    labelled = vocabulary.label_by_frequency(
        records, training, CENSUS.label, CENSUS.key
    )
    return labelled.select(CENSUS.key, "label", binary_label)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and one-hot slot of each categorical value in the valid records."""
    records = _load_valid_records(spark, data_dir)
    vocab = category_index(spark, data_dir)
    return vocabulary.one_hot_positions(records, vocab, CENSUS.categorical, CENSUS.key)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the valid records and return their labels and non-zero feature vector slots."""
    training, _ = census_sets(spark, data_dir, folds=None)
    encoded = training.encoder.transform(_load_valid_records(spark, data_dir))
    slots = explode_nonzero_slots(encoded, keep=[CENSUS.key, "split", "label"])
    return slots.select(CENSUS.key, "slot", "split", "label", "slot_value")


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each feature vector slot, with the training statistics used for standardization."""
    return describe_slots(
        filter_split(_load_valid_records(spark, data_dir), TRAIN), CENSUS
    )


def arrival_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming form's non-zero slots; null and unseen categories encode as all zeros."""
    training, _ = census_sets(spark, data_dir, OnInvalid.KEEP, folds=None)
    forms = get_scorable_forms(load(spark, data_dir, "census_arrivals"), ARRIVALS)
    return explode_nonzero_slots(training.encoder.transform(forms), keep=[ARRIVALS.key])
