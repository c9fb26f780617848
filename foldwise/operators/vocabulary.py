"""Build and apply categorical vocabularies as DataFrames, for columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from foldwise.operators.joins import LookupTable
from foldwise.operators.ordering import rank_groups
from foldwise.operators.sampling import TEST, TRAIN
from foldwise.spec import FeatureSpec

CATEGORY_KEY = ["column_name", "category"]


def unpivot_categories(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(*keep, column_name, category)`` rows, including nulls."""
    string_columns = [col(name).cast("string").alias(name) for name in columns]
    return rows.unpivot(list(keep), string_columns, *CATEGORY_KEY)


def unpivot_model_inputs(
    rows: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot unencoded model inputs into ``(*keep, column_name, category, value)`` rows.

    Each input row yields one row for the intercept (null column, value 1), one per numeric
    feature (null category) and one per categorical feature (value 1).
    """

    def build_term(column: str | None, category: Column, value: Column) -> Column:
        return struct(
            lit(column).cast("string").alias("column_name"),
            category.cast("string").alias("category"),
            value.cast("double").alias("value"),
        )

    one = lit(1)
    null_category = lit(None).cast("string")
    terms = [
        build_term(None, null_category, one),
        *(build_term(name, null_category, col(name)) for name in spec.numeric),
        *(build_term(name, col(name), one) for name in spec.categorical),
    ]
    return rows.select(*keep, inline(array(*terms)))


def fit_vocabulary(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null values from 0, by descending frequency and then by code point.

    Returns ``(column_name, category, n_rows, category_index)``.
    """
    counts = (
        unpivot_categories(train_df, columns)
        .filter(col("category").isNotNull())
        .groupBy(CATEGORY_KEY)
        .agg(count("*").alias("n_rows"))
    )
    ranked = rank_groups(counts, ["column_name"], [desc("n_rows"), "category"])
    return ranked.select(
        *counts.columns, (col("place") - 1).cast("int").alias("category_index")
    )


def one_hot_positions(
    rows: DataFrame, vocabulary: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Compute the one-hot encoding position for every row and column.

    Returns the ``category_index``, the ``vector_size`` and the ``hot_slot`` that holds the 1.
    The last category and unseen values encode as all zeros, so their ``hot_slot`` is null.
    """
    lookup = LookupTable(vocabulary.drop("n_rows"), CATEGORY_KEY)
    vector_sizes = lookup.table.groupBy("column_name").agg(
        F.max("category_index").alias("vector_size")
    )
    index = col("category_index")
    return (
        lookup.join_to(
            unpivot_categories(rows, columns, keep=[key]), "left", spread_by=[key]
        )
        .join(broadcast(vector_sizes), "column_name", "left")
        .select(
            key,
            "column_name",
            index,
            coalesce("vector_size", lit(0)).alias("vector_size"),
            when(index < col("vector_size"), index).alias("hot_slot"),
        )
    )


def label_by_frequency(
    rows: DataFrame, train_df: DataFrame, column: str, key: str
) -> DataFrame:
    """Add ``label``: the class index by descending training frequency, or null if unseen."""
    labels = fit_vocabulary(train_df, [column]).select(
        col("category").alias(column),
        col("category_index").cast("double").alias("label"),
    )
    return LookupTable(labels, [column]).join_to(rows, "left", spread_by=[key])


def encode_binary_label(column: str, classes: Sequence[str]) -> Column:
    """Encode the first class as 0, the second as 1 and anything else as null."""
    negative, positive = classes
    label = col(column).cast("string")
    return when(label == negative, 0.0).when(label == positive, 1.0)


def unseen_in_holdouts(
    split_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Find categories in a validation fold or the test set that are absent from its training rows.

    ``split_df`` must have ``split`` and ``fold`` columns. Returns ``holdout`` (``fold_<n>`` or
    ``test``), the category, and its ``n_rows`` and smallest key (``first_<key>``) in that holdout.
    """
    holdout = when(col("split") == TRAIN, concat(lit("fold_"), "fold")).otherwise(TEST)
    counts = (
        unpivot_categories(
            split_df.withColumn("holdout", holdout), columns, keep=["holdout", key]
        )
        .groupBy("holdout", *CATEGORY_KEY)
        .agg(count("*").alias("n_rows"), F.min(key).alias(f"first_{key}"))
    )
    n_fold_rows = when(col("holdout") != TEST, col("n_rows")).otherwise(0)
    category_window = Window.partitionBy(CATEGORY_KEY)
    n_train_rows = F.sum(n_fold_rows).over(category_window) - n_fold_rows
    return (
        counts.withColumn("_fitting", n_train_rows)
        .filter("_fitting = 0")
        .drop("_fitting")
    )


def unseen_by_models(
    arrivals: DataFrame, weights: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each linear model, find the categories in ``arrivals`` that it has no coefficient for.

    Returns each category's arrival count, distinct person count and earliest ``sent_at``.
    Categories known to every model, which are the vast majority, are dropped before any shuffle.
    """
    model_categories = weights.select(
        "run_id", col("input_column").alias("column_name"), "category"
    )
    models = weights.select("run_id").distinct()
    shared_categories = (
        model_categories.groupBy(CATEGORY_KEY)
        .agg(count_distinct("run_id").alias("n_models"))
        .filter(col("n_models") == models.agg(count("*")).scalar())
    )
    unpivoted = unpivot_categories(
        arrivals, columns, keep=["arrival_id", "person_id", "sent_at"]
    )
    candidates = (
        LookupTable(shared_categories, CATEGORY_KEY)
        .join_to(unpivoted, "left_anti", spread_by=["arrival_id"])
        .distinct()
        .groupBy(CATEGORY_KEY)
        .agg(
            count("*").alias("n_arrivals"),
            count_distinct("person_id").alias("n_persons"),
            F.min("sent_at").alias("first_sent_at"),
        )
    )
    model_columns = models.withColumn("column_name", explode(lit(list(columns))))
    return (
        LookupTable(model_columns, ["column_name"])
        .join_to(candidates, spread_by=["category"])
        .join(model_categories, ["run_id", *CATEGORY_KEY], "left_anti")
        .select("run_id", *candidates.columns)
    )
