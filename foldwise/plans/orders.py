"""Jobs that reuse the training pipeline on the orders schema to predict large orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, rint, when

from foldwise.learning.algorithms import LOGISTIC_REGRESSION
from foldwise.learning.algorithms.base import RAW
from foldwise.learning.encoding import OnInvalid
from foldwise.learning.fitting import fit
from foldwise.learning.training_set import TrainingSet
from foldwise.operators.auc import roc_auc
from foldwise.operators.joins import LookupTable
from foldwise.operators.sampling import TEST, TRAIN, assign_split, filter_split
from foldwise.sources.datasets import load
from foldwise.sources.tables import replace_table
from foldwise.spec import FeatureSpec
from foldwise.workspace import new_folder

ORDERS = FeatureSpec(
    label="size_class",
    numeric=(
        "n_lines",
        "total_qty",
        "max_price",
        "max_discount",
        "total_price",
        "balance",
    ),
    categorical=("status", "priority", "segment", "region_name", "line_status"),
    key="order_id",
    classes=("small", "large"),
)

# An order is large if its line item total exceeds this threshold.
LARGE_ORDER_CENTS = 300_000 * 100


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled feature row per order that has line items and a customer with a region."""
    is_large = F.sum(rint(F.round("l_extendedprice", 2) * 100)) > LARGE_ORDER_CENTS
    line_item_stats = (
        load(spark, data_dir, "lineitem")
        .groupBy(col("l_orderkey").alias("order_id"))
        .agg(
            when(is_large, "large").otherwise("small").alias("size_class"),
            count("*").cast("double").alias("n_lines"),
            F.sum("l_quantity").alias("total_qty"),
            F.max("l_extendedprice").alias("max_price"),
            F.max("l_discount").alias("max_discount"),
            F.min("l_linestatus").alias("line_status"),
        )
    )
    orders = load(spark, data_dir, "orders").select(
        col("o_orderkey").alias("order_id"),
        col("o_custkey").alias("customer_id"),
        col("o_totalprice").alias("total_price"),
        col("o_orderstatus").alias("status"),
        col("o_orderpriority").alias("priority"),
    )
    customers = LookupTable(_load_customers(spark, data_dir), ["customer_id"])
    enriched_orders = customers.join_to(orders, spread_by=["order_id"])
    return enriched_orders.join(line_item_stats, "order_id").select(ORDERS.columns)


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    # Safe to broadcast: nation and region are fixed-size dimension tables (25 and 5 rows).
    nations, regions = (
        broadcast(load(spark, data_dir, name)) for name in ("nation", "region")
    )
    return (
        load(spark, data_dir, "customer")
        .join(nations, col("c_nationkey") == col("n_nationkey"))
        .join(regions, col("n_regionkey") == col("r_regionkey"))
        .select(
            col("c_custkey").alias("customer_id"),
            greatest("c_acctbal", lit(0.0)).alias("balance"),
            col("c_mktsegment").alias("segment"),
            col("r_name").alias("region_name"),
        )
    )


def order_size_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an untuned logistic regression to predict large orders and return its holdout AUC."""
    split_df = assign_split(order_features(spark, data_dir), ORDERS.key)
    stored_df = replace_table(split_df, new_folder(spark, "order-features"))
    train = filter_split(stored_df, TRAIN)
    test = filter_split(stored_df, TEST)
    training = TrainingSet.from_rows(train, ORDERS, OnInvalid.SKIP, folds=None)
    model = fit(training, LOGISTIC_REGRESSION.candidate())
    scores = LOGISTIC_REGRESSION.score_model(
        model, training, test.filter(training.can_score())
    )
    return roc_auc(scores.withColumnRenamed(RAW, "score")).select(
        lit(LOGISTIC_REGRESSION.name).alias("algorithm"),
        lit(training.profile.n_rows).cast("bigint").alias("n_train"),
        (col("n_positive") + col("n_negative") + col("n_dropped")).alias("n_test"),
        "auc",
    )
