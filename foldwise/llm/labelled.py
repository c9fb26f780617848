"""Sample a bounded number of labelled documents for training the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, avg, broadcast, col, isnotnull, xxhash64

from foldwise.llm.documents import text_or_empty
from foldwise.llm.text_statistics import FEATURES, feature_array
from foldwise.workspace import materialize

MAX_EXAMPLES = 30_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(text, label)`` for at most ``max_examples`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, null ids, and ids with
    conflicting labels are dropped. If an id has several texts, the first in sort order is used.
    The sampled ids are broadcast, so only the sampled texts are shuffled.
    """
    label = col("label").try_cast("double")
    id_hash = xxhash64("doc_id")
    valid_labels = materialize(
        labels.filter(isnotnull("doc_id") & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .filter(label.isin(0, 1))
    )
    # Pre-filter by hash to keep the merge of the per-partition top-k results small.
    fraction = (2 * max_examples + 100) / max(valid_labels.count(), 1)
    sampled_labels = (
        valid_labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(max_examples)
    )
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.select("doc_id", text_or_empty())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(n_partitions, id_hash)
        .select("text", col("label").cast("int"))
    )


def collect_labelled_features(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sample's ``FEATURES`` matrix and labels, sorted by value for determinism."""
    sample = sample_labelled_docs(docs, labels, max_examples)
    rows = sample.select(
        array_append(feature_array(col("text")), col("label"))
    ).collect()
    matrix = np.array(sorted(row[0] for row in rows)).reshape(-1, len(FEATURES) + 1)
    return matrix[:, :-1], matrix[:, -1] == 1
