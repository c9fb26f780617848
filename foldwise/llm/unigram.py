"""A unigram model with add-one (Laplace) smoothing, as a baseline for language model scores."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, octet_length, zeroifnull

from foldwise.llm.arrays import (
    sizes_to_offsets,
    unflatten_bytes,
    to_list_array,
    flatten_bytes,
)
from foldwise.llm.documents import KEY_COLUMNS
from foldwise.llm.item_sums import Splitter, count_items, sum_item_values
from foldwise.llm.skew import get_most_frequent
from foldwise.llm.words import split_lowercase_words
from foldwise.workspace import materialize

_MAX_BROADCAST_WORD_BYTES = 64


def score_unigrams(
    docs: DataFrame, train_docs: DataFrame, max_broadcast_words: int = 250_000
) -> DataFrame:
    """Score ``docs`` using token counts from all rows of ``train_docs``.

    Tokens are a text's ASCII-lowercased words followed by one EOS token. With N training tokens and
    vocabulary size V, a token seen c times has probability (c + 1) / (N + V + 1).

    Returns one row per key (``KEY_COLUMNS``): ``n_tokens``, ``n_known`` (c > 0), ``train_tokens``
    (N) and ``base_score``, the log10 probability. Null text is treated as empty. Training rows are
    not deduplicated. ``max_broadcast_words`` only affects performance.
    """
    splitter = Splitter(_tokenize, "BINARY")
    counts = materialize(count_items(train_docs, splitter))
    n_tokens, vocab_size = counts.agg(zeroifnull(F.sum("n")), count("*")).first()
    log_counts = counts.withColumn("value", log10(col("n") + 1))
    short_words = log_counts.filter(octet_length("item") <= _MAX_BROADCAST_WORD_BYTES)
    frequent_words = get_most_frequent(short_words, max_broadcast_words)
    sums = sum_item_values(
        docs, splitter, frequent_words, lambda rare_words: log_counts.drop("n")
    )
    log_denominator = col("n_items") * math.log10(n_tokens + vocab_size + 1)
    return sums.select(
        *KEY_COLUMNS,
        col("n_items").alias("n_tokens"),
        col("n_valued").alias("n_known"),
        lit(n_tokens).cast("bigint").alias("train_tokens"),
        (col("total") - log_denominator).alias("base_score"),
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and append an empty string as the EOS token."""
    words = split_lowercase_words(texts)
    data, offsets = flatten_bytes(words.values)
    doc_ends = words.offsets.to_numpy()[1:]
    tokens = unflatten_bytes(
        data, np.insert(offsets, doc_ends, offsets[doc_ends]), pa.binary()
    )
    return to_list_array(tokens, sizes_to_offsets(np.diff(words.offsets) + 1))
