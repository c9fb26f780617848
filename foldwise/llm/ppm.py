"""Score texts with a byte-level prediction by partial matching (PPM) model trained on a corpus.

Each symbol is encoded in the longest known context. If it was never seen in that context, the model
encodes an escape and backs off to a shorter context. The escape count is the number of distinct
symbols in the context (Moffat's method C), and symbols seen in the longer context are excluded from
the shorter one. The empty context backs off to a uniform distribution over unseen symbols.

The trie is a table with one row per context. Symbol sequences are packed into integers of nonzero
9-bit digits, so a node's children and its backoff context can be computed arithmetically.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    log10,
    map_from_entries,
    map_keys,
    max_by,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
)

from foldwise.llm.arrays import sizes_to_offsets, to_list_array, flatten_bytes
from foldwise.llm.documents import KEY_COLUMNS
from foldwise.llm.item_sums import Splitter, count_items, sum_item_values
from foldwise.llm.skew import get_most_frequent
from foldwise.operators.joins import salted_join
from foldwise.workspace import materialize

MAX_ORDER = 6

_DIGIT_BITS = 9
_DIGIT = 2**_DIGIT_BITS
# Bytes map to symbols 1 to 256. This symbol marks the end of a text and pads its initial contexts.
_BOUNDARY_SYMBOL = 257


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model.

    Attributes:
        order: Maximum context length in bytes.
        fold_case: Whether ASCII letters are lowercased.
        trie: One row per ``context``, with next-symbol ``counts``, their ``total`` including
            escapes, and ``escape``, the log10 backoff weight.
    """

    order: int
    fold_case: bool
    trie: DataFrame


def train_ppm(docs: DataFrame, order: int = 4, fold_case: bool = True) -> PpmModel:
    """Train a PPM model on untruncated texts. The trie is not pruned, so it grows with the corpus.

    Null text is treated as empty and rows are not deduplicated. Empty input gives a uniform model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    gram = col("gram")
    nodes = materialize(
        count_items(docs, _build_splitter(order, fold_case))
        .select(explode(_suffixes(col("item"), range(1, order + 2))).alias("gram"), "n")
        .groupBy(gram)
        .agg(F.sum("n").alias("n"))
        .groupBy(shiftright(gram, _DIGIT_BITS).alias("context"))
        .agg(
            map_from_entries(collect_list(struct(_last_symbol(gram), "n"))).alias(
                "counts"
            ),
            (F.sum("n") + count("*")).alias("total"),
        )
    )
    return PpmModel(order, fold_case, materialize(_with_escapes(nodes, order)))


def score_ppm(
    docs: DataFrame, model: PpmModel, max_broadcast_grams: int = 1_000_000
) -> DataFrame:
    """Compute the code length of each text, including its end symbol.

    Returns one row per distinct ``KEY_COLUMNS`` value, with ``n_symbols``, ``score`` (the log10
    probability) and ``bits_per_symbol``. Null text is treated as empty and has only the end symbol.
    Texts are never truncated. ``max_broadcast_grams`` affects performance only.
    """
    max_order_nodes = model.trie.filter(col("context") >= _DIGIT**model.order // _DIGIT)
    grams = max_order_nodes.select(
        "context", "total", explode("counts").alias("symbol", "n")
    ).select(
        (col("context") * _DIGIT + col("symbol")).alias("item"),
        log10(col("n") / col("total")).alias("value"),
        "n",
    )
    doc_totals = sum_item_values(
        docs,
        _build_splitter(model.order, model.fold_case),
        get_most_frequent(grams, max_broadcast_grams),
        partial(_compute_log_probabilities, model=model),
    )
    return doc_totals.select(
        *KEY_COLUMNS,
        col("n_items").alias("n_symbols"),
        col("total").alias("score"),
        (-col("total") / log10(lit(2)) / col("n_items")).alias("bits_per_symbol"),
    )


def _with_escapes(nodes: DataFrame, order: int) -> DataFrame:
    """Add each context's ``escape`` weight, adjusted for symbol exclusion.

    Any symbol seen in a context is also seen in its backoff context, so an escape excludes exactly
    the current context's symbols. The reduction in the backoff total can therefore be precomputed.
    """
    context = col("context")
    counts = col("counts")
    backoff = array_max(
        F.filter(_suffixes(context, range(order + 1)), lambda x: x < context)
    )
    backoff_nodes = nodes.toDF("shorter", "shorter_counts", "shorter_total")
    excluded_count = aggregate(
        map_keys(counts),
        lit(0).cast("bigint"),
        lambda acc, symbol: acc + col("shorter_counts")[symbol],
    )
    n_unseen = greatest(_BOUNDARY_SYMBOL - size(counts), lit(1))
    scale_factor = when(context == 0, 1 / n_unseen).otherwise(
        col("shorter_total") / (col("shorter_total") - excluded_count)
    )
    escape = log10(size(counts) / col("total") * scale_factor)
    joined = nodes.withColumn("shorter", backoff).join(backoff_nodes, "shorter", "left")
    return joined.select(*nodes.columns, escape.alias("escape"))


def _compute_log_probabilities(grams: DataFrame, model: PpmModel) -> DataFrame:
    """Sum each n-gram's escape weights and log10 probability in the longest matching context."""
    item, context = col("item"), col("context")
    contexts = _suffixes(shiftright(item, _DIGIT_BITS), range(model.order + 1))
    lookups = grams.distinct().withColumn("context", explode(contexts))
    log_prob = log10(try_element_at("counts", _last_symbol(item)) / col("total"))
    escapes = F.sum(when(isnull("share"), col("escape").cast("decimal(18, 14)")))
    match_log_prob = max_by("share", when(isnotnull("share"), context))
    uniform = -log10(lit(_BOUNDARY_SYMBOL))
    return (
        salted_join(
            lookups,
            model.trie,
            ["context"],
            "left",
            spread_by=["item"],
            only=context < _DIGIT,
        )
        .withColumn("share", log_prob)
        .groupBy(item)
        .agg(
            coalesce(escapes + match_log_prob, escapes, match_log_prob, uniform).alias(
                "value"
            )
        )
    )


def _suffixes(symbols: Column, lengths: range) -> Column:
    return array(*(symbols.bitwiseAND(_DIGIT**length - 1) for length in lengths))


def _last_symbol(symbols: Column) -> Column:
    return (symbols % _DIGIT).cast("smallint")


def _build_splitter(order: int, fold_case: bool) -> Splitter:
    return Splitter(
        partial(_extract_ngrams, order=order, fold_case=fold_case), "BIGINT"
    )


def _extract_ngrams(texts: pa.Array, order: int, fold_case: bool) -> pa.ListArray:
    """Return each text's packed n-grams: every symbol with its ``order`` preceding symbols."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts) if fold_case else texts)
    symbols = np.insert(data.astype(np.int16) + 1, offsets[1:], _BOUNDARY_SYMBOL)
    offsets = sizes_to_offsets(np.diff(offsets) + 1)
    grams = symbols.astype(np.int64)
    for lag in range(1, order + 1):
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = _BOUNDARY_SYMBOL
        grams |= np.left_shift(symbols, lag * _DIGIT_BITS, dtype=np.int64)
    return to_list_array(grams, offsets)
