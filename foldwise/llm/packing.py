"""Pack documents in order into training sequences, choosing cut points by dynamic programming."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, substring

from foldwise.llm.arrays import sizes_to_offsets, concat_ranges
from foldwise.llm.documents import KEY_COLUMNS
from foldwise.llm.tokens import Vocabulary, tokenize
from foldwise.operators.ordering import running_sum, scan_groups
from foldwise.workspace import (
    materialize,
    releasing_shuffles,
    materialize_as_parquet,
    stored_for_block,
)

_PLAN_SCHEMA = """
    block BIGINT, row BIGINT, start BIGINT, length BIGINT, sequence BIGINT, offset BIGINT
"""


@dataclass(frozen=True)
class PackingRule:
    """Cost model for sequence packing. Penalties are measured in padding tokens.

    Attributes:
        window: Maximum tokens per sequence. Unused positions are padded.
        document_penalty: Cost of splitting a document at a sentence boundary.
        sentence_penalty: Cost of splitting mid-sentence. Such cuts ensure that any text can be
            packed, and are allowed only every ``window // 32`` tokens within a long sentence.
        block_tokens: Approximate token count of a block of consecutive documents, which one task
            packs optimally. Each block starts a new sequence, wasting half a window on average.
    """

    window: int = 2_048
    document_penalty: int = 16
    sentence_penalty: int = 128
    block_tokens: int = 2**21


DEFAULT_RULE = PackingRule()


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, rule: PackingRule = DEFAULT_RULE
) -> DataFrame:
    """Tokenize documents and pack them into sequences in ``doc_id`` order, minimizing total cost.

    Returns one row per document segment: ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id`` (consecutive from 0), ``offset`` (token offset in
    the sequence) and ``ids``, encoded as ``vocabulary.id_type``. Every token belongs to exactly
    one segment. The result is materialized eagerly and does not depend on the partitioning.

    Null or empty text yields only the end token, and long texts span as many sequences as needed.
    Null ids sort last, and texts that share an id are ordered by hash. Rows are not deduplicated.
    """
    tokenized = tokenize(docs, vocabulary).withColumn(
        "row", monotonically_increasing_id()
    )
    id_size = vocabulary.id_type.itemsize
    ids = substring("ids", col("start") * id_size + 1, col("length") * id_size).alias(
        "ids"
    )
    with releasing_shuffles(docs.sparkSession), stored_for_block(tokenized) as tokens:
        segments = tokens.join(_build_packing_plan(tokens, rule), "row")
        return materialize_as_parquet(
            segments.select(
                "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", ids
            )
        )


def choose_cuts(positions: list[int], penalties: list[int], window: int) -> list[int]:
    """Return the minimum-cost cuts from the first position to the last, at most ``window`` apart.

    The token count is fixed, so total padding is a constant plus ``window`` per sequence. The best
    predecessor of a position is therefore the lowest-cost cut within the window, which is tracked
    with a monotonic deque. Ties are broken in favor of the latest cut.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    candidates = deque([0])
    for i in range(1, len(positions)):
        while positions[i] - positions[candidates[0]] > window:
            candidates.popleft()
        predecessors[i] = best = candidates[0]
        costs[i] = cost = costs[best] + window + penalties[i]
        while candidates and costs[candidates[-1]] >= cost:
            candidates.pop()
        candidates.append(i)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[i] for i in reversed(path)]


def _build_packing_plan(tokens: DataFrame, rule: PackingRule) -> DataFrame:
    """Assign segments to sequences from lengths and sentence breaks, without shuffling tokens."""
    sizes = tokens.select(*KEY_COLUMNS, "row", "doc_tokens")
    ordered = scan_groups(
        sizes, [], [*KEY_COLUMNS, "row"], end=running_sum(col("doc_tokens"))
    )
    segments = materialize(
        ordered.drop(*KEY_COLUMNS)
        .join(tokens.select("row", "breaks"), "row")
        .withColumn("block", expr(f"(end - doc_tokens) div {rule.block_tokens}"))
        .groupBy("block")
        .applyInArrow(lambda block: _plan_block(block, rule), _PLAN_SCHEMA)
    )
    sequence_counts = segments.groupBy("block").agg((F.max("sequence") + 1).alias("n"))
    running_totals = scan_groups(
        sequence_counts, [], ["block"], total=running_sum(col("n"))
    )
    sequence_id = col("total") - col("n") + col("sequence")
    return segments.join(running_totals, "block").withColumn("sequence_id", sequence_id)


def _plan_block(block: pa.Table, rule: PackingRule) -> pa.Table:
    block = block.sort_by("end")
    doc_offsets = sizes_to_offsets(block["doc_tokens"].to_numpy())
    positions, penalties = _find_candidate_cuts(
        doc_offsets, block["breaks"].combine_chunks(), rule
    )
    cuts = np.array(choose_cuts(positions.tolist(), penalties.tolist(), rule.window))
    segment_offsets = np.union1d(cuts, doc_offsets)
    starts = segment_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    return pa.table(
        {
            "block": block["block"].take(doc_indices),
            "row": block["row"].take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(segment_offsets),
            "sequence": sequence_indices,
            "offset": starts - cuts[sequence_indices],
        }
    )


def _find_candidate_cuts(
    doc_offsets: np.ndarray, breaks: pa.ListArray, rule: PackingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted token positions where a sequence may end, and their penalties."""
    sentence_cuts = breaks.flatten().to_numpy() + np.repeat(
        doc_offsets[:-1], np.diff(breaks.offsets)
    )
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_cuts]))
    step = max(1, rule.window // 32)
    n_forced = (np.diff(boundaries) - 1) // step
    forced_cuts = np.repeat(boundaries[:-1], n_forced) + step * concat_ranges(
        1, n_forced
    )
    groups = [doc_offsets, sentence_cuts, forced_cuts]
    positions = np.concatenate(groups)
    penalties = np.repeat(
        [0, rule.document_penalty, rule.sentence_penalty], list(map(len, groups))
    )
    order = np.argsort(positions)
    return positions[order], penalties[order]
