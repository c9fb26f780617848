"""Pack a parameter grid's scores into the sorted blocks used to compute AUC."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.frames import ROWS_PER_TASK
from foldwise.operators.auc import to_blocks
from foldwise.operators.score_blocks import score_and_pack

# Each block is keyed by the candidate's index in the grid and the score name.
BLOCK_KEY_SCHEMA = pa.schema([("param_index", pa.int32()), ("score_name", pa.string())])

# Maps a batch of ``index_features`` feature columns to each candidate's index and named scores.
GridScorer = Callable[[list[np.ndarray]], Iterator[tuple[int, dict[str, np.ndarray]]]]


def blocks_from_rows(scored_df: DataFrame, scores: Sequence[str]) -> DataFrame:
    """Pack ``(param_index, label, *scores)`` rows into sorted score blocks."""
    unpivoted_df = scored_df.unpivot(
        ["param_index", "label"], list(scores), "score_name", "score"
    )
    return to_blocks(unpivoted_df, BLOCK_KEY_SCHEMA.names)


def blocks_from_scorer(
    indexed_df: DataFrame, scorer: GridScorer, scores: Sequence[str]
) -> DataFrame:
    """Score and pack ``index_features`` output in a single pass, regardless of grid size."""

    def score_batch(inputs: list[np.ndarray]) -> Iterator[tuple[dict, np.ndarray]]:
        for param_index, scores_by_name in scorer(inputs):
            for name in scores:
                yield {"param_index": param_index, "score_name": name}, scores_by_name[
                    name
                ]

    return score_and_pack(indexed_df, score_batch, BLOCK_KEY_SCHEMA, ROWS_PER_TASK)
