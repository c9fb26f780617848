"""Sinks that write valid rows and quarantine invalid ones, so no row is silently dropped."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from foldwise.concurrency import run_in_parallel
from foldwise.operators.arrivals import is_scorable, get_scorable_forms
from foldwise.operators.cleaning import parse_lines
from foldwise.operators.validation import filter_invalid_rows, filter_valid_rows
from foldwise.sources.tables import replace_table
from foldwise.spec import FeatureSpec


def load_clean(lines: DataFrame, schema: str, path: str) -> DataFrame:
    """Parse CSV lines in one pass and write the results to ``path``, replacing any previous load.

    Typed rows go to the ``outcome=accepted`` partition. Rejected lines go to
    ``outcome=quarantined`` with their raw text and rejection reason. Returns both partitions,
    read back from storage.
    """
    is_rejected = col("reason").isNotNull()
    routed_df = parse_lines(lines, schema).withColumns(
        {
            "line_text": when(is_rejected, col("line_text")),
            "outcome": when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )
    return replace_table(routed_df, path, partition_by=["outcome"])


def quarantine_rows(rows: DataFrame, spec: FeatureSpec, folder: str) -> list[DataFrame]:
    """Write every row to either ``folder/usable`` or ``folder/quarantine``; return both tables."""
    return _replace_tables(
        folder,
        usable=filter_valid_rows(rows, spec),
        quarantine=filter_invalid_rows(rows, spec),
    )


def score_to_table(
    incoming_df: DataFrame,
    spec: FeatureSpec,
    score_fn: Callable[[DataFrame, FeatureSpec], DataFrame],
    folder: str,
) -> DataFrame:
    """Apply ``score_fn`` to the deduplicated scorable forms and return the stored scores.

    Scores are written to ``folder/scores``. Other forms are quarantined in ``folder/unscorable``.
    """
    scores_df, _ = _replace_tables(
        folder,
        scores=score_fn(get_scorable_forms(incoming_df, spec), spec),
        unscorable=incoming_df.filter(~is_scorable(spec)).dropDuplicates([spec.key]),
    )
    return scores_df


def _replace_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(replace_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return run_in_parallel(spark, write_tasks)
