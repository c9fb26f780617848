"""Jobs that load archived census CSV lines into typed tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldwise.frames import local_frame
from foldwise.operators.sampling import assign_split, select_features, split_counts
from foldwise.sources.census import CENSUS, CENSUS_SCHEMA
from foldwise.sources.csv_tables import read_table, register_csv
from foldwise.sources.datasets import load
from foldwise.sources.line_archive import restore_files
from foldwise.sources.quarantine import load_clean
from foldwise.sources.tables import replace_table
from foldwise.sources.versions import PendingVersion, VersionLog
from foldwise.workspace import output_folder

CENSUS_TABLE = "census"


def declare_census_table(
    spark: SparkSession, csv_dir: str, *, header: bool = True
) -> DataFrame:
    """Register a directory of CSV files as the external table ``census`` and read it by name."""
    register_csv(spark, CENSUS_TABLE, csv_dir, CENSUS_SCHEMA, header=header)
    return read_table(spark, CENSUS_TABLE)


def census_table_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Restore the CSV files and read them through a typed external table, without cleaning.

    The first non-blank line of each file is treated as a header, regardless of its content.
    """
    version_log = VersionLog(spark, output_folder(spark, output, "census-csv"))
    version = PendingVersion(
        version_log, partial(restore_files, load(spark, data_dir, "census_lines"))
    )
    return declare_census_table(spark, version.publish(alone=True).folder)


def store_set_sizes(assigned: DataFrame, folder: str) -> dict[str, int]:
    """Write the row count of each ``split`` to ``folder/set_sizes`` and return the counts."""
    sizes = split_counts(assigned)
    sizes_df = local_frame(
        assigned.sparkSession, sizes.items(), "split STRING, n_rows BIGINT"
    )
    replace_table(sizes_df.coalesce(1), f"{folder}/set_sizes")
    return sizes


def census_train_test_split(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply a seeded 70/30 random split to keyless CSV rows; write ``rows`` and ``set_sizes``."""
    output_dir = output_folder(spark, output, "census-split")
    census = census_table_load(spark, data_dir, output=f"{output_dir}/csv")
    features = select_features(census, replace(CENSUS, key=None))
    split_df = assign_split(features).select("split", *features.columns)
    stored_df = replace_table(split_df, f"{output_dir}/rows")
    store_set_sizes(stored_df, output_dir)
    return stored_df


def census_clean_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load and clean CSV lines without dropping records; flag malformed lines with a ``reason``."""
    lines = load(spark, data_dir, "census_lines")
    parsed_df = load_clean(
        lines, CENSUS_SCHEMA, output_folder(spark, output, "census-clean")
    )
    return parsed_df.drop("line_text", "outcome")
