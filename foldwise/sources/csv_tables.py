"""Typed external tables over CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.sources import filesystem

MAX_FIELDS = 250_000


def csv_options(
    *,
    header: bool,
    trim: bool = False,
    null_value: str = "",
    max_fields: int = MAX_FIELDS,
) -> dict[str, str]:
    """Build the CSV reader options shared by tables and streams.

    Args:
        header: Skip each file's first non-blank line. There is no default, because skipping
            that line in a headerless file would drop a record.
        trim: Strip leading and trailing whitespace from fields.
        null_value: String to parse as null, in addition to empty fields.
        max_fields: Maximum number of fields per line. Spark's parser preallocates space for
            this many and fails on a line that has more.
    """
    return {
        "header": str(header).lower(),
        "ignoreLeadingWhiteSpace": str(trim).lower(),
        "ignoreTrailingWhiteSpace": str(trim).lower(),
        "nullValue": null_value,
        "maxColumns": str(max_fields),
        "escape": '"',
        "mode": "PERMISSIVE",
        "recursiveFileLookup": "true",
    }


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog if it exists, leaving its data files in place."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table, so dropping it could lose data"
        )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


def register_csv(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    *,
    header: bool,
    **settings: object,
) -> None:
    """Create or replace the external table ``name`` over the CSV files at ``path``.

    Fields map to columns by position. Missing fields and malformed numbers become null, and
    extra fields are ignored. Spark skips lines containing only spaces and control characters,
    such as a single tab; no other lines are dropped. See ``csv_options`` for the settings.
    """
    options = csv_options(header=header, **settings)
    drop_table(spark, name)
    spark.catalog.createTable(
        name,
        filesystem.absolute_uri(spark, path),
        "csv",
        StructType.fromDDL(schema),
        **options,
    )


def read_table(spark: SparkSession, name: str, *, refresh: bool = False) -> DataFrame:
    """Read a catalog table. ``refresh`` reloads its file listing to pick up new files."""
    if refresh:
        spark.catalog.refreshTable(name)
    return spark.table(name)
