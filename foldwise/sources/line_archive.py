"""Restore CSV files from an archive table of ``(file_id, line_no, line_text)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldwise.sources import filesystem

# Extracts the file ID from the path of a restored file.
FILE_ID_PATTERN = r"/(-?[0-9]+)\.csv$"


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write each archived file to a single ``folder/<file_id>.csv``, preserving line order.

    Range partitioning by file ID gives each task roughly the same number of lines. Spark cannot
    set output file names, so each file is staged and then atomically renamed to its final path.
    """
    spark = lines.sparkSession
    staging = filesystem.GeneratedName("_restoring")
    sorted_df = lines.repartitionByRange("file_id").sortWithinPartitions(
        "file_id", "line_no"
    )
    try:
        staging_path = staging.under(folder)
        writer = sorted_df.select("file_id", "line_text").write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy("file_id").text(staging_path)
        for name in filesystem.list_names(spark, staging_path):
            if name.startswith("file_id="):
                part_file = filesystem.list_names(spark, f"{staging_path}/{name}")[-1]
                target_path = f"{folder}/{name.removeprefix('file_id=')}.csv"
                filesystem.rename(
                    spark, f"{staging_path}/{name}/{part_file}", target_path
                )
    finally:
        staging.remove_from(spark, folder)
