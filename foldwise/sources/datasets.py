"""Input tables for the built-in jobs, stored at ``<data_dir>/<name>.parquet`` (file or folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.sources.census import CENSUS_SCHEMA, PERSON_SCHEMA

TEXT_ENTRIES = "ARRAY<STRUCT<name: STRING, val: STRING>>"
NUMBER_ENTRIES = "ARRAY<STRUCT<name: STRING, val: DOUBLE>>"

SCHEMAS = {
    "census_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
    "census_records": f"record_id BIGINT, {CENSUS_SCHEMA}",
    "census_arrivals": f"""
        arrival_id BIGINT, person_id BIGINT, sent_at TIMESTAMP_NTZ, {PERSON_SCHEMA}
    """,
    "predictions": """
        run_id STRING, record_id BIGINT, label DOUBLE, raw_prediction ARRAY<DOUBLE>,
        probability ARRAY<DOUBLE>, scored_at TIMESTAMP_NTZ
    """,
    "runs": f"""
        run_id STRING, experiment STRING, algorithm STRING, status STRING,
        start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, tags {TEXT_ENTRIES},
        params {TEXT_ENTRIES}, metrics {NUMBER_ENTRIES}, model_path STRING
    """,
    "tracking_calls": """
        call_id BIGINT, run_id STRING, called_at TIMESTAMP_NTZ, kind STRING, name STRING,
        text_value STRING, number_value DOUBLE
    """,
    "trials": f"""
        run_id STRING, param_index INT, params {TEXT_ENTRIES}, fold INT, auc DOUBLE,
        n_dropped BIGINT, logged_at TIMESTAMP_NTZ
    """,
    "artifact_files": """
        run_id STRING, file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ
    """,
    "model_weights": """
        term_id BIGINT, run_id STRING, input_column STRING, category STRING,
        weight_0 DOUBLE, weight_1 DOUBLE
    """,
    "model_nodes": """
        run_id STRING, tree_no INT, node_no BIGINT, input_column STRING, threshold DOUBLE,
        category STRING, count_0 BIGINT, count_1 BIGINT
    """,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
