"""Test how the built-in jobs load and partition documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from foldwise.llm.jobs import load_documents
from tests.llm.corpus import DOCS_SCHEMA


def test_single_file_is_repartitioned_across_all_cores(spark, frame, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    if n_cores < 3:
        pytest.skip("one file keeps half of the cores busy")
    rows = [(7, "a copy")] * 50 * n_cores + [(None, None), (1, "")]
    frame(rows, DOCS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    docs = load_documents(spark, str(tmp_path))
    partitioned_rows = docs.withColumn("task", spark_partition_id()).collect()
    assert Counter((row.doc_id, row.text) for row in partitioned_rows) == Counter(rows)
    assert max(Counter(row.task for row in partitioned_rows).values()) <= 51


def test_many_files_are_read_without_a_shuffle(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    docs = spark.range(0, 10 * n_cores, 1, n_cores).selectExpr(
        "id AS doc_id", "'some text' AS text"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plan = load_documents(spark, str(tmp_path))._jdf.queryExecution().executedPlan()
    assert "Exchange" not in plan.toString()
