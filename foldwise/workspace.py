"""Manage intermediate data in the cluster's shared storage, where it survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foldwise.sources.filesystem import GeneratedName

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="foldwise-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return GeneratedName(purpose).under(shared_folder(spark))


def output_folder(spark: SparkSession, requested_dir: str | None, purpose: str) -> str:
    """Log and return a job's output directory: ``requested_dir`` if given, else a unique path."""
    output_dir = requested_dir or new_folder(spark, purpose)
    logger.info("writing %s to %s", purpose, output_dir)
    return output_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to durable storage so that all downstream reads see the same result."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def materialized_for_block(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the checkpoint when the ``with`` block exits."""
    spark = rows.sparkSession
    checkpointed_df = materialize(rows)
    try:
        yield checkpointed_df
    finally:
        checkpoint_data = getattr(
            spark._jvm, "org.apache.spark.rdd.ReliableRDDCheckpointData"
        )
        checkpoint_data.cleanCheckpoint(
            spark._jsc.sc(), checkpointed_df._jdf.logicalPlan().rdd().id()
        )


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet that is deleted on application exit.

    Prefer this for large rows: it uses less storage and lets readers prune unused columns.
    """
    spark = rows.sparkSession
    name = GeneratedName("table")
    try:
        return _write_and_read_back(rows, name)
    finally:
        name.remove_at_exit(spark, shared_folder(spark))


@contextmanager
def stored_for_block(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_as_parquet``, but delete the files when the ``with`` block exits."""
    spark = rows.sparkSession
    name = GeneratedName("table")
    try:
        yield _write_and_read_back(rows, name)
    finally:
        name.remove_from(spark, shared_folder(spark))


def _write_and_read_back(rows: DataFrame, name: GeneratedName) -> DataFrame:
    path = name.under(shared_folder(rows.sparkSession))
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query instead of waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Spark recomputes lost partitions.

    The cache is populated eagerly so that concurrent readers do not hold task slots waiting for it.
    """
    try:
        rows.persist().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
