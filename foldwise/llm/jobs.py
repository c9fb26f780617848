"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes every document in full.

``data_dir`` contains ``documents.parquet`` (doc_id, text), ``labels.parquet`` (doc_id, quality,
toxic) and ``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from foldwise.llm.decontamination import flag_contaminated
from foldwise.llm.documents import KEY_COLUMNS, select_with_key
from foldwise.llm.line_dedup import dedup_lines
from foldwise.llm.packing import DEFAULT_RULE, pack_documents
from foldwise.llm.ppm import score_ppm, train_ppm
from foldwise.llm.quality_model import fit_quality_model, score_quality
from foldwise.llm.quality_rules import apply_rules, learn_rules
from foldwise.llm.shards import write_shards
from foldwise.llm.simhash import group_near_duplicates
from foldwise.llm.substring_dedup import dedup_substrings
from foldwise.llm.tokens import Vocabulary
from foldwise.llm.toxicity import fit_toxicity_model, score_toxicity
from foldwise.llm.unigram import score_unigrams
from foldwise.sources.datasets import load
from foldwise.workspace import new_folder

MIN_QUALITY = 0.5
MIN_TOXICITY = 0.7

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matched items."""
    return flag_contaminated(
        load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long or common lines and runs of lines, keeping the first occurrence."""
    return dedup_lines(load_documents(spark, data_dir).select("doc_id", "text")).select(
        "row.doc_id",
        "n_lines",
        size("removed_lines").alias("n_removed_lines"),
        "row.text",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = group_near_duplicates(load_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return removal counts and a hash of each cleaned text."""
    n_retained_bytes = octet_length("kept")
    return dedup_substrings(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - n_retained_bytes).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens, and return the position of each piece."""
    vocabulary = load_default_vocabulary()
    pieces = pack_documents(load_documents(spark, data_dir), vocabulary)
    return describe_pieces(pieces, vocabulary.id_type)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and find offending sentences with a model fit on two thirds of the labels."""
    docs = load_documents(spark, data_dir)
    model = fit_toxicity_model(docs, load_training_labels(spark, data_dir, "toxic"))
    return score_toxicity(docs, model).select(
        *_prediction_columns(MIN_TOXICITY), "n_sentences", "offending"
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    key: str = "epoch-0",
) -> DataFrame:
    """Pack the documents, write them as shuffled binary shards, and return the shard index.

    ``output`` must be an empty folder. It defaults to a new folder in the shared workspace.
    """
    vocabulary = load_default_vocabulary()
    pieces = pack_documents(load_documents(spark, data_dir), vocabulary)
    output_dir = output or new_folder(spark, "shards")
    return write_shards(
        pieces, output_dir, key, window=DEFAULT_RULE.window, id_type=vocabulary.id_type
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with byte PPM and word unigram models trained on six of seven folds."""
    docs = load_documents(spark, data_dir)
    is_held_out = _in_fold(2, of=7)
    train_docs = docs.filter(~is_held_out)
    return (
        select_with_key(docs, "doc_id", is_held_out.alias("held_out"))
        .join(score_unigrams(docs, train_docs), KEY_COLUMNS)
        .join(score_ppm(docs, train_ppm(train_docs)), KEY_COLUMNS)
        .drop(*KEY_COLUMNS, "n_symbols")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with an additive model fit on two thirds of the labels."""
    docs = load_documents(spark, data_dir)
    model = fit_quality_model(docs, load_training_labels(spark, data_dir, "quality"))
    scores = score_quality(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "score"
    )
    return scores.select(_prediction_columns(MIN_QUALITY))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed checks and learned rules."""
    docs = load_documents(spark, data_dir)
    rules = learn_rules(docs, load_training_labels(spark, data_dir, "quality"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_rules(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents, repartitioning if there are too few input files to use half the cores.

    Spark cannot split a Parquet row group, so a single task might otherwise do all the text
    processing. This does not affect results, and a corpus with many files is not shuffled.
    """
    docs = load(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if 2 * len(docs.inputFiles()) < parallelism
        else docs
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Load ``label_column`` as ``label``, excluding the held-out third of the ids."""
    labels = load(spark, data_dir, "labels")
    return labels.filter(~_has_held_out_label()).select(
        "doc_id", col(label_column).alias("label")
    )


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the byte-level tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return Vocabulary.from_file(os.path.join(folder, TOKENIZER_FILE), END_ID)


def describe_pieces(
    pieces: DataFrame, id_type: np.dtype, *extra_columns: str
) -> DataFrame:
    """Return each piece's position, CRC-32 (of ids as little-endian uint32) and ``extra_columns``."""

    @arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(piece.as_buffer(), id_type).astype("<u4") for piece in ids
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    ids_crc32 = checksum("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        ids_crc32,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``of`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _has_held_out_label() -> Column:
    return _in_fold(1, of=3)


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", _has_held_out_label().alias("held_out"), "score", predicted]
