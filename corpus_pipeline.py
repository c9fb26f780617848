"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All stages except the last preserve
the input columns, regardless of their names. Long texts are never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from foldwise.llm.decontamination import drop_contaminated
from foldwise.llm.documents import WORD_PATTERN
from foldwise.llm.jobs import (
    MIN_QUALITY,
    load_default_vocabulary,
    describe_pieces,
    load_documents,
    load_training_labels,
)
from foldwise.llm.line_dedup import dedup_lines
from foldwise.llm.packing import pack_documents
from foldwise.llm.quality_model import fit_quality_model, score_quality
from foldwise.llm.simhash import drop_near_duplicates
from foldwise.sources.datasets import load
from foldwise.workspace import materialize_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows that the quality classifier scores below ``MIN_QUALITY``.

    Null text is scored as empty text, and duplicate rows get the same score. If there are no
    labels, all rows are kept.
    """
    model = fit_quality_model(docs, load_training_labels(spark, sf_dir, "quality"))
    return (
        score_quality(docs, model).filter(col("score") >= MIN_QUALITY).select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line spans, and drop documents left with no words as a result.

    ``n_chars`` is recomputed for shortened texts. Null texts, empty texts and duplicate rows pass
    through.
    """
    row = col("row")
    is_shortened = size("removed_lines") > 0
    deduped_df = dedup_lines(docs).filter(
        ~is_shortened | row["text"].rlike(WORD_PATTERN)
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_shortened, length(row["text"])).otherwise(row["n_chars"])
        deduped_df = deduped_df.withColumn("row", row.withField("n_chars", n_chars))
    return deduped_df.select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster linked by a SimHash Hamming distance of at most 4.

    Duplicate rows collapse to one. All null texts and texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece with its token IDs.

    A null or empty text is encoded as a single end-of-document token.
    """
    vocabulary = load_default_vocabulary()
    return describe_pieces(pack_documents(docs, vocabulary), vocabulary.id_type, "ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents, materializing each stage's output as Parquet."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
