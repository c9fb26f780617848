"""Integration tests that run the corpus pipeline stages in order."""

import re

import corpus_pipeline
from foldwise.sources.datasets import load
from foldwise.workspace import materialize_as_parquet
from tests.llm.corpus import keeps_clashing_columns


def stage_results(spark, docs, data_dir):
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
        assert (
            stage is corpus_pipeline.pack_sequences or docs.dtypes == input_docs.dtypes
        )
        results.append(docs.collect())
    return results


def normalize_words(text):
    return " ".join(re.findall(r"\w+", text.lower()))


def test_each_stage_produces_expected_output(spark, larger_data_dir):
    docs = load(spark, larger_data_dir, "documents")
    *stage_rows, segments = stage_results(spark, docs, larger_data_dir)
    raw, filtered, trimmed, deduped, clean = (
        {r.doc_id: r.text for r in rows} for rows in stage_rows
    )
    assert (
        raw.items() > filtered.items()
        and trimmed.items() > deduped.items() > clean.items()
    )

    labels = load(spark, larger_data_dir, "labels").collect()
    assert sum((row.doc_id in filtered) == row.quality for row in labels) > 0.98 * len(
        labels
    )
    assert trimmed.keys() < filtered.keys()
    assert any(len(text) < len(filtered[doc_id]) for doc_id, text in trimmed.items())
    assert all(row.n_chars == len(row.text) for row in stage_rows[2])
    assert len(set(deduped.values())) == len(deduped)

    items = [
        normalize_words(row.text)
        for row in load(spark, larger_data_dir, "benchmark").collect()
    ]
    texts = {doc_id: normalize_words(text) for doc_id, text in deduped.items()}
    assert clean.keys() == {
        n for n, text in texts.items() if not any(item in text for item in items)
    }
    assert {segment.doc_id for segment in segments} == clean.keys()


def test_handles_edge_case_rows(spark, odd_docs, frame, data_dir, tmp_path):
    load(spark, data_dir, "benchmark").write.parquet(f"{tmp_path}/benchmark.parquet")
    frame([], "doc_id BIGINT, quality INT").write.parquet(f"{tmp_path}/labels.parquet")
    *_, clean_rows, segments = stage_results(spark, odd_docs, str(tmp_path))
    assert keeps_clashing_columns(clean_rows)
    assert {segment.doc_id for segment in segments} == {1, 4, 5, 6, 8, -9, None}


def test_empty_input_produces_empty_output(spark, no_docs, data_dir, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        load(spark, data_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
