"""The corpus pipeline from documents to tokens."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.rows import documents, prose


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_clean_documents_and_columns(spark, scratch):
    rows = [(d, t, "en", "web", len(t or "")) for d, t in documents()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, prose(2, 40))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert left[100] == rows[0][1] and 130 not in left and prose(2, 40) not in left[168]
    tokens = {r["doc_id"]: r["tokens"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert tokens.keys() == left.keys() and all(tokens.values())


def test_documents_without_any_language_are_kept(spark, scratch):
    rows = [(1, prose(1, 30), None), (2, "12 !?", None), (3, None, None), (4, "日本語", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.identify_language(spark, docs, scratch).collect())) == [rows[0], rows[3]]
