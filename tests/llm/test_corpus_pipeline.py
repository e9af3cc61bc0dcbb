"""The pipeline's stages on small tables and on odd rows.  The odd documents are made up for this test."""

from __future__ import annotations

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_run(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert 0.5 * len(docs) < len({r.doc_id for r in rows}) < len(docs)
    assert all(len(r.ids) == r.n_tokens > 0 for r in rows)
    words = {r.doc_id: set(docs[r.doc_id].split()) for r in rows}
    assert sum(len(set(r.text.split()) - words[r.doc_id]) for r in rows) < 0.01 * sum(len(r.text.split()) for r in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_odd_rows(spark, name, stage):
    rows = [(1, "one two three", "en", "a", 13), (1, "one two three", "en", "a", 13), (2, None, None, None, None), (3, "", None, "a", 0), (4, "é " * 50_000, None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = stage(spark, docs, "")
    if stage is not corpus_pipeline.encode:
        assert out.columns == docs.columns
    assert {1, 4} >= {r.doc_id for r in out.collect()} - {2, 3}
    assert stage(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_documents_without_an_id_stay(spark, name, stage):
    rows = [(1, "one two three", "en", "a", 13), (None, "four five six", "en", "a", 13), (None, "seven eight nine", None, None, 16)]
    kept = stage(spark, spark.createDataFrame(rows, SCHEMA), "").where("doc_id is null")
    assert sorted(r.text for r in kept.collect()) == ["four five six", "seven eight nine"]


def test_documents_stay_when_none_has_a_language_label(spark):
    rows = [(1, "one two three", None, "a", 13), (2, "12 + 3", None, "a", 6), (3, None, None, "a", None), (4, "où", None, None, 2)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (4, None)]
