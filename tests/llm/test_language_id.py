"""Language identification: accuracy on held-out documents, and texts without a language."""

from __future__ import annotations

from tally.llm.language_id import identify, run_document_languages, train


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = run_document_languages(spark, sf001).collect()
    assert {r.doc_id for r in rows} == set(truth)
    judged = [r for r in rows if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert len(judged) > 150
    assert sum(truth[r.doc_id] == r.lang_pred for r in judged) / len(judged) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    rows = [("the cat and the dog are here", "en")] * 3 + [("der hund und die katze sind hier", "de"), ("x", None), (None, "en")]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en"]
    asked = [(1, "THE DOG!", "?"), (1, "THE DOG!", "?"), (2, "und die Katze " * 60_000, None), (3, None, "en"), (4, "", "de"), (None, "12 % -- 3", "de")]
    found = identify(spark.createDataFrame(asked, "doc_id long, text string, score string"), model)
    assert sorted(r.lang_pred for r in found.collect()) == ["de", "en", "en", "und", "und", "und"]


def test_without_training_rows(spark):
    none = spark.createDataFrame([], "text string, lang string")
    model = train(none)
    assert identify(none, model).count() == 0
    asked = spark.createDataFrame([("some text",)], "text string")
    assert identify(asked, model).collect()[0].lang_pred == "und"
