"""Held-out accuracy and defined results for odd rows."""

from sanitas.llm.language_id import Classifier, document_languages, language_samples, predict_language


def test_held_out_accuracy(spark, sf001):
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(langs, "doc_id").collect()
    assert len(rows) == langs.count()
    tested = [r for r in rows if r.held_out and r.lang is not None]
    assert len(tested) > 150
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.95 * len(tested)
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.accepted for r in rows) >= 0.98 * len(rows)


def test_numerals_are_no_letters():
    judge = Classifier({"en": b"the and", "de": b"der und"}).judge
    assert all(judge(t) == ("und", 0.0, False) for t in ("½", "²³ Ⅷ 4", "", None, "_-_ 😀"))
    assert judge("½ a")[0] != "und"


def test_odd_rows(spark, odd_docs):
    samples = {"en": b"the hello big world text end here ties word", "de": b"und der die das nicht ist ein"}
    got = predict_language(odd_docs, samples).collect()
    assert len(got) == odd_docs.count()
    none = {r.doc_id: r for r in got if r.lang_pred == "und"}
    assert none.keys() == {2, 3, 10} and not any(r.accepted or r.score for r in none.values())
    assert {r.lang_pred for r in predict_language(odd_docs, {}).collect()} == {"und"}
    assert {r.lang_pred for r in predict_language(odd_docs, {"en": b"x"}).collect()} == {"und", "en"}
    assert language_samples(odd_docs.limit(0)) == {}
    assert predict_language(odd_docs.limit(0), samples).count() == 0
    assert set(language_samples(odd_docs)) == {"en"}
