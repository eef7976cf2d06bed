"""Language identification: held-out accuracy, fallbacks and texts without letters."""

from __future__ import annotations

from tickwise.llm import queries
from tickwise.llm.language_id import Scores, fit_languages, identify_languages
from tickwise.sources.tables import table_path


def test_held_out_documents(spark, sf001):
    truth = spark.read.parquet(table_path(sf001, "documents")).select("doc_id", "lang")
    found = queries.document_languages(spark, sf001)
    assert found.count() == truth.count()
    judged = found.where("held_out and lang_pred <> 'und'").join(truth, "doc_id").toPandas()
    assert len(judged) > 100 and (judged["lang"] == judged["lang_pred"]).mean() > 0.98


def test_unseen_words_fall_back_to_their_parts(spark):
    docs = spark.createDataFrame([(1, "the thing singing there", "en"), (2, "schon durch schnell schein", "de"), (3, "", "fr"), (4, "mot", None)],
                                 "doc_id long, text string, lang string")
    model = fit_languages(docs)
    assert model.languages == ["de", "en"]
    scores = Scores(model)
    assert scores.judge("schund")[0] == "de" and scores.judge("thinging")[0] == "en"
    odd = spark.createDataFrame([(1, None, "x"), (1, "12 ²! ", "x"), (None, "The " * 400_000, "x"), (5, "schein" * 50_000, "x"), (6, "中文", "x"), (6, "", None)],
                                "doc_id long, text string, id string")
    got = [(r["id"], r["lang_pred"]) for r in identify_languages(odd, model).collect()]
    assert sorted(got, key=str) == sorted([(1, "und"), (1, "und"), (None, "en"), (5, "de"), (6, "de"), (6, "und")], key=str)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in identify_languages(docs, fit_languages(docs)).collect()] == [(1, "und", 0.0)]
    assert identify_languages(docs.limit(0), fit_languages(docs.limit(0))).count() == 0
