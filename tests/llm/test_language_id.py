"""Language identification: accuracy on documents that were set aside, and odd rows."""

from pyspark.sql import functions as F

from tillroll.llm import language_id
from tillroll.session import ship_package


def test_held_out_accuracy(spark, data_dir):
    ship_package(spark)
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    aside = language_id.remainder("doc_id") == 1
    model = language_id.learn(docs.where(~aside))
    assert sorted(model) == ["de", "en", "es", "fr"]
    found = language_id.identify(docs.where(aside & (F.length("text") > 100)), model)
    right, kept = found.agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int"))
    ).first()
    assert right > 0.97 and kept > 0.97


def test_odd_rows(make_docs):
    english = "the weather was good and they went out to see the old harbour " * 9
    german = "das Wetter war gut und sie gingen hinaus um den alten Hafen zu sehen " * 9
    docs = make_docs((1, english, "en"), (2, german, "de"), (3, None, "en"), (4, "12 !?", "de"), (5, "", None), (6, english, None))
    model = language_id.learn(docs)
    found = {r["doc_id"]: r for r in language_id.identify(docs.withColumn("score", F.lit("x")), model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert [found[i]["accepted"] for i in range(1, 7)] == [True, True, False, False, False, True]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_nothing_to_learn(make_docs):
    docs = make_docs((1, "some text", None))
    model = language_id.learn(docs)
    assert model == {}
    assert language_id.identify(docs, model).select("lang_pred", "score", "accepted").first() == ("und", 0.0, False)
