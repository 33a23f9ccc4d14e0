"""The queries and the pipeline on whole small tables. All texts, personal data and secrets are made up for the test."""

import hashlib
import random
import re
import zlib

import pyarrow as pa
import pytest

import corpus_pipeline
from tillroll.llm import queries

SAY = {
    "en": "the and of to in that is was for with as his on be at by had not are but from they which one you were all her she there".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split(),
}
KEY = "aZ3xQ9rT7uW2eY5iO8pL1kJ6hG4fD0sMnBvCxZqW"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(21)
    say = lambda lang, n: " ".join(rng.choice(SAY[lang]) + rng.choice(["", "", "", "ing", "en", "er"]) for _ in range(n))
    rows = [(i, say(lang, rng.randint(60, 120)), lang, f"s{i % 3}") for i in range(300) for lang in [rng.choice(["en", "de"])]]
    item = say("en", 25)
    extra = [
        rows[0][1], rows[1][1] + " more", f"{say('en', 60)} {item} {say('en', 9)}", f'{say("en", 60)} api_key = "{KEY}" {say("en", 9)}',
        "write to a.b@c.example or +49 30 1234567, host 10.0.0.1, not 300.1.1.1, card 4111 1111 1111 1111", None, "",
    ]
    rows += [(1000 + i, text, "en", "s0") for i, text in enumerate(extra)]
    rows = [(*r, len(r[1] or "")) for r in rows]
    made = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{made}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{made}/benchmark.parquet")
    return made


def by_id(found):
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == 307
    return rows


def test_personal_data(spark, folder):
    row = by_id(queries.document_personal_data(spark, folder))[1004]
    text = "write to a.b@c.example or +49 30 1234567, host 10.0.0.1, not 300.1.1.1, card 4111 1111 1111 1111"
    values = {"email": "a.b@c.example", "ip": "10.0.0.1", "card": "4111 1111 1111 1111", "phone": "+49 30 1234567"}
    spans = ",".join(f"{kind}:{text.index(v)}:{text.index(v) + len(v)}" for kind, v in values.items())
    assert [row[f"n_{kind}"] for kind in values] == [1, 1, 1, 1]
    assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest() and row["spans"] == spans


def test_languages(spark, folder):
    rows = by_id(queries.document_languages(spark, folder))
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for i, r in rows.items())
    assert rows[1005]["lang_pred"] == rows[1006]["lang_pred"] == "und" and {r["lang_pred"] for r in rows.values()} == {"en", "de", "und"}


def test_mixture(spark, folder):
    rows = by_id(queries.document_mix(spark, folder))
    texts = {r["doc_id"]: r for r in queries.documents(spark, folder).collect()}
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[i]["text"] or "")) and 0 <= r["taken"] <= 3 * r["size"] for i, r in rows.items())
    for source in ("s0", "s1", "s2"):
        own = [r for i, r in rows.items() if texts[i]["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=1)


def test_digests_of_rearranged_and_scanned_texts(spark, folder):
    texts = {r["doc_id"]: r["text"] or "" for r in queries.documents(spark, folder).collect()}
    rows = by_id(queries.document_infills(spark, folder))
    assert all(r["restored_sha256"] == hashlib.sha256(texts[i].encode()).hexdigest() for i, r in rows.items())
    assert all(r["n_words"] >= 0 and r["labels"] == "" for r in by_id(queries.document_licenses(spark, folder)).values())


def test_pipeline(spark, folder):
    kept = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in kept}
    assert not ids & {1000, 1001, 1002}  # a copy, a near copy, and a document with a benchmark item
    assert not any(KEY in r["text"] for r in kept)
    # The mix thins out sources, but nothing before it drops a clean document.
    docs = queries.documents(spark, folder)
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert {r["doc_id"] for r in docs.select("doc_id").collect()} >= set(range(300)) | {1003}


def test_pipeline_gives_workers_small_batches(spark):
    """A batch of long texts is held by Spark and by the worker."""
    corpus_pipeline.prepare(spark)
    sizes = spark.range(0, 2500, 1, 1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches), "n long")
    assert [r["n"] for r in sizes.collect()] == [1000, 1000, 500]
