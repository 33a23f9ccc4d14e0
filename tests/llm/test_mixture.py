"""Mixing: targets against iterated redistribution, and what each document gives."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm import mixture


def water_filled(sizes, weights, most=3):
    """Deal all words by weight; clamp who is above the limit; deal the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, closed = dict.fromkeys(names, 0.0), set()
    left = float(sum(sizes.values()))
    while left > 1e-6:
        free = sum(weight[s] for s in names if s not in closed)
        for s in names:
            if s not in closed:
                target[s] += left * weight[s] / free
        left = 0.0
        for s in names:
            if s not in closed and target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                closed.add(s)
    return target


@pytest.mark.parametrize("seed", range(3))
def test_mix_meets_water_filled_targets(spark, seed):
    rng = random.Random(seed)
    sources = ["a", "b", "Z", "é", None, "one", "two"]
    rows = [(i, sources[min(6, int(rng.expovariate(0.7)))], rng.choice([0, 1, 7, 300])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    out = mixture.mix(docs.withColumn("target", F.lit("x"))).collect()
    assert len(out) == len(rows)
    sizes, taken = Counter(), defaultdict(int)
    for _, source, size in rows:
        sizes[source] += size
    want = water_filled(sizes, mixture.WEIGHTS)
    for r in out:
        assert 0 <= r["taken"] <= 3 * r["size"]
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]], abs=1e-3)
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    again = mixture.mix(docs.repartition(5).orderBy("size")).select("doc_id", "taken").collect()
    assert {r["doc_id"]: r["taken"] for r in out} == {r["doc_id"]: r["taken"] for r in again}


def test_repeated_texts(make_docs):
    texts = {1: "one two  three\nfour ", 2: "a b c", 3: None, 4: "", 5: "x " * 3000, 6: "q r s t"}
    docs = make_docs(*((i, t, "en", "s" if i < 5 else "t") for i, t in texts.items()))
    mixed = mixture.mix(docs.withColumn("size", mixture.words("text"))).collect()
    copies = mixture.repeat_documents(docs).collect()
    for r in mixed:
        own = sorted((c["copy"], c["text"], c["n_chars"]) for c in copies if c["doc_id"] == r["doc_id"])
        assert sum(len(t.split()) for _, t, _ in own) == r["taken"]
        assert all(texts[r["doc_id"]].startswith(t) and n == len(t) for _, t, n in own)


def test_no_documents(make_docs):
    assert mixture.repeat_documents(make_docs((1, "a")).limit(0)).count() == 0
