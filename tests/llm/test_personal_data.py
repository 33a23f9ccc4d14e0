"""Personal data against the formats' plain definitions, and the learned spans. All data are made up for the test."""

import random
import re
import time

from pyspark.sql import functions as F

from tillroll.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return 8 <= len(digits) <= 15 if kind == "phone" else True


def plain_spans(text):
    return [(k, m.start(), m.end()) for k in pd.KINDS for m in re.finditer(PLAIN[k], text or "") if fits(k, m[0])]


def test_fixed_formats_equal_their_definitions(make_docs):
    rng = random.Random(8)
    parts = ["a@b.co", "x@y", "@", "1.2.3.4", "300.1.1.1", "4111 1111-1111 1111", "4111111111111111", "+1 (555) 010-9999", "+", "é😀", "7", "-", ".", " ", "_", "b.c_d@e.f", "0000001", "5500005555555559", "+49.30 1234567"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)]
    texts += [None, "", "9" * 30_000, "a" * 30_000, "1.2." * 8000, "a@b.c " * 1500, "x@" + "a." * 20_000, "+1" + " ." * 20_000]
    found = {r["doc_id"]: [tuple(s)[:3] for s in r["spans"] if s["fixed"]] for r in pd.find_personal_data(make_docs(*enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        assert found[i] == plain_spans(text), text and text[:200]


def test_learned_spans(make_docs):
    rng = random.Random(1)
    number = lambda: f"{rng.randint(200, 989)} {rng.randint(200, 999)} {rng.randint(1000, 9999)}"
    rows = [(i, f"please call my mobile phone {number()} today") for i in range(60)]
    rows += [(100 + i, f"article {number()}: order no {rng.randint(10, 99)}") for i in range(60)]
    rows += [(200, "nothing here")]
    spans = {r["doc_id"]: r["spans"] for r in pd.find_personal_data(make_docs(*rows)).collect()}
    assert all([(s["kind"], s["fixed"]) for s in spans[i]] == [("phone", False)] for i in range(60))
    assert all(spans[100 + i] == [] for i in range(60)) and spans[200] == []


def test_no_documents(make_docs):
    assert pd.find_personal_data(make_docs((1, "a")).limit(0)).count() == 0


def test_time_follows_the_number_of_matches(spark):
    def seconds(count):
        text = " ".join(f"name{i}@host{i % 7}.example" for i in range(count))
        best = []
        for _ in range(3):
            start = time.perf_counter()
            found = spark.createDataFrame([(text,)], "text string").select(pd.matches(F.col("text"), pd.FIXED["email"]).alias("m")).first()["m"]
            best.append(time.perf_counter() - start)
            assert len(found) == count and all(text[m["start"] : m["end"]] == m["value"] for m in found[::997])
        return min(best)

    seconds(1000)
    assert seconds(32_000) < 4 * seconds(8_000) + 1
