"""Rearranged texts against plain slicing, and back to the original."""

import random
import re

from tillroll.llm import fill_in_middle as fim


def test_skip_list_equals_running_sums():
    rng = random.Random(3)
    for n in (0, 1, 2, 5, 40, 3000):
        sizes = [rng.randint(1, 90) for _ in range(n)]
        units = fim.SkipList(sizes)
        assert [units.chars_before(k) for k in range(n + 2)] == [sum(sizes[:k]) for k in range(n + 2)]


def test_every_text_can_be_restored(make_docs):
    rng = random.Random(4)
    pieces = ["\n", "\n\n", "line é😀", "a < b", "<", "P>", "<S", "\r\n", " ", " "]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(300)]
    texts += [None, "", "\n", "one <M> mark", "x\n" * 40_000]
    docs = make_docs(*enumerate(texts), (0, texts[0]), (None, "a\nb")).withColumnRenamed("lang", "output")
    rows = fim.fill_in_middle(docs).withColumn("restored", fim.restore()).collect()
    assert len(rows) == len(texts) + 2 and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = "a\nb" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert r["restored"] == text and r["n_units"] == len(lines)
        assert (r["form"] == "plain") == (not text or re.search("<[PSM]>", text) is not None) == (r["prefix_chars"] is None)
        if r["form"] != "plain":
            ends = {len("".join(lines[:k])) for k in range(len(lines) + 1)} if len(lines) < 100 else {r["prefix_chars"]}
            start, middle = r["prefix_chars"], r["middle_chars"]
            head, between, tail = text[:start], text[start : start + middle], text[start + middle :]
            assert start in ends and (len(lines) >= 100 or start + middle in ends)
            assert r["output"] == (f"<P>{head}<S>{tail}<M>{between}" if r["form"] == "psm" else f"<S>{tail}<P>{head}<M>{between}")


def test_rate_and_empty_table(make_docs):
    docs = make_docs(*((i, "one\ntwo\nthree") for i in range(400)))
    plain = fim.fill_in_middle(docs, rate=25, end_first=0).where("form = 'plain'").count()
    assert 240 < plain < 360
    assert fim.fill_in_middle(docs, end_first=0).select("form").distinct().collect() == [("psm",)]
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
