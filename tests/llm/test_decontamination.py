"""Decontamination against a brute-force alignment, with changed words and odd rows."""

import random
from itertools import combinations, product

import pyarrow as pa

from tillroll.llm import decontamination


def brute(text, item):
    """The largest share of the item's words that agree at any position."""
    a = (text or "").lower().split()
    b = item.lower().split()
    return max((sum(0 <= s + i < len(a) and a[s + i] == w for i, w in enumerate(b)) / len(b) for s in range(-len(b), len(a))), default=0)


def test_finds_what_alignment_finds(spark, make_docs):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [rng.choices(vocabulary, k=rng.randint(12, 40)) for _ in range(12)]
    rows = []
    for i in range(120):
        text = rng.choices(vocabulary, k=rng.randint(0, 200))
        if i % 2:
            copy = list(rng.choice(items))
            for _ in range(rng.randint(0, len(copy) // 4)):
                copy[rng.randrange(len(copy))] = "changed"
            text[50:50] = copy
        rows.append((i, " ".join(text).upper() if i % 3 else " ".join(text)))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(make_docs(*rows), benchmark).collect()}
    want = {(d, i) for d, t in rows for i, item in enumerate(items) if brute(t, " ".join(item)) >= 0.8}
    assert len(want) > 30 and found == want
    blocks = decontamination.contaminated(make_docs(*rows), benchmark, block_chars=200)
    assert {(r["doc_id"], r["item_id"]) for r in blocks.collect()} == want
    for size in (decontamination.BLOCK_CHARS, 200):
        clean = {r["doc_id"] for r in decontamination.without_benchmark(make_docs(*rows), benchmark, block_chars=size).collect()}
        assert clean == {d for d, _ in rows} - {d for d, _ in want}


def test_added_and_missing_words_are_tolerated(spark, make_docs):
    item = [f"w{i}" for i in range(30)]
    rows = [(1, item[:10] + ["new", "words"] + item[10:]), (2, item[:14] + item[16:]), (3, item[:12] + ["x"] * 60 + item[12:])]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.contaminated(make_docs(*((i, " ".join(["a", *t, "b"])) for i, t in rows)), benchmark)
    assert {r["doc_id"]: round(r["overlap"], 2) for r in found.collect()} == {1: 1.0, 2: 0.93}


def test_no_pattern_of_changes_hides_an_item():
    for size in range(5, 22):
        item = [f"w{i}" for i in range(size)]
        index = decontamination.seeds([0], [" ".join(item)])
        # Up to sixteen words all patterns; beyond that, those with a change in every five words.
        patterns = combinations(range(size), size // 5) if size < 17 else product(*(range(k, k + 5) for k in range(0, size - 4, 5)))
        texts = [" ".join(["a", *("x" if i in changed else w for i, w in enumerate(item)), "b"]) for changed in patterns]
        text, _, share = decontamination.overlaps(pa.array(texts), index)
        assert text.tolist() == list(range(len(texts))) and (share == (size - size // 5) / size).all()


def test_shortest_items_count_on_a_line_of_their_own(spark, make_docs):
    benchmark = spark.createDataFrame([(n, " ".join("abcd"[:n])) for n in range(1, 5)], "item_id long, text string")
    docs = make_docs((1, "x\n A, b!\nc"), (2, "a b c d"), (3, "a b c d e"), (4, "a\n\na"), (5, None))
    found = decontamination.contaminated(docs.withColumnRenamed("lang", "found"), benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 1.0), (2, 4, 1.0), (4, 1, 1.0)]
    assert {r["doc_id"] for r in decontamination.without_benchmark(docs, benchmark).collect()} == {3, 5}


def test_very_long_text(spark, make_docs):
    item = " ".join(f"w{i}" for i in range(20))
    docs = make_docs((1, "word " * 400_000 + item), (2, "word " * 400_000))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.contaminated(docs, benchmark).collect()] == [(1, 1, 1.0)]


def test_odd_rows(spark, make_docs):
    text = "Él vio la CASA, y luego el río"
    docs = make_docs((1, None), (2, ""), (3, f"Dijo: {text.lower()}!"), (3, text.upper()), (4, "la casa"))
    benchmark = spark.createDataFrame([("a", text), ("a", text), ("b", None), ("c", "la casa"), (None, "")], "item_id string, text string")
    assert sorted(tuple(r) for r in decontamination.contaminated(docs, benchmark).collect()) == [(3, "a", 1.0)] * 2 + [(4, "c", 1.0)]
    assert decontamination.without_benchmark(docs, benchmark).count() == 2
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0
    assert decontamination.without_benchmark(docs.limit(0), benchmark).count() == 0
