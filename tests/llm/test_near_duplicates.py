"""Near-duplicate classes against all pairs, and signatures against exact similarities."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import near_duplicates as near


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    both = sum((a & b).values())
    return both / max(1, sum(a.values()) + sum(b.values()) - both)


def classes_by_all_pairs(rows):
    bags, parent = [bag(t) for _, t in rows], list(range(len(rows)))

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i, (_, a) in enumerate(rows):
        for j in range(i):
            if (a or "") == (rows[j][1] or "") or similarity(bags[i], bags[j]) >= 0.8:
                parent[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return {doc_id: least[top(i)] for i, (doc_id, _) in enumerate(rows)}


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(2)
    base = [rng.choice("abcdefgh") for _ in range(400)]
    other = base[:330] + [rng.choice("abcdefgh") for _ in range(120)]
    texts = [" ".join(base), " ".join(other)]
    item = near.weighted(*near.shingles(pa.array(texts)))
    times = near.bag_minhash(*item, len(texts), 4000)
    assert np.isfinite(times).all()
    assert np.mean(times[0] == times[1]) == pytest.approx(similarity(*map(bag, texts)), abs=0.04)


def test_classes_equal_all_pairs(make_docs):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(900)]
    rows = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([3, 12, 60, 200]))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " ", "one two", "one  two", "same " * 40, "same " * 44, "same " * 400]
    rows = list(zip(rng.sample(range(1000), len(rows)), rows))
    found = near.near_duplicate_classes(make_docs(*rows).withColumnRenamed("lang", "class_id")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == classes_by_all_pairs(rows)


def test_one_document_of_each_class_stays(make_docs):
    long = " ".join(f"w{i}" for i in range(100))
    docs = make_docs((5, long), (3, long + " more"), (3, long + " more"), (9, "other text"), (None, long), (None, None))
    kept = near.keep_one_of_each(docs).collect()
    assert len(kept) == 3 and {r["doc_id"] for r in kept} == {3, 9, None}
    assert near.keep_one_of_each(docs.limit(0)).count() == 0


def test_rows_without_an_id_never_displace_others(make_docs):
    # Made-up texts; the number that stands for a missing id must not matter, whichever sign it has.
    texts = [" ".join(f"t{k}w{i}" for i in range(60)) for k in range(12)] + [""]
    docs = make_docs(*((k, t) for k, t in enumerate(texts)), *((None, t) for t in texts for _ in range(2)))
    assert sorted(r["doc_id"] for r in near.keep_one_of_each(docs).collect()) == list(range(len(texts)))
    assert all(r["class_id"] in range(len(texts)) for r in near.near_duplicate_classes(docs).collect())
    unnamed = make_docs(*((None, t) for t in texts for _ in range(2)), (None, texts[0] + " more"))
    kept = near.keep_one_of_each(unnamed).collect()
    assert len(kept) == len(texts) and {r["text"] for r in kept} - {texts[0] + " more"} >= set(texts[1:])
    assert {r["class_id"] for r in near.near_duplicate_classes(unnamed).collect()} == {None}


def test_links_inside_a_large_template_group_are_found(make_docs):
    # Made-up letters from one template: 0.79 alike, and 0.82 if they are of the same pair.
    template = " ".join(f"w{i}" for i in range(164))
    own = lambda name, n: " ".join(f"{name}_{i}" for i in range(n))
    rows = [(i, f"{template} {own(f'p{i // 2}', 3)} {own(f'd{i}', 18)}") for i in range(4000)]
    assert similarity(bag(rows[0][1]), bag(rows[2][1])) < 0.8 < similarity(bag(rows[0][1]), bag(rows[1][1]))
    found = near.near_duplicate_classes(make_docs(*rows)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(4000)}
