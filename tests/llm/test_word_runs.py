"""Runs against their definition by trying all stretches, on words made up for the test."""

import random

import pytest

from tillroll.llm import word_runs


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[: len(words) - q])


def brute(words):
    """Start, length and period of every run, by the definition."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q) and smallest_period(words[start:end]) == q:
                found.append((start, end - start, q))
            start = end - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, found):
    drop = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def made_up(rng):
    words = []
    for _ in range(rng.randint(1, 5)):
        phrase = rng.choices("abc", k=rng.randint(1, 6))
        words += rng.choice([phrase * rng.randint(1, 7) + phrase[: rng.randint(0, 5)], rng.choices("abcdefgh", k=rng.randint(0, 20))])
    return words


def test_runs_of_short_sequences():
    rng = random.Random(6)
    for _ in range(1500):
        words = rng.choice([made_up(rng), rng.choices("ab", k=rng.randint(0, 40))])
        assert [tuple(r) for r in word_runs.runs([ord(w) - 97 for w in words]).tolist()] == brute(words), words


@pytest.mark.parametrize("size", [300, 1200])
def test_common_beginnings(size):
    rng = random.Random(size)
    words = (rng.choices(range(4), k=size // 3)) * 3
    tree = word_runs.SuffixTree(words)
    for _ in range(300):
        a, b = rng.sample(range(size + 1), 2)
        same = next((k for k in range(size) if max(a, b) + k >= size or words[a + k] != words[b + k]), size)
        assert tree.common(*map(word_runs.np.array, ([a], [b]))) == [same]


def test_documents(make_docs):
    rng = random.Random(9)
    texts = [rng.choice([" ", "\n", " \t "]).join(made_up(rng)) for _ in range(400)]
    texts += [None, "", " \n", "é é é é é é", "na na " * 7, "long phrase " * 9_000, "x " + "so on and " * 4]
    docs = make_docs(*enumerate(texts), (0, texts[0]), (None, "a " * 6)).withColumnRenamed("lang", "runs")
    rows = word_runs.find_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        words = ("a " * 6 if r["doc_id"] is None else texts[r["doc_id"]] or "").encode().split()
        words = [w.decode() for w in words]
        want = [(0, 18_000, 2)] if len(words) == 18_000 else brute(words)
        assert [tuple(x) for x in r["runs"]] == want and r["collapsed"] == collapsed(words, want)
    assert word_runs.find_runs(docs.limit(0)).count() == 0


def test_description(make_docs):
    docs = make_docs((1, "a b " * 4 + "x " + "c " * 8 + "y " + "d " * 8), (2, "nothing"), (3, None))
    rows = {r["doc_id"]: r for r in word_runs.describe_runs(word_runs.find_runs(docs)).collect()}
    assert tuple(rows[1])[1:6] == (3, 9, 8, 1, 8000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) and rows[3]["runs_sha256"] == rows[3]["collapsed_sha256"]
