"""Quality rules: counts against plain Python, the language model's probabilities, and verdicts."""

import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times, marked = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            marked |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(marked),
        len(words) < 50 or 100 * len(marked) > 50 * len(words),
    )


def test_counts_equal_plain_python(make_docs):
    rng = random.Random(6)
    parts = ["a", "é😀", "to", "be", " ", "  ", "\n", "\t", " ", "#", "<|>", " ", "\x0b", "word ", "one two three\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(250)]
    texts += [None, "", "\n\n", "a b c " * 20_000, "x" * 200_000, "zwölf Boxkämpfer " * 30]
    docs = make_docs(*((i, t, rng.choice(["en", "de", None])) for i, t in enumerate(texts)), (3, texts[3], "en"))
    found = rules.apply_rules(docs.withColumn("kept", docs.source)).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
        assert got == plain_counts(texts[r["doc_id"]])
        assert not (r["base_failed"] and r["kept"])
    assert rules.apply_rules(docs.limit(0)).count() == 0


def brute_perplexities(rows, vocabulary):
    """Mean negative log probability of each text under the textbook model of its language."""
    split = {i: [w for w in (text or "").split() if not re.fullmatch("[|#]{1,2}", w)] for i, text, _ in rows}
    seen = Counter((lang, w) for i, _, lang in rows for w in split[i])
    least = min(c for c in {*seen.values(), max(seen.values()) + 1} if sum(n >= c for n in seen.values()) <= vocabulary)
    least = max(least, 3)
    rare = Counter(lang for (lang, _), n in seen.items() if n < least)
    tokens = {i: [w if seen[lang, w] >= least else None for w in split[i]] for i, _, lang in rows}
    result = {}
    for lang in {lang for *_, lang in rows}:
        own = [tokens[i] for i, _, name in rows if name == lang]
        pairs = Counter(pair for t in own for pair in zip(["", *t], t))
        times = [max(1, sum(c == k for c in pairs.values())) for k in (1, 2, 3, 4)]
        y = times[0] / (times[0] + 2 * times[1])
        cuts = [0, *(min(max(k - (k + 1) * y * times[k] / times[k - 1], 0.1), 0.9 * k) for k in (1, 2, 3))]
        cut = lambda c: cuts[min(c, 3)]
        total, freed, ends = Counter(), Counter(), Counter(v for _, v in pairs)
        for (u, _), c in pairs.items():
            total[u] += c
            freed[u] += cut(c)
        chance = {(u, v): (c - cut(c) + freed[u] * ends[v] / len(pairs)) / total[u] for (u, v), c in pairs.items()}
        for i, _, name in rows:
            if name == lang:
                logs = [math.log(chance[u, v] / (rare[lang] if v is None else 1)) for u, v in zip(["", *tokens[i]], tokens[i])]
                result[i] = -sum(logs) / len(logs) if logs else None
    return result


@pytest.mark.parametrize("vocabulary", [60, 100_000])
def test_perplexities_equal_the_textbook_model(make_docs, scratch, monkeypatch, vocabulary):
    for name, value in (("VOCABULARY", vocabulary), ("COMMON", 20), ("RANGE_WORDS", 500), ("FOREIGN", 0)):
        monkeypatch.setattr(rules, name, value)
    rng = random.Random(3)
    forms = {lang: [f"{lang}{i}" for i in range(90)] + ["|", "#|", "x"] for lang in ("en", "de")}
    rows = [(i, " ".join(forms[lang][int(rng.triangular(0, 93, 0))] for _ in range(rng.randint(0, 60))), lang) for i in range(120) for lang in [rng.choice(["en", "de"])]]
    want = brute_perplexities(rows, vocabulary)
    found = {r["doc_id"]: r["log_perplexity"] for r in rules.measure(make_docs(*rows), scratch).collect()}
    assert {i for i, x in found.items() if x is None} == {i for i, x in want.items() if x is None}
    assert all(found[i] == pytest.approx(x, abs=1e-5) for i, x in want.items() if x is not None)


def test_noise_and_boilerplate_are_rejected(make_docs):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices(["ta", "ri", "men", "do", "sul", "ve", "pa"], k=rng.randint(1, 4))) for _ in range(3000)]
    # As in real text, few words are frequent and some are never seen again.
    word = lambda: vocabulary[int(3000 ** rng.random()) - 1] if rng.random() < 0.9 else "".join(rng.choices("abdeimnorstu", k=8))
    say = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, say(rng.randint(60, 300)), "xx") for i in range(300)]
    noise = " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz0189%&", k=6)) for _ in range(120))
    rows += [(900, noise, "xx"), (901, rows[0][1], "en")]
    found = {r["doc_id"]: r for r in rules.apply_rules(make_docs(*rows)).collect()}
    assert sum(found[i]["kept"] for i in range(300)) >= 297
    assert not found[900]["kept"] and not found[900]["base_failed"]
    assert found[901]["kept"]  # a wrong label does not make a text noise
