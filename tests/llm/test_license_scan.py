"""License phrases and notices against plain searches over word lists."""

import math
import random
import re

import pytest

from tillroll.llm import license_scan


def cut(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def phrase_starts(words, phrase):
    parts = phrase.split()
    return [i for i in range(len(words)) if words[i : i + len(parts)] == parts]


def notices_in(words):
    """The labels of notices that a block holds, by comparing every block with every notice."""
    found = set()
    for label, notice in license_scan.NOTICES:
        own, span = cut(notice), 8
        while span < len(own):
            span *= 2
        needed = math.ceil(0.9 * len(set(own)) - 1e-9)
        found |= {label for i in range(0, len(words), span) if len(set(own) & set(words[i : i + 2 * span])) >= needed}
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    notices = [notice for _, notice in license_scan.NOTICES]
    pieces = ["cc by", "CC-BY", "cc", "by", "General Public License", "general public", "license", "ALL RIGHTS RESERVED.", "all rights", "é", "the", "and\nof", "under", "mit", "😀", "a_b"]
    made = []
    for _ in range(300):
        words = rng.choices(pieces, k=rng.randint(0, 40))
        if rng.random() < 0.6:
            notice = rng.choice(notices).split()
            for _ in range(rng.randint(0, 5)):
                notice[rng.randrange(len(notice))] = rng.choice(["xx", "the", "(c)"])
            place = rng.randint(0, len(words))
            words[place:place] = notice
        made.append(rng.choice([" ", "\n * "]).join(words))
    return [*made, None, "", " .", "cc by cc by cc by", "word " * 60_000 + "Released under the MIT License."]


def test_scan_equals_plain_search(make_docs, texts):
    docs = make_docs(*enumerate(texts), (0, texts[0]), (None, "All rights reserved")).withColumnRenamed("lang", "labels")
    rows = license_scan.scan_licenses(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        words = cut("All rights reserved" if r["doc_id"] is None else texts[r["doc_id"]])
        starts = {label: phrase_starts(words, phrase) for phrase, label in license_scan.PHRASES.items()}
        every = sorted(i for own in starts.values() for i in own)
        base = {label for label, own in starts.items() if own}
        found = notices_in(words)
        assert (r["n_words"], r["n_base"]) == (len(words), len(every))
        assert (r["first_word"], r["last_word"]) == ((every[0], every[-1]) if every else (None, None))
        assert r["base_labels"] == ",".join(sorted(base)) and r["labels"] == ",".join(sorted(base | found))
        assert {n["label"] for n in r["notices"]} == found
        assert r["score"] == 1 if base else (0.9 <= r["score"] <= 1 if found else r["score"] == 0)


def test_no_documents(make_docs):
    assert license_scan.scan_licenses(make_docs((1, "a")).limit(0)).count() == 0
