"""Secrets: accuracy on findings set aside, positions in texts, masking. All values are made up for the test."""

import numpy as np
import pytest

from tillroll.llm import secret_scan

KEY = "9fK2mQ7xZp4LrT8wYb3NcV6hJd1GsA5e"


@pytest.fixture(scope="module")
def forest():
    return secret_scan.train(secret_scan.example_findings())


def test_accuracy_on_findings_set_aside(forest):
    aside = secret_scan.example_findings(3000, seed=99)
    scores = forest.score(np.array([secret_scan.features(*f[:3]) for f in aside]))
    assert np.mean((scores >= 0.5) == np.array([f[3] for f in aside])) > 0.97


def test_positions_masks_and_clean_texts(make_docs, forest):
    clean = "See commit 3f786850e387550fdab836ed7e6dc881de23001b and /static/js/main-4f3c2a1b9d8e7f60.js for release-notes-version-2024."
    texts = {
        1: f"é😀 api_key = \"{KEY}\" and more", 2: clean, 3: None, 4: "", 5: f"token: {KEY} secret={KEY[::-1]}",
        6: "word " * 20_000 + f'password="{KEY}"',
    }
    docs = make_docs(*texts.items(), (1, texts[1]))
    found = secret_scan.find_secrets(docs.withColumn("score", docs.text), forest).collect()
    assert sorted((r["doc_id"], texts[r["doc_id"]][r["start"] : r["end"]]) for r in found) == [
        (1, KEY), (1, KEY), (5, KEY), (5, KEY[::-1]), (6, KEY)
    ]
    masked = {r["doc_id"]: r for r in secret_scan.mask_secrets(docs, forest).collect()}
    assert masked[1]["text"] == 'é😀 api_key = "[secret]" and more'
    assert masked[1]["n_chars"] == len(masked[1]["text"])
    assert masked[5]["text"] == "token: [secret] secret=[secret]"
    assert all(masked[i]["text"] == texts[i] for i in (2, 3, 4))
    assert secret_scan.find_secrets(docs.limit(0), forest).count() == 0


def test_assigned_values_of_any_length_and_characters(make_docs, forest):
    # Made-up passwords: short, of letters only, and broken up by other signs.
    texts = {
        1: 'password = "Tr0ub4dor3"', 2: 'db_password: "qhzvkwpmx"', 3: "secret='p4$$w0rd!x&7'", 4: "PASSWORD=xK7#pq!2Lm\nnext",
        5: "token = get_token() and key: value, password: string", 6: 'the key: open the door; {"key": "name"}',
    }
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(make_docs(*texts.items()), forest).collect()}
    assert masked == texts | {
        1: 'password = "[secret]"', 2: 'db_password: "[secret]"', 3: "secret='[secret]'", 4: "PASSWORD=[secret]\nnext"
    }
