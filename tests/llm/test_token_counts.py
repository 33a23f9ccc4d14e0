"""Token counts against the library that owns the model."""

import os
import random

import pytest
import sentencepiece

from tillroll.llm.token_counts import count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def reference():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_counts_equal_the_library(make_docs, reference):
    rng = random.Random(3)
    pieces = [reference.id_to_piece(i).replace("▁", " ") for i in range(300, 31_000)]
    texts = ["", " ", "  ", " " * 47 + "b", "a" * 90, "a  b   c ", "日本語 ▁テスト", "😀 a\tb\n\nc ñÅﬁ\x00", "=" * 300]
    texts += ["<s> </s><unk> <0x0A>", "abcabc" * 60, " \n ", "the " * 5000, "the " * 5000]
    texts += ["".join(rng.choices(pieces, k=60)) for _ in range(150)]
    texts += ["".join(rng.choices("ab e=-.\n0", k=80)) for _ in range(150)]
    rows = count_tokens(make_docs(*enumerate(texts)), MODEL).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["n_bytes"]) for r in rows} == {
        i: (len(reference.encode(t)), len(t.encode())) for i, t in enumerate(texts)
    }


def test_null_repeated_and_empty_tables(make_docs, spark):
    docs = make_docs((1, None), (None, "a b"), (2, "x"), (2, "x"))
    rows = count_tokens(docs.withColumnRenamed("source", "n_tokens"), MODEL, limit=1).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(1, 0, 0, False), (None, 3, 2, True), (2, 1, 1, False), (2, 1, 1, False)], key=str)
    assert count_tokens(docs.limit(0), MODEL).count() == 0
