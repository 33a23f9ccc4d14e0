"""Helpers for small made-up tables."""

from __future__ import annotations

import pytest

from tillroll.session import ship_package

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    """Documents from rows of (doc_id, text[, lang[, source]]), in several partitions."""
    ship_package(spark)

    def make(*rows, parts=3):
        full = [(i, t, *rest, *[None] * (2 - len(rest)), None if t is None else len(t)) for i, t, *rest in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(parts)

    return make
