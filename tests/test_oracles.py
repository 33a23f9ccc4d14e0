"""Every query with a SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck_rows
from tillroll.plans import queries as q
from tillroll.plans.oracles import STATEMENTS, statement

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    df = getattr(q, name)(spark, path)
    cols, expected = duck_rows(path, statement(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected)
