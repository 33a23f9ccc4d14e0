"""Row-set comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["calendar_days", "products", "stores", "sale_records", "sales_drops"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _split(row):
    """(exact part, floating part) of a row; floats are compared with a tolerance."""
    exact = tuple((0, "") if v is None else (1, repr(v)) for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def assert_same_rows(spark_rows: list[tuple], duck: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality with a relative tolerance on floating values.

    Rows are matched on their non-floating values; rows sharing those are
    matched in order of their floating values.
    """
    assert len(spark_rows) == len(duck), f"{len(spark_rows)} rows vs {len(duck)}"
    a = sorted(_split(tuple(_norm(v) for v in r)) for r in spark_rows)
    b = sorted(_split(tuple(_norm(_as_float(v, u)) for v, u in zip(r, spark_rows[0]))) for r in duck)
    for (ea, fa), (eb, fb) in zip(a, b):
        assert ea == eb, (ea, eb)
        assert len(fa) == len(fb), (ea, fa, fb)
        for u, w in zip(fa, fb):
            assert math.isclose(u, w, rel_tol=rel, abs_tol=1e-6), (ea, fa, fb)


def _as_float(v, like):
    """Make DuckDB's value float where Spark's column is floating (e.g. integral sums)."""
    if isinstance(like, float) and isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v
