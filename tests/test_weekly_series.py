"""Cutting a series into levels, against trying all cuts; weekly shares against sums of their own."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.compare import duck_rows
from tillroll.operators.weekly_series import level_periods
from tillroll.plans import queries as q
from tillroll.plans.oracles import statement


def _all_cuts(n, shortest):
    """Lengths of all ways to cut ``n`` values into periods of at least ``shortest``."""
    yield (n,)
    for first in range(shortest, n - shortest + 1):
        for rest in _all_cuts(n - first, shortest):
            yield (first, *rest)


def _best_cut(shares, shortest):
    n = len(shares)
    price = 3 * np.mean(np.diff(shares) ** 2) / 2 * math.log(n)
    found = []
    for lengths in _all_cuts(n, shortest):
        parts = np.split(shares, np.cumsum(lengths)[:-1])
        cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(parts)
        found.append((round(cost, 12), len(parts), lengths))
    return list(min(found)[2])


@pytest.mark.parametrize("seed", range(40))
def test_levels_equal_the_best_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(3, 19))
    shares = np.repeat(rng.random(n), rng.integers(1, 7, n))[:n] + rng.normal(0, 0.02 * (seed % 3), n)
    assert [length for _, length, _ in level_periods(shares, 3)] == _best_cut(shares, 3)


def test_level_edges():
    assert level_periods(np.zeros(0)) == []
    assert level_periods(np.array([0.5])) == [(0, 1, 0.5)]
    assert level_periods(np.full(100, 0.1)) == [(0, 100, pytest.approx(0.1))]
    one_week = np.zeros(40)
    one_week[20] = 1.0
    assert len(level_periods(one_week)) == 1
    shift = np.repeat([0.2, 0.5], 30) + np.tile([0.01, -0.01], 30)
    assert [p[:2] for p in level_periods(shift)] == [(0, 30), (30, 30)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_cover_each_stores_weeks(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    mart = statement("sales_mart").rsplit("SELECT * FROM mart", 1)[0]
    _, rows = duck_rows(path, mart + """
        , weeks AS (SELECT date_trunc('week', date) AS monday FROM days GROUP BY ALL HAVING count(DISTINCT date) = 7)
        SELECT CAST(date_trunc('week', date) AS DATE), storeId, sum(coalesce(salesUnits, 0)) FROM mart
        WHERE date_trunc('week', date) IN (SELECT monday FROM weeks) GROUP BY ALL""")
    totals, own = {}, {}
    for monday, store, units in rows:
        totals[monday] = totals.get(monday, 0) + int(units)
        own[store, monday] = int(units)
    weeks = sorted(w for w, total in totals.items() if total > 0)
    _, stores = duck_rows(path, "SELECT DISTINCT storeid FROM stores WHERE storeid IS NOT NULL")
    expected = {}
    for (store,) in stores:
        shares = np.array([own.get((store, w), 0) / totals[w] for w in weeks])
        for start, length, share in level_periods(shares):
            expected[store, weeks[start]] = (weeks[start + length - 1], length, pytest.approx(share))
    found = q.sales_level_shifts(spark, path).collect()
    assert len(found) == len(expected) > 0
    assert {(r.storeId, r.firstWeek): (r.lastWeek, r.weeks, r.share) for r in found} == expected
