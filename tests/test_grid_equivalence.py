"""The report equals the day-level grid algorithm on small random tables.

The grid algorithm: every product row × reporting day × store row, left-joined
to the sales, every numeric NULL and NaN filled with 0 (week numbers included),
then summed per report key. The tables are made up for the test, with NULL
keys and attributes, NaN and NULL measures, repeated rows and unknown keys.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tillroll.functions.measures import zero_fill
from tillroll.operators.densify import dense_grid, left_join_sales
from tillroll.operators.matching import REPORT_KEYS
from tillroll.operators.report import weekly_sales
from tillroll.sources.tables import StarTables

CALENDAR = "datekey bigint, datecalendarday int, datecalendaryear int, weeknumberofseason int"
PRODUCTS = "productid string, division string, gender string, category string"
STORES = "storeid bigint, channel string, country string"
SALES = "saleId bigint, netSales double, salesUnits int, storeId bigint, dateId bigint, productId string"


def _tables(spark, seed: int) -> StarTables:
    rng = random.Random(seed)
    start = rng.choice([100, 103])
    cal = [(start + i, 1 + i % 28, 2018 if i < 365 else 2019, 1 + (i // 7) % 26) for i in range(380)]
    cal += [cal[5], (None, 9, 2018, 2), (start + 500, 1, None, 1)]
    if rng.random() < 0.5:
        cal.append((start - 3, 29, 2017, 26))
    pick = rng.choice
    products = [
        (f"{i:03d}" if i % 5 else str(i), pick(["A", "B", None]), pick(["M", "W", None]), pick(["x", "y"]))
        for i in range(12)
    ]
    products += [products[1], ("007", "A", "K", "z")]
    stores = [(s, pick(["Retail", "Digital", "retail ", None]), "NL") for s in range(1, 6)]
    stores.append(stores[0])
    keys = [p[0] for p in products] + ["ZZ", None]
    sales = []
    for i in range(600):
        net = pick([round(rng.uniform(-20, 200), 2), float("nan"), None, 10.0])
        units = pick([1, 2, -1, 0, None])
        sales.append((i, net, units, pick([1, 2, 3, 4, 5, 9, None]),
                      pick([start + rng.randrange(0, 400), None, 99999]), pick(keys)))
    return StarTables(
        calendar=spark.createDataFrame(cal, CALENDAR),
        products=spark.createDataFrame(products, PRODUCTS),
        stores=spark.createDataFrame(stores, STORES),
        sales=spark.createDataFrame(sales, SALES),
    )


def _grid_report(t: StarTables, year: int, week):
    grid = dense_grid(t.calendar, t.products, t.stores, year, week)
    joined = zero_fill(left_join_sales(grid, t.sales))
    return joined.groupBy(*REPORT_KEYS).agg(
        F.sum("netSales").alias("totalNetSales"),
        F.sum("salesUnits").alias("totalSalesUnits"),
    )


@pytest.mark.parametrize("seed, year, week", [(1, 2018, None), (2, 2018, 1), (3, 2019, None), (4, 2018, 53)])
def test_report_equals_grid_algorithm(spark, seed, year, week):
    t = _tables(spark, seed)
    fast = {tuple(r[:6]): (r[6], r[7]) for r in weekly_sales(t, year, week).collect()}
    slow = {tuple(r[:6]): (r[6], r[7]) for r in _grid_report(t, year, week).collect()}
    assert set(fast) == set(slow)
    for k, (net, units) in slow.items():
        assert fast[k][1] == units, k
        assert math.isclose(fast[k][0], net, rel_tol=1e-9, abs_tol=1e-9), k
