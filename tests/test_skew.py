"""A hot product and a hot store: the shuffled plan (with skew splitting forced) agrees.

The sales are made up for the test: one product and one store each hold a
third of all rows.
"""

from __future__ import annotations

import math
import random

from tillroll.operators.report import weekly_sales
from tillroll.sources.tables import StarTables


def _skewed(spark) -> StarTables:
    rng = random.Random(9)
    cal = [(1000 + i, 1 + i % 28, 2018, 1) for i in range(365)]
    products = [(f"{i:09d}", rng.choice(["FOOTWEAR", "APPAREL"]), rng.choice(["MEN", "WOMEN"]), f"C{i % 7}")
                for i in range(300)]
    stores = [(s, rng.choice(["Retail", "Digital", "Outlet"]), "NL") for s in range(40)]
    sales = []
    for i in range(30000):
        product = "000000000" if i % 3 == 0 else f"{rng.randrange(300):09d}"
        store = 7 if i % 3 == 1 else rng.randrange(40)
        sales.append((i, round(rng.uniform(-10, 300), 2), rng.choice([1, 2, -1]), store,
                      1000 + rng.randrange(365), product))
    return StarTables(
        calendar=spark.createDataFrame(cal, "datekey bigint, datecalendarday int, datecalendaryear int, weeknumberofseason int"),
        products=spark.createDataFrame(products, "productid string, division string, gender string, category string"),
        stores=spark.createDataFrame(stores, "storeid bigint, channel string, country string"),
        sales=spark.createDataFrame(sales, "saleId bigint, netSales double, salesUnits int, storeId bigint, dateId bigint, productId string"),
    )


def test_hot_keys_give_the_same_report_on_both_plans(spark):
    t = _skewed(spark)
    broadcast = {tuple(r[:6]): (r[6], r[7]) for r in weekly_sales(t, 2018).collect()}
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    saved = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        shuffled = {tuple(r[:6]): (r[6], r[7]) for r in weekly_sales(t, 2018, max_rows=0).collect()}
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert set(broadcast) == set(shuffled)
    for k, (net, units) in broadcast.items():
        assert shuffled[k][1] == units
        assert math.isclose(shuffled[k][0], net, rel_tol=1e-9, abs_tol=1e-6)
