"""The day-level grid is shared by many tasks and never shuffled, although its tables are small."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators import densify
from tillroll.plans import queries


def _grid(spark, with_stores=True):
    days = spark.createDataFrame([(d, d, 2018, 1) for d in range(1, 8)], "datekey bigint, datecalendarday int, datecalendaryear int, weeknumberofseason int")
    products = spark.createDataFrame([(f"p{i}", "A", "M", "x") for i in range(50)], "productid string, division string, gender string, category string")
    stores = spark.createDataFrame([(i, "Retail", "NL") for i in range(20)], "storeid bigint, channel string, country string")
    return densify.dense_grid(days.coalesce(1), products.coalesce(1), stores.coalesce(1) if with_stores else None, 2018, 1)


def test_grid_is_shared_by_tasks(spark, monkeypatch):
    monkeypatch.setattr(densify, "GRID_TASK_ROWS", 1000, raising=False)
    per_task = [r["count"] for r in _grid(spark).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 50 * 7 * 20
    assert len(per_task) == 7 and max(per_task) <= 1100


def test_sales_are_sent_to_the_grid(spark):
    """The session would shuffle both sides; sales with NULL keys match nothing and repeats stay."""
    rows = [(1, 1.0, 1, 3, 2, "p1"), (1, 1.0, 1, 3, 2, "p1"), (2, 2.0, 1, None, 2, "p1"), (3, 3.0, 1, 99, 2, "p1")]
    sales = spark.createDataFrame(rows, "saleId bigint, netSales double, salesUnits int, storeId bigint, dateId bigint, productId string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = densify.left_join_sales(_grid(spark), sales)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
        assert joined.count() == 50 * 7 * 20 + 1
        assert [r["saleId"] for r in joined.where("saleId is not null").collect()] == [1, 1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_many_sales_meet_products_and_days_before_the_stores(spark, tmp_path, monkeypatch):
    """With more sales than can be sent to a grid, the grid would be shuffled; rows are those of the plain join."""
    days = [(d, d, 2018, 1) for d in range(1, 8)] + [(3, 3, 2018, 1), (None, 9, 2018, 1)]
    products = [("p1", "A", "M", "x"), ("p1", "B", None, "x"), ("p2", "A", "M", "y"), (None, "A", "M", "z")]
    stores = [(1, "Retail", "NL"), (2, "Outlet", None), (2, "Outlet", None), (None, "Retail", "NL"), (4, None, "DE")]
    sales = [(1, 1.0, 1, 1, 2, "p1"), (1, 1.0, 1, 1, 2, "p1"), (2, None, 2, 2, 3, "p2"), (3, 3.0, None, 4, 3, "p2")]
    sales += [(4, 4.0, 1, None, 2, "p1"), (5, 5.0, 1, 1, None, "p1"), (6, 6.0, 1, 1, 2, None), (7, 7.0, 1, 99, 2, "p1")]
    tables = {
        "calendar_days": (days, "datekey bigint, datecalendarday int, datecalendaryear int, weeknumberofseason int"),
        "products": (products, "productid string, division string, gender string, category string"),
        "stores": (stores, "storeid bigint, channel string, country string"),
        "sale_records": (sales, "saleId bigint, netSales double, salesUnits int, storeId bigint, dateId bigint, productId string"),
    }
    made = {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()}
    for name, df in made.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    grid = densify.dense_grid(made["calendar_days"], made["products"], made["stores"], 2018, 1)
    expected = densify.left_join_sales(grid, made["sale_records"])

    monkeypatch.setattr(densify, "GRID_SALES_ROWS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = queries.left_join_sales(spark, str(tmp_path), 2018, 1)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"Join \[dateId#\d+L?, storeId", plan)
        assert joined.columns == expected.columns
        assert Counter(joined.collect()) == Counter(expected.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_very_many_stores_are_crossed_in(spark, monkeypatch):
    stores = spark.createDataFrame([(i, "Retail", "NL") for i in range(20)], "storeid bigint, channel string, country string")
    sales = spark.createDataFrame([(1, 1.0, 1, 3, 2, "p1")], "saleId bigint, netSales double, salesUnits int, storeId bigint, dateId bigint, productId string")
    monkeypatch.setattr(densify, "EXPLODED_STORES", 10)
    joined = densify.left_join_sales(_grid(spark, with_stores=False), sales, stores)
    assert Counter(joined.collect()) == Counter(densify.left_join_sales(_grid(spark), sales).collect())
