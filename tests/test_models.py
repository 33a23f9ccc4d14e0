"""Models: held-out accuracy, brute-force cluster assignment and a forecast backtest."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillroll.models.forecast import forecast_units
from tillroll.models.returns import return_propensity
from tillroll.models.stores import fit_store_clusters
from tillroll.operators import assortment
from tillroll.operators.assortment import store_assortment_recommendations
from tillroll.operators.matching import kept_days, matched_sales
from tillroll.operators.report import weekly_sales_all_years, weekly_sales_per_store
from tillroll.sources.tables import SCHEMAS, StarTables, read_star


def test_store_clusters_are_nearest_centers(spark, data_dir):
    t = read_star(spark, f"{data_dir}/sf0.01")
    clustered, centers = fit_store_clusters(t, 2018, k=3)
    rows = clustered.collect()
    assert len({r["storeId"] for r in rows}) == len(rows)
    for r in rows:
        dist = [sum((a - b) ** 2 for a, b in zip(r["profile"], c)) for c in centers]
        assert r["cluster"] == min(range(len(centers)), key=dist.__getitem__)


def test_store_net_sales_include_returns(spark, data_dir):
    t = read_star(spark, f"{data_dir}/sf0.01")
    clustered, _ = fit_store_clusters(t, 2018, k=3)
    report = {r["storeId"]: r["net"] for r in weekly_sales_per_store(t, 2018).groupBy("storeId").agg(F.sum("totalNetSales").alias("net")).collect()}
    rows = clustered.collect()
    repeats = {r[0] for r in t.stores.groupBy("storeid").count().where("count > 1").collect()}
    assert all(math.isclose(r["netSales"], report[r["storeId"]], rel_tol=1e-9) for r in rows if r["storeId"] not in repeats)


def test_return_model_is_calibrated_and_finds_a_known_effect(spark):
    """Made-up sales in which one category is returned eight times as often as the other."""
    days = spark.createDataFrame([(i, 1, 2018, 1) for i in range(60)], SCHEMAS["calendar_days"])
    products = spark.createDataFrame([("a", "D", "G", "often"), ("b", "D", "G", "rarely")], SCHEMAS["products"])
    stores = spark.createDataFrame([(1, "Retail", "DE"), (2, "Outlet", "DE")], SCHEMAS["stores"])
    returned = F.when(F.col("productId") == "a", F.rand(3) < 0.4).otherwise(F.rand(3) < 0.05)
    sales = spark.range(20_000).select(
        F.col("id").alias("saleId"), F.lit(1.0).alias("netSales"),
        (1 + F.col("id") % 2).alias("storeId"), (F.col("id") % 60).alias("dateId"),
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("productId"),
    ).withColumn("salesUnits", F.when(returned, -1).otherwise(1)).checkpoint()
    rows = return_propensity(StarTables(days, products, stores, sales)).collect()
    assert len(rows) == 4 and 0.65 < rows[0]["auc"] < 0.85
    for r in rows:
        assert abs(r["predictedReturnRate"] - r["observedReturnRate"]) < 0.03
        assert abs(r["observedReturnRate"] - (0.4 if r["category"] == "often" else 0.05)) < 0.05


def test_forecast_backtest_beats_last_years_week(spark, data_dir):
    t = read_star(spark, f"{data_dir}/sf0.01")
    history = weekly_sales_all_years(t).checkpoint()
    fc = forecast_units(history, 2019, horizon=4)
    keys = ["division", "gender", "category", "channel", "datecalendaryear", "weekNumber"]
    weeks = history.where(F.col("weekNumber").between(1, 4)).groupBy(*keys[:4], "weekNumber").agg(
        F.sum(F.when(F.col("datecalendaryear") == 2020, F.col("totalSalesUnits"))).alias("actual"),
        F.sum(F.when(F.col("datecalendaryear") == 2019, F.col("totalSalesUnits"))).alias("last"),
    )
    on = [k for k in keys if k != "datecalendaryear"]
    both = fc.join(weeks, [fc[k].eqNullSafe(weeks[k]) for k in on]).select("forecastUnits", "actual", "last").collect()
    assert len(both) == fc.count()
    error = sum(abs(r["forecastUnits"] - r["actual"]) for r in both) / len(both)
    assert error < sum(abs(r["last"] - r["actual"]) for r in both) / len(both)
    assert error < sum(abs(r["actual"]) for r in both) / len(both)


def test_recommendations_are_unsold_and_popular_among_similar_stores(spark, data_dir):
    t = read_star(spark, f"{data_dir}/sf0.01")
    rows = store_assortment_recommendations(t, 2018, k=5).collect()
    sales = matched_sales(t, kept_days(t.calendar, 2018), sale_cols=[], day_cols=[], store_cols=[], product_cols=[])
    sold = {tuple(r) for r in sales.select("storeId", "productId").distinct().collect()}
    for r in rows:
        assert (r["storeId"], r["productId"]) not in sold and r["netSalesPerStore"] > 0
        assert any((s, r["productId"]) in sold for s in {s for s, _ in sold} - {r["storeId"]})
    assert rows and all(1 <= r["rank"] <= 5 for r in rows)
    assert len({(r["storeId"], r["rank"]) for r in rows}) == len(rows)


def test_stores_with_wide_ranges_get_recommendations(spark, monkeypatch):
    """Made-up sales: one store sells the 600 best products, the other one four more."""
    clusters = spark.createDataFrame([(1, 0), (2, 0)], "storeId int, cluster int")
    monkeypatch.setattr(assortment, "store_clusters", lambda tables, year: clusters)
    days = spark.createDataFrame([(0, 1, 2018, 1)], SCHEMAS["calendar_days"])
    products = spark.createDataFrame([(f"p{i:03}", "D", "G", "C") for i in range(604)], SCHEMAS["products"])
    stores = spark.createDataFrame([(1, "Retail", "DE"), (2, "Retail", "DE")], SCHEMAS["stores"])
    sold = [(store, i) for store in (1, 2) for i in range(600 if store == 1 else 604)]
    sales = spark.createDataFrame(
        [(n, 1000.0 - i, 1, store, 0, f"p{i:03}") for n, (store, i) in enumerate(sold)],
        "saleId long, netSales double, salesUnits int, storeId int, dateId int, productId string",
    )
    rows = store_assortment_recommendations(StarTables(days, products, stores, sales), 2018, k=3).collect()
    assert sorted((r["storeId"], r["rank"], r["productId"]) for r in rows) == [(1, 1, "p600"), (1, 2, "p601"), (1, 3, "p602")]
