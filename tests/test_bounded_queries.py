"""Approximate and random queries against exact or brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll.operators.matching import kept_days, matched_sales
from tillroll.plans import queries as q
from tillroll.sources.tables import read_star

FOLDERS = ["sf0.01", "odd"]


def _matched(spark, path):
    t = read_star(spark, path)
    return matched_sales(t, kept_days(t.calendar, 2018))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    approx = {(r[0], r[1], r[2]): r[3] for r in q.approx_distinct_products_weekly(spark, path).collect()}
    exact = {(r[0], r[1], r[2]): r[3] for r in q.weekly_distinct_products(spark, path).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, (k, approx[k], v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_bounds(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    values = {}
    m = _matched(spark, path).where(F.col("netSales").isNotNull() & ~F.isnan("netSales"))
    for r in m.select("division", "category", "netSales").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    got = q.approx_net_sales_quantiles(spark, path).collect()
    assert {(r[0], r[1]) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r[0], r[1])])
        n = len(vals)
        assert r[2] == n
        for qv, v in zip([0.5, 0.9, 0.99], r[3:6]):
            assert v in vals
            below = sum(1 for x in vals if x < v)
            upto = sum(1 for x in vals if x <= v)
            assert below <= qv * n + 0.01 * n and upto >= qv * n - 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    counts = {}
    for r in _matched(spark, path).select("productId").collect():
        counts[r[0]] = counts.get(r[0], 0) + 1
    n = sum(counts.values())
    got = {r[0]: (r[1], r[2]) for r in q.heavy_hitter_products(spark, path).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, (est, share) in got.items():
        assert abs(est - counts[p]) <= 0.005 * n
        assert math.isclose(share, est / n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample_bounds_and_repeatable(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    sales = spark.read.parquet(f"{path}/sale_records.parquet")
    sizes = {r[0]: r[1] for r in sales.groupBy("storeId").count().collect()}
    first = q.stratified_sales_sample(spark, path, seed=5)
    kept = {r[0]: r[1] for r in first.groupBy("storeId").count().collect()}
    for store, n in sizes.items():
        k = kept.get(store, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, (store, k, n)
    rows = [tuple(r) for r in first.collect()]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        again = q.stratified_sales_sample(spark, path, seed=5)
        assert_same_rows(rows, [tuple(r) for r in again.collect()], rel=0.0)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # The sample is a sub-multiset of the input.
    assert first.exceptAll(sales).count() == 0


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_exact_median_when_groups_span_partitions(spark, partitions, reuse):
    """Made-up amounts: one large group with repeats and negatives, a NULL group, a single value."""
    import random
    import statistics

    from tillroll.operators.sale_metrics import exact_median

    rng = random.Random(3)
    rows = [("big", round(rng.uniform(-50, 500), 2)) for _ in range(2001)]
    rows += [("big", 19.95)] * 40 + [(None, 5.0), (None, 7.0), ("one", 3.25)]
    df = spark.createDataFrame(rows, "g string, v double")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, ["g"], "v", partitions).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for g in ["big", None, "one"]:
        vals = [v for k, v in rows if k == g]
        assert got[g][0] == len(vals)
        assert math.isclose(got[g][1], statistics.median(vals), abs_tol=1e-9)
