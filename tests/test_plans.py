"""Plan shape and the large-dimension path of the report."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck_rows
from tillroll.operators import matching, report
from tillroll.operators.quality import report_reconciliation
from tillroll.operators.sale_metrics import sales_key_skew
from tillroll.operators.trends import top_categories_per_week, zero_sales_streaks
from tillroll.plans.oracles import statement
from tillroll.sources.tables import read_star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_has_no_grid_and_broadcasts_small_dimensions(spark, data_dir):
    t = read_star(spark, f"{data_dir}/sf0.01")
    plan = _plan(report.weekly_sales(t, 2018))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_sales_scan_reads_only_needed_columns(spark, data_dir):
    t = read_star(spark, f"{data_dir}/sf0.01")
    plan = _plan(report.weekly_sales(t, 2018))
    sales_scans = [line for line in plan.splitlines() if "sale_records" in line]
    assert sales_scans
    for line in sales_scans:
        assert "saleId" not in line.split("ReadSchema")[-1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_large_dimension_path_gives_the_same_report(spark, data_dir, folder):
    """With no dimension allowed to broadcast, sales are pre-aggregated and shuffle-joined."""
    path = f"{data_dir}/{folder}"
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        t = read_star(spark, path)
        df = report.weekly_sales(t, 2018, max_rows=0)
        plan = _plan(df)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        _, expected = duck_rows(path, statement("weekly_sales"))
        assert_same_rows([tuple(r) for r in df.collect()], expected)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_rankings_limit_before_the_shuffle(spark, data_dir):
    t = read_star(spark, f"{data_dir}/sf0.01")
    for df in [top_categories_per_week(report.weekly_sales(t, 2018)), sales_key_skew(t.sales)]:
        df.collect()
        assert "WindowGroupLimit" in _plan(df)


def test_report_plan_builds_without_scanning_sales(spark, data_dir):
    """Building the report runs only the small dimension count, never a job over sales."""
    t = read_star(spark, f"{data_dir}/sf0.01")
    sc = spark.sparkContext
    sc.setJobGroup("plan-build", "plan-build")
    report.weekly_sales(t, 2018)
    jobs = sc.statusTracker().getJobIdsForGroup("plan-build")
    sc.setJobGroup("other", "other")
    assert len(jobs) <= 4


def _sales_scans(df) -> int:
    return sum("FileScan" in line and "sale_records" in line for line in _plan(df).splitlines())


def test_sales_are_read_once(spark, data_dir):
    t = read_star(spark, f"{data_dir}/sf0.01")
    assert _sales_scans(zero_sales_streaks(report.weekly_sales(t, 2018))) == 1
    assert _sales_scans(report_reconciliation(t, 2018, report.weekly_sales(t, 2018))) == 2


def test_large_products_join_after_the_small_sides_are_summed(spark, data_dir, monkeypatch):
    """Only products too large to broadcast: days and stores join first, then sums by week, channel and product."""
    monkeypatch.setattr(matching, "small_sides", lambda dfs, max_rows: [True, True, False])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = report.grouped_sums(read_star(spark, f"{data_dir}/sf0.01"), 2018)
        # A plan's text begins with what runs last.
        places = [_plan(df).index(step) for step in ("SortMergeJoin [productId", "BroadcastHashJoin [storeId", "sale_records")]
        assert places == sorted(places)
        sums = [line for line in _plan(df).splitlines() if "partial_sum" in line]
        assert any("productId" in line and "channel" in line and "storeId" not in line for line in sums)
        _, expected = duck_rows(f"{data_dir}/sf0.01", statement("grouped_sums"))
        assert_same_rows([tuple(r) for r in df.collect()], expected)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
