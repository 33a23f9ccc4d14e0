"""Merging drops into the sales table: idempotent, and only touched blocks rewritten."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll.operators import merge
from tillroll.operators.history import write_sales_history
from tillroll.operators.matching import counted_totals, kept_days
from tillroll.operators.report import weekly_sales, weekly_sales_for_days
from tillroll.sources.drops import well_formed_sales
from tillroll.sources.tables import CALENDAR, DROPS, PRODUCTS, SALES, SCHEMAS, STORES, StarTables, read_drops, read_star, read_table


def _files(path: str) -> dict[str, float]:
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = os.path.getmtime(full)
    return out


def _block_of(file_path: str) -> int | None:
    """The block number in a partition folder name, None for the NULL block."""
    value = file_path.split(merge.BLOCK)[1].split("=")[1].split("/")[0]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else int(value)


def test_merge_twice_changes_nothing(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    table = os.path.join(scratch, "sales")
    merge.write_sales_table(read_table(spark, path, "sale_records"), table)
    drops = read_drops(spark, path)
    merge.upsert_sales_table(spark, table, drops)
    once = [tuple(r) for r in merge.read_sales_table(spark, table).collect()]
    merge.upsert_sales_table(spark, table, drops)
    twice = [tuple(r) for r in merge.read_sales_table(spark, table).collect()]
    assert_same_rows(once, twice, rel=0.0)


def test_blocks_without_merged_ids_are_not_rewritten(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    table = os.path.join(scratch, "sales")
    # Small blocks, so that the drops leave some blocks alone.
    bits = 8
    merge.write_sales_table(read_table(spark, path, "sale_records"), table, bits)
    before = _files(table)
    drops = read_drops(spark, path)
    winners = merge.latest_versions(well_formed_sales(drops))
    touched = {
        r[0] for r in merge.with_block(winners, bits).select(f"{merge.BLOCK}{bits}").distinct().collect()
    }
    current, _ = merge.touched_blocks(spark, table, winners)
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and f"{merge.BLOCK}{bits}" in plan.split("PartitionFilters: [")[1].split("]")[0]
    merge.upsert_sales_table(spark, table, drops)
    after = _files(table)
    untouched = [f for f in before if _block_of(f) is not None and _block_of(f) not in touched]
    assert untouched, "the test needs blocks without merged ids"
    for f in untouched:
        assert after.get(f) == before[f]
    got = merge.read_sales_table(spark, table)
    ids = winners.select("saleId")
    assert got.join(ids, "saleId", "left_semi").count() == ids.count()
    assert got.where(F.col("saleId").isNull()).count() == (
        read_table(spark, path, "sale_records").where(F.col("saleId").isNull()).count()
    )


def test_blocks_follow_the_table_size(spark):
    sales = spark.range(0, 1000, 2).withColumnRenamed("id", "saleId")
    assert merge.block_bits(sales, rows=125) == 8  # 250 ids hold 125 sales
    assert merge.block_bits(sales, rows=500) == 10
    assert merge.block_bits(sales.limit(0), rows=500) == 9  # as if ids had no gaps


def test_sales_without_an_id_are_shared_by_tasks(spark, scratch):
    schema = "saleId long, netSales double, salesUnits int, storeId long, dateId long, productId string"
    sales = spark.createDataFrame([(None, float(i), 1, i, i, str(i)) for i in range(400)] + [(5, 1.0, 1, 1, 1, "a")], schema)
    table = os.path.join(scratch, "sales")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merge.write_sales_table(sales, table)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert merge.read_sales_table(spark, table).count() == 401
    assert sum(_block_of(f) is None for f in _files(table)) > 1


def test_incremental_refresh_rewrites_touched_weeks_only(spark, data_dir, scratch):
    t = read_star(spark, f"{data_dir}/sf0.001")
    sales, report = os.path.join(scratch, "sales"), os.path.join(scratch, "report")
    merge.write_sales_table(t.sales, sales)
    merge.write_report(weekly_sales(t, 2018), report)
    before = _files(report)
    sale = t.sales.where("saleId is not null and dateId is not null").join(
        kept_days(t.calendar, 2018).where("weekNumber = 20").select("dateId"), "dateId", "left_semi"
    ).first()
    header = "saleId,netSales,salesUnits,storeId,dateId,productId"
    line = f"{sale['saleId']},5000.0,77,{sale['storeId']},{sale['dateId']},{sale['productId']}"
    arrived = dt.datetime(2021, 1, 1)
    drops = spark.createDataFrame([("f", 1, arrived, header), ("f", 2, arrived, line)], SCHEMAS["sales_drops"])
    merge.refresh_weekly_report(spark, t, sales, report, drops, 2018)
    after = _files(report)
    replaced = {f.split("weekNumber=")[1].split("/")[0] for f in before if f not in after}
    assert replaced == {"20"}
    assert {f for f in before if "weekNumber=20/" not in f} <= set(after)


def test_report_rerun_for_one_week_leaves_the_others(spark, data_dir, scratch):
    t = read_star(spark, f"{data_dir}/sf0.001")
    merge.write_report(weekly_sales(t, 2018), scratch)
    before = _files(scratch)
    merge.write_report(weekly_sales(t, 2018, 1), scratch)
    after = _files(scratch)
    others = {f: m for f, m in before.items() if "weekNumber=1/" not in f}
    assert others and all(after.get(f) == m for f, m in others.items())
    assert not {f for f in before if "weekNumber=1/" in f} & set(after)


def test_history_rebuilds_past_states_and_reruns_change_nothing(spark, data_dir, scratch):
    sales, drops = read_table(spark, f"{data_dir}/sf0.001", "sale_records"), read_drops(spark, f"{data_dir}/sf0.001")
    rows = write_sales_history(sales, drops, f"{scratch}/history").checkpoint()
    again = write_sales_history(sales, drops, f"{scratch}/history")
    assert again.count() == rows.count() and again.exceptAll(rows).isEmpty()
    times = [r[0] for r in drops.select("arrived_at").distinct().orderBy("arrived_at").collect()]
    for time in (times[0], times[-1]):
        valid = rows.where((F.col("validFrom").isNull() | (F.col("validFrom") <= time)) & (F.col("validTo").isNull() | (F.col("validTo") > time)))
        merged = merge.merge_sales(sales, merge.latest_versions(well_formed_sales(drops.where(F.col("arrived_at") <= time))))
        assert valid.count() == merged.count()
        assert valid.select(*merged.columns).exceptAll(merged).isEmpty()


def test_one_block_is_shared_by_tasks(spark, scratch):
    """Made-up sales that all lie in one block."""
    sales = spark.range(20_000).selectExpr("id as saleId", "1.0D as netSales", "1 as salesUnits", "1L as storeId", "1L as dateId", "'p' as productId")
    table = os.path.join(scratch, "sales")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merge.write_sales_table(sales, table)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    per_file = merge.read_sales_table(spark, table).groupBy(F.input_file_name()).count()
    assert per_file.agg(F.max("count")).first()[0] < 5_000
    assert merge.read_sales_table(spark, table).count() == 20_000


def test_restated_sales_are_found_without_shuffling_sales(spark):
    """With many ids, only ids are shuffled; made-up sales with repeats and a NULL id."""
    sales = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "saleId bigint, productId string")
    ids = spark.createDataFrame([(1,), (7,), (8,)], "saleId bigint")
    for most in (3, 2):
        found = merge.restated_sales(sales, ids, most)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in found.collect()} == {(1, "a"), (1, "b")}


def test_sales_are_not_shuffled_to_merge_many_ids(spark):
    """Of more ids than can be sent, those that the sales have are sent. The session would shuffle both sides."""
    rows = [(i, 1.0, 1, 1, 1, "p") for i in [None, None, *range(20), 3]]
    sales = spark.createDataFrame(rows, SCHEMAS["sale_records"])
    winners = spark.createDataFrame([(i, 2.0, 1, 1, 1, "p") for i in range(18, 28)], SCHEMAS["sale_records"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge.merge_sales(sales, winners, most=5)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
        found = sorted((-1 if r["saleId"] is None else r["saleId"], r["netSales"]) for r in merged.collect())
        assert found == sorted([(-1, 1.0)] * 2 + [(i, 1.0) for i in [*range(18), 3]] + [(i, 2.0) for i in range(18, 28)])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_refresh_dates_days_and_not_sales(spark, scratch, monkeypatch):
    """A filter on the touched weeks must not be repeated for every sale."""
    tables = StarTables(
        calendar=spark.createDataFrame([(k, 1, 2018, 1) for k in range(100, 130)], SCHEMAS[CALENDAR]),
        products=spark.createDataFrame([("p", "d", "g", "c")], SCHEMAS[PRODUCTS]),
        stores=spark.createDataFrame([(1, "Retail", "NL")], SCHEMAS[STORES]),
        sales=spark.createDataFrame([(k, 2.0, 1, 1, 100 + k, "p") for k in range(30)], SCHEMAS[SALES]),
    )
    arrival = dt.datetime(2018, 3, 1)
    lines = ["saleId,netSales,salesUnits,storeId,dateId,productId", "3,5.0,1,1,110,p", "40,7.0,1,1,125,p"]
    drops = spark.createDataFrame([("a.csv", i + 1, arrival, line) for i, line in enumerate(lines)], SCHEMAS[DROPS])
    plans = []

    def report(merged, days):
        plans.append(counted_totals(merged, days)._jdf.queryExecution().executedPlan().toString())
        assert days.count() == 21  # the weeks of days 103, 110 and 125
        return weekly_sales_for_days(merged, days)

    monkeypatch.setattr(merge, "weekly_sales_for_days", report)
    merge.write_sales_table(tables.sales, f"{scratch}/sales")
    merge.write_report(weekly_sales(tables, 2018), f"{scratch}/report")
    fresh = merge.refresh_weekly_report(spark, tables, f"{scratch}/sales", f"{scratch}/report", drops, 2018).collect()
    assert len(plans) == 1 and "weekofyear" not in plans[0]
    again = weekly_sales(tables.with_sales(merge.read_sales_table(spark, f"{scratch}/sales")), 2018).collect()
    assert_same_rows([tuple(r) for r in fresh], [tuple(r) for r in again])
