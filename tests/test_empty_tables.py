"""Jobs that write tables, on sales, products or drop files without rows."""

from __future__ import annotations

import pytest

from tillroll.plans import queries as q
from tillroll.sources.tables import DROPS, PRODUCTS, SALES, SCHEMAS, read_table


@pytest.fixture(scope="module")
def folder_without(spark, data_dir, tmp_path_factory):
    """A folder with the smallest tables, of which one is empty."""
    made = {}

    def make(empty):
        if empty not in made:
            made[empty] = str(tmp_path_factory.mktemp(empty))
            for name in SCHEMAS:
                table = read_table(spark, f"{data_dir}/sf0.001", name)
                (table.limit(0) if name == empty else table).write.parquet(f"{made[empty]}/{name}.parquet")
        return made[empty]

    return make


@pytest.mark.parametrize("query", [q.sales_quarantine, q.return_propensity_model, q.sales_history])
def test_no_sales_give_no_rows(spark, folder_without, query):
    found = query(spark, folder_without(SALES))
    drops = query is q.sales_history  # drop files alone make a history too
    assert found.columns == query(spark, folder_without(DROPS)).columns and (found.count() > 0) == drops


def test_drops_are_merged_into_an_empty_table(spark, folder_without):
    folder = folder_without(SALES)
    merged = q.sales_drop_upsert(spark, folder)
    assert merged.count() == merged.select("saleId").distinct().count() > 0
    report = q.weekly_sales_incremental(spark, folder)
    assert report.count() == q.weekly_sales(spark, folder).count() > 0


def test_no_products_give_an_empty_report(spark, folder_without):
    assert q.weekly_report_write(spark, folder_without(PRODUCTS)).count() == 0


@pytest.mark.parametrize("empty", [SALES, PRODUCTS])
@pytest.mark.parametrize("query", [q.sales_change_drivers, q.markdown_cost])
def test_nothing_counted_gives_no_rows(spark, folder_without, query, empty):
    assert query(spark, folder_without(empty)).count() == 0


@pytest.mark.parametrize("query", [q.return_matching, q.unusual_sales_weeks, q.sales_level_shifts])
def test_no_sales_stand_out_without_sales(spark, folder_without, query):
    assert query(spark, folder_without(SALES)).count() == 0
