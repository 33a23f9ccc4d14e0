"""Dense reports add their zero rows after the shuffle, so many tasks share them and none are moved."""

from __future__ import annotations

import pytest

from tillroll.operators import report
from tillroll.operators.densify import dense_totals
from tillroll.sources.tables import read_star


@pytest.mark.parametrize("query", [report.weekly_sales_per_product, report.daily_sales, report.weekly_sales_all_years])
def test_weeks_without_sales_are_added_after_the_shuffle(spark, data_dir, query):
    df = query(read_star(spark, f"{data_dir}/sf0.001"), *([] if query is report.weekly_sales_all_years else [2018]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # A plan's text begins with what runs last.
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning")


def test_totals_of_null_values_unknown_keys_and_empty_domains(spark):
    """Made-up facts: one with a NULL week, one of a product that the base lacks, one of an unknown week."""
    facts = spark.createDataFrame([("a", None, 2.0, 1), ("b", 1, 3.0, 2), ("a", 9, 4.0, 3)], "k string, w int, net double, units bigint")
    base = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    weeks = spark.createDataFrame([(1,), (None,), (1,)], "w int")
    rows = lambda last: {tuple(r) for r in dense_totals(facts, base, [last], ["k", "w"], ["net", "units"]).collect()}
    sold = {("a", None, 2.0, 1), ("b", 1, 3.0, 2), ("a", 9, 4.0, 3)}
    assert rows(weeks) == sold | {("a", 1, 0.0, 0), (None, 1, 0.0, 0), (None, None, 0.0, 0)}
    assert rows(weeks.where("false")) == sold
