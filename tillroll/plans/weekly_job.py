"""The whole job: four CSV feeds in, the dense weekly report out.

Run it with ``spark-submit -m tillroll.plans.weekly_job`` or
``python -m tillroll.plans.weekly_job``::

    --calendar PATH --products PATH --stores PATH --sales PATH
    --output PATH --year 2018 [--week 1]

Inputs are read against their declared schemas; a missing input fails before
anything is written. The output folder must not exist: the report is written
once, as Parquet, and the written rows are returned read back.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.report import weekly_sales
from tillroll.session import build_session
from tillroll.sources.csv_feeds import read_feeds


def run_weekly_job(
    spark: SparkSession,
    calendar_path: str,
    product_path: str,
    store_path: str,
    sales_path: str,
    output_path: str,
    year: int = 2018,
    week: int | None = None,
) -> DataFrame:
    """Read the four feeds, write the report to ``output_path`` and return it read back."""
    feeds = read_feeds(spark, calendar_path, product_path, store_path, sales_path)
    report = weekly_sales(feeds, year, week)
    report.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--calendar", required=True)
    parser.add_argument("--products", required=True)
    parser.add_argument("--stores", required=True)
    parser.add_argument("--sales", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--year", type=int, default=2018)
    parser.add_argument("--week", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session("tillroll-weekly-report")
    written = run_weekly_job(
        spark, args.calendar, args.products, args.stores, args.sales, args.output,
        args.year, args.week,
    )
    print(f"wrote {written.count()} report rows to {args.output}")


if __name__ == "__main__":
    main()
