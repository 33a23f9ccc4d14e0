"""Versions of sales as drop files correct them, and the weekly totals as they stood at any time.

A version is valid from the arrival of the line that brought it until the next
line with the same sale id arrives. The stored sales are the versions before
all drops. For any time, the valid versions are the sales table as a merge of
the drops up to then would have left it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import double_or_zero, int_or_zero
from tillroll.operators.densify import expand
from tillroll.operators.joins import maybe_broadcast
from tillroll.operators.matching import DAY_KEYS, counted_totals, kept_days_all_years, matched_sales
from tillroll.operators.merge import block_bits, restated_sales, write_blocks
from tillroll.sources.drops import SALE_COLUMNS, well_formed_sales
from tillroll.sources.tables import StarTables

HISTORY_COLUMNS = [*SALE_COLUMNS, "validFrom", "validTo"]


def delivered_versions(drops: DataFrame) -> DataFrame:
    """The versions that drop files brought, with ``validFrom`` and ``validTo``.

    Of several lines with one sale id in one arrival, the last line of the last
    file counts. A line that repeats the values before it is a version too.
    """
    line = F.struct("file_name", "line_no", *SALE_COLUMNS)
    lines = well_formed_sales(drops).where("saleId is not null").groupBy("saleId", "arrived_at").agg(F.max(line).alias("_v"))
    following = F.lead("arrived_at").over(Window.partitionBy("saleId").orderBy("arrived_at"))
    return lines.select(
        *[F.col(f"_v.{c}").alias(c) for c in SALE_COLUMNS], F.col("arrived_at").alias("validFrom"), following.alias("validTo")
    )


def sales_history(sales: DataFrame, drops: DataFrame) -> DataFrame:
    """All versions of all sales with ``validFrom`` and ``validTo``; NULL means since ever and until now."""
    versions = delivered_versions(drops)
    first, _ = maybe_broadcast(versions.groupBy("saleId").agg(F.min("validFrom").alias("validTo")))
    stored = sales.select(*SALE_COLUMNS).join(first, "saleId", "left")
    return stored.withColumn("validFrom", F.lit(None).cast("timestamp_ntz")).select(*HISTORY_COLUMNS).unionByName(versions)


def write_sales_history(sales: DataFrame, drops: DataFrame, path: str) -> DataFrame:
    """Write the history in blocks of sale ids, as the sales table is; a rerun replaces its blocks by equal ones."""
    write_blocks(sales_history(sales, drops), path, "overwrite", block_bits(sales))
    return read_sales_history(sales.sparkSession, path)


def read_sales_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def weekly_sales_restatements(tables: StarTables, drops: DataFrame) -> DataFrame:
    """Each report week's totals as of every drop arrival, and before the first (``asOf`` NULL).

    The stored sales are summed once. A version adds its amounts when it becomes
    valid and takes them back when it ends, as does a stored sale that is restated,
    and running sums over the arrivals give the totals. Amounts are summed as
    decimals, so what is taken back leaves nothing behind.
    """
    versions = delivered_versions(drops).checkpoint()
    first = versions.groupBy("saleId").agg(F.min("validFrom").alias("asOf"))
    replaced = restated_sales(tables.sales.select(*SALE_COLUMNS), first.select("saleId")).join(first, "saleId")
    changes = [
        versions.select(*SALE_COLUMNS, F.col("validFrom").alias("asOf"), F.lit(1).alias("_sign")),
        versions.where("validTo is not null").select(*SALE_COLUMNS, F.col("validTo").alias("asOf"), F.lit(-1).alias("_sign")),
        replaced.select(*SALE_COLUMNS, "asOf", F.lit(-1).alias("_sign")),
    ]
    events = reduce(DataFrame.unionByName, changes).select(
        "storeId", "dateId", "productId", "asOf", "_sign",
        double_or_zero("netSales").cast("decimal(28,10)").alias("_net"),
        int_or_zero("salesUnits").cast("bigint").alias("_units"),
    )
    days = kept_days_all_years(tables.calendar)
    matched = matched_sales(
        tables.with_sales(events), days, sale_cols=["asOf", "_sign", "_net", "_units"], store_cols=[], product_cols=[]
    )
    keys = ["asOf", *DAY_KEYS]
    moved = matched.groupBy(*keys).agg(
        F.sum(F.col("_net") * F.col("_sign")).alias("_net"), F.sum(F.col("_units") * F.col("_sign")).alias("_units")
    )
    stored = counted_totals(tables, days, DAY_KEYS, [], [], exact=True).select(
        F.lit(None).cast("timestamp_ntz").alias("asOf"), *DAY_KEYS, F.col("totalNetSales").alias("_net"), F.col("totalSalesUnits").alias("_units")
    )
    moved = moved.unionByName(stored)
    # Arrivals and weeks are small sets; every arrival has every week.
    arrivals = drops.select(F.col("arrived_at").alias("asOf")).distinct()
    arrivals = arrivals.unionAll(drops.sparkSession.sql("select cast(null as timestamp_ntz) as asOf"))
    grid = expand(arrivals, [days.select(*DAY_KEYS)]).select(
        *keys, F.lit(0).cast("decimal(28,10)").alias("_net"), F.lit(0).cast("bigint").alias("_units")
    )
    steps = grid.unionByName(moved.select(*keys, F.col("_net").cast("decimal(28,10)"), "_units"))
    steps = steps.groupBy(*keys).agg(F.sum("_net").alias("_net"), F.sum("_units").alias("_units"))
    upto = Window.partitionBy(*DAY_KEYS).orderBy(F.col("asOf").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        *keys,
        F.sum("_net").over(upto).cast("double").alias("totalNetSales"),
        F.sum("_units").over(upto).cast("bigint").alias("totalSalesUnits"),
    )
