"""What moved net sales: stores, products, volume and prices between two years, and markdowns within one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import double_or_zero, int_or_zero, usable_double
from tillroll.operators.joins import BROADCAST_MAX_ROWS, has_at_most
from tillroll.operators.matching import PRODUCT_ATTRS, REPORT_KEYS, kept_days, kept_days_all_years, matched_sales
from tillroll.sources.tables import StarTables


def sales_change_drivers(tables: StarTables, year: int) -> DataFrame:
    """Why the counted net sales of ``year`` differ from the year before, per attributes and channel.

    The change is split into stores that closed or opened, products that the
    remaining stores dropped or added, and, for products sold in both years, units
    at the old price (``volume``) and the rest (``price``). The six parts add up to
    ``netAfter - netBefore``. Products without units before have no old price;
    their whole change counts as price.
    """
    keys = PRODUCT_ATTRS + ["channel"]
    days = kept_days_all_years(tables.calendar).where(F.col("datecalendaryear").isin(year - 1, year))
    sales = matched_sales(tables, days, sale_cols=["netSales", "salesUnits"], day_cols=["datecalendaryear"])
    after = F.col("datecalendaryear") == year
    stores = sales.groupBy("storeId").agg(F.max(~after).alias("open0"), F.max(after).alias("open1"))
    stores = F.broadcast(stores) if has_at_most(tables.stores, BROADCAST_MAX_ROWS) else stores

    net, units = double_or_zero("netSales"), int_or_zero("salesUnits").cast("bigint")
    stays = F.col("open0") & F.col("open1")
    total = lambda value, where: F.sum(F.when(where, value).otherwise(0))
    products = sales.join(stores, "storeId").groupBy(*keys, "productId").agg(
        total(net, ~after).alias("netBefore"),
        total(net, after).alias("netAfter"),
        total(-net, ~F.col("open1")).alias("closedStores"),
        total(net, ~F.col("open0")).alias("openedStores"),
        total(net, stays & ~after).alias("n0"),
        total(net, stays & after).alias("n1"),
        total(units, stays & ~after).alias("u0"),
        total(units, stays & after).alias("u1"),
        F.max(stays & ~after).alias("sold0"),
        F.max(stays & after).alias("sold1"),
    )
    both = F.col("sold0") & F.col("sold1")
    volume = F.when(both & (F.col("u0") > 0), (F.col("u1") - F.col("u0")) * F.col("n0") / F.col("u0")).otherwise(0.0)
    products = products.withColumns(
        {
            "droppedProducts": F.when(~F.col("sold1"), -F.col("n0")).otherwise(0.0),
            "newProducts": F.when(~F.col("sold0"), F.col("n1")).otherwise(0.0),
            "volume": volume,
            "price": F.when(both, F.col("n1") - F.col("n0") - volume).otherwise(0.0),
        }
    )
    parts = ["netBefore", "netAfter", "closedStores", "openedStores", "droppedProducts", "newProducts", "volume", "price"]
    return products.groupBy(*keys).agg(*[F.sum(p).alias(p) for p in parts])


def markdown_cost(tables: StarTables, year: int) -> DataFrame:
    """What sales below the regular price cost, per key of the weekly report.

    A product's regular price is the one that most of the year's sales had, the
    highest of equally frequent ones. Sales above it don't make up for others.
    Returns and sales without an amount don't count.
    """
    sales = matched_sales(tables, kept_days(tables.calendar, year), sale_cols=["netSales", "salesUnits"])
    sold = sales.where((F.col("salesUnits") > 0) & usable_double("netSales"))
    sold = sold.withColumn("price", F.round(F.col("netSales") / F.col("salesUnits"), 4))
    prices = sold.groupBy("productId", "price").agg(F.count("*").alias("sales"))
    regular = prices.groupBy("productId").agg(F.max(F.struct("sales", "price"))["price"].alias("regular"))
    regular = F.broadcast(regular) if has_at_most(tables.products, BROADCAST_MAX_ROWS) else regular
    priced = sold.groupBy(*REPORT_KEYS, "productId", "price").agg(
        F.sum(F.col("salesUnits").cast("bigint")).alias("units"), F.sum("netSales").alias("netSales")
    )
    reduced = F.col("price") < F.col("regular")
    return priced.join(regular, "productId").groupBy(*REPORT_KEYS).agg(
        F.sum("units").alias("units"),
        F.sum(F.when(reduced, F.col("units")).otherwise(0)).alias("reducedUnits"),
        F.sum(F.when(reduced, (F.col("regular") - F.col("price")) * F.col("units")).otherwise(0.0)).alias("markdown"),
        F.sum("netSales").alias("netSales"),
    )
