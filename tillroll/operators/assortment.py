"""Assortment questions: which products matter, react to price, are misspelled, or are missing in a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import double_or_zero, usable_double
from tillroll.models.stores import store_clusters
from tillroll.operators.joins import maybe_broadcast
from tillroll.operators.matching import kept_days, matched_sales, product_dim
from tillroll.operators.quality import normalize_text
from tillroll.operators.report import weekly_sales_per_product
from tillroll.sources.tables import StarTables


def product_abc_classes(tables: StarTables, year: int) -> DataFrame:
    """Products in classes by their part in the year's positive net sales: A to 80 %, B to 95 %, C the rest.

    ``shareAbove`` is the part of all products that sell more. The running sum
    over all products is taken per range of amounts and then within each range,
    so no task sees all products.
    """
    report = weekly_sales_per_product(tables, year).where("productId is not null")
    products = report.groupBy("productId").agg(F.round(F.sum("totalNetSales"), 2).alias("netSales")).checkpoint()
    amounts = products.where("netSales > 0").groupBy("netSales").agg(F.sum("netSales").alias("_sum"))
    parts = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = amounts.repartitionByRange(parts, F.desc("netSales")).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_part").agg(F.sum("_sum").alias("_all")).select("_part", F.coalesce(F.sum("_all").over(before), F.lit(0.0)).alias("_start"))
    within = Window.partitionBy("_part").orderBy(F.desc("netSales")).rowsBetween(Window.unboundedPreceding, -1)
    above = ranged.join(starts, "_part").select("netSales", (F.col("_start") + F.coalesce(F.sum("_sum").over(within), F.lit(0.0))).alias("_above"))
    total = products.select(F.sum(F.when(F.col("netSales") > 0, F.col("netSales")))).scalar()
    # All products with positive sales stand above one without.
    share = F.when(F.col("netSales") > 0, F.col("_above") / total).otherwise(total / total)
    classed = products.join(above, "netSales", "left").select("productId", "netSales", share.alias("shareAbove"))
    return classed.withColumn(
        "class", F.when(F.col("shareAbove") < 0.8, "A").when(F.col("shareAbove") < 0.95, "B").otherwise("C")
    )


def price_elasticity(tables: StarTables, year: int) -> DataFrame:
    """How weekly units react to a product's price: the slope of log units on log price, per division and category.

    Prices and units are compared within each product only, so dear and cheap
    products do not mix. NULL where no product's price changed.
    """
    keys = ["division", "category"]
    m = matched_sales(tables, kept_days(tables.calendar, year), sale_cols=["netSales", "salesUnits"], day_cols=["weekNumber"], store_cols=[], product_cols=keys)
    sold = m.where((F.col("salesUnits") > 0) & usable_double("netSales")).groupBy(*keys, "productId", "weekNumber").agg(
        F.sum("netSales").alias("_net"), F.sum(F.col("salesUnits").cast("bigint")).alias("_units")
    )
    logs = sold.where("_net > 0").select(*keys, "productId", F.log(F.col("_net") / F.col("_units")).alias("_x"), F.log("_units").alias("_y"))
    per_product = logs.groupBy(*keys, "productId").agg(
        F.count("*").alias("_n"), F.covar_pop("_x", "_y").alias("_xy"), F.var_pop("_x").alias("_xx")
    )
    sums = per_product.groupBy(*keys).agg(
        F.sum("_n").alias("observations"), F.sum(F.col("_n") * F.col("_xy")).alias("_xy"), F.sum(F.col("_n") * F.col("_xx")).alias("_xx")
    )
    return sums.select(*keys, "observations", F.when(F.col("_xx") >= 1e-12, F.col("_xy") / F.col("_xx")).alias("elasticity"))


def orphan_product_matches(tables: StarTables) -> DataFrame:
    """For every sold product id without a product, the known id it most likely means.

    Ids are alike if they differ only in outer spaces, case and leading zeros. A
    proposal is made if exactly one known id is alike.
    """
    alike = lambda column: F.regexp_replace(normalize_text(F.col(column)), "^0+", "")
    known = product_dim(tables.products).select("productId").where("productId is not null").distinct()
    sold = tables.sales.where("productId is not null").groupBy("productId").agg(
        F.count("*").alias("saleRows"), F.sum(double_or_zero("netSales")).alias("netSales")
    )
    unknown = sold.join(known, "productId", "left_anti").withColumn("_alike", alike("productId"))
    spellings = known.groupBy(alike("productId").alias("_alike")).agg(F.count("*").alias("_n"), F.min("productId").alias("_id"))
    return unknown.join(spellings, "_alike", "left").select(
        "productId", "saleRows", "netSales", F.coalesce("_n", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("_n") == 1, F.col("_id")).alias("proposedId"),
    )


def store_assortment_recommendations(tables: StarTables, year: int, k: int = 10) -> DataFrame:
    """Up to ``k`` products for each store that it does not sell but that similar stores sell well.

    Similar stores are those of the same cluster (``store_clusters``). A store gets
    the cluster's best products by net sales per store that it has not sold in
    ``year``. If it sells n products, these are among the best n + ``k``.
    """
    clusters = store_clusters(tables, year).select("storeId", "cluster").checkpoint()
    m = matched_sales(tables, kept_days(tables.calendar, year), sale_cols=["netSales"], day_cols=[], store_cols=[], product_cols=[])
    sold = m.groupBy("storeId", "productId").agg(F.sum(double_or_zero("netSales")).alias("_net")).checkpoint()
    side, _ = maybe_broadcast(clusters)
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("_stores"))
    popular = sold.join(side, "storeId").groupBy("cluster", "productId").agg(F.sum("_net").alias("_net"), F.count("*").alias("sellingStores"))
    popular = popular.join(sizes, "cluster").withColumn("netSalesPerStore", F.col("_net") / F.col("_stores"))
    best = Window.partitionBy("cluster").orderBy(F.desc("netSalesPerStore"), "productId")
    candidates = popular.where("_net > 0").withColumn("_place", F.row_number().over(best))
    ranges = clusters.join(sold.groupBy("storeId").agg(F.count("*").alias("_n")), "storeId", "left")
    places = F.explode(F.sequence(F.lit(1), (F.coalesce("_n", F.lit(0)) + k).cast("int")))
    offers = ranges.select("storeId", "cluster", places.alias("_place")).join(candidates, ["cluster", "_place"])
    offers = offers.join(sold, ["storeId", "productId"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("storeId").orderBy("_place"))
    return offers.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "storeId", "cluster", "rank", "productId", "netSalesPerStore", "sellingStores"
    )
