"""Metrics over matched sale rows: prices, returns, distinct counts, quantiles.

"Matched sales" are the sale rows counted in the weekly report, each repeated
once per matching combination of kept day, store row and product row
(``tillroll.operators.matching.matched_sales``). Dimensions are broadcast when
proven small, so the joins run in the scan's stage and the aggregates below
shuffle partial results only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import date_from_epoch
from tillroll.functions.measures import double_or_zero, int_or_zero, usable_double
from tillroll.operators.calendar import anchor_key, rename_calendar_key
from tillroll.operators.densify import dense_totals
from tillroll.operators.joins import maybe_broadcast
from tillroll.operators.matching import (
    DAY_KEYS,
    PRODUCT_ATTRS,
    REPORT_KEYS,
    kept_days,
    matched_sales,
)
from tillroll.operators.trends import top_n_per_week
from tillroll.sources.tables import StarTables


def _matched(tables: StarTables, year: int, **kw) -> DataFrame:
    return matched_sales(tables, kept_days(tables.calendar, year), **kw)


def return_rate_by_category(tables: StarTables, year: int) -> DataFrame:
    """Units sold, units returned and their ratio per attribute triple.

    Rows with NULL units are ignored. ``returnRate`` is NULL when nothing sold.
    """
    m = _matched(tables, year, sale_cols=["salesUnits"], day_cols=[], store_cols=[])
    m = m.where(F.col("salesUnits").isNotNull())
    u = F.col("salesUnits").cast("bigint")
    agg = m.groupBy(*PRODUCT_ATTRS).agg(
        F.sum(F.when(u > 0, u).otherwise(F.lit(0).cast("bigint"))).alias("soldUnits"),
        (-F.sum(F.when(u < 0, u).otherwise(F.lit(0).cast("bigint")))).alias("returnedUnits"),
    )
    rate = F.when(F.col("soldUnits") == 0, F.lit(None).cast("double")).otherwise(
        F.col("returnedUnits") / F.col("soldUnits")
    )
    return agg.select(*PRODUCT_ATTRS, "soldUnits", "returnedUnits", rate.alias("returnRate"))


def average_selling_price_weekly(tables: StarTables, year: int) -> DataFrame:
    """Net sales per unit sold, per report key, over sales with units > 0 and a usable amount."""
    m = _matched(tables, year, sale_cols=["netSales", "salesUnits"])
    m = m.where((F.col("salesUnits") > 0) & usable_double("netSales"))
    agg = m.groupBy(*REPORT_KEYS).agg(
        F.sum(F.col("salesUnits").cast("bigint")).alias("units"),
        F.sum("netSales").alias("netSales"),
    )
    return agg.withColumn("avgPrice", F.col("netSales") / F.col("units"))


def weekly_distinct_products(tables: StarTables, year: int) -> DataFrame:
    """Exact number of distinct products sold per channel and week."""
    m = _matched(tables, year, sale_cols=[], product_cols=[])
    return m.groupBy("channel", *DAY_KEYS).agg(
        F.countDistinct("productId").alias("products")
    )


def approx_distinct_products_weekly(tables: StarTables, year: int, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per channel and week.

    With a relative standard deviation of 1% the estimate stays well inside
    5% of the exact count; the sketch needs a few kilobytes per group whatever
    the number of sales.
    """
    m = _matched(tables, year, sale_cols=[], product_cols=[])
    return m.groupBy("channel", *DAY_KEYS).agg(
        F.approx_count_distinct("productId", rsd).cast("double").alias("approxProducts")
    )


def weekly_active_stores(tables: StarTables, year: int) -> DataFrame:
    """Distinct stores with a matched sale and their net sales, for every kept week."""
    days = kept_days(tables.calendar, year)
    m = matched_sales(tables, days, sale_cols=["netSales"], store_cols=[], product_cols=[])
    facts = m.groupBy(*DAY_KEYS).agg(
        F.countDistinct("storeId").alias("stores"),
        F.sum(double_or_zero("netSales")).alias("netSales"),
    )
    weeks = days.select(*DAY_KEYS).distinct()
    dense = dense_totals(
        facts.select(*DAY_KEYS, F.col("netSales"), F.col("stores")),
        weeks,
        [],
        DAY_KEYS,
        measures=["netSales", "stores"],
    )
    return dense.select(*DAY_KEYS, F.col("stores").cast("bigint").alias("stores"), "netSales")


def top_products_per_week(tables: StarTables, year: int, k: int = 10) -> DataFrame:
    """The k products with the highest net sales per week (ties included)."""
    m = _matched(tables, year, sale_cols=["netSales", "salesUnits"], store_cols=[], product_cols=[])
    totals = m.groupBy(*DAY_KEYS, "productId").agg(
        F.sum(double_or_zero("netSales")).alias("netSales"),
        F.sum(int_or_zero("salesUnits").cast("bigint")).alias("units"),
    )
    top = top_n_per_week(totals, "netSales", k)
    return top.select(*DAY_KEYS, "rank", "productId", "netSales", "units")


def exact_median(values: DataFrame, keys: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (mean of the two middle values if n is even).

    Distributed selection, so no group has to fit in one task:

    1. Count each distinct (group, value), collapsing repeats.
    2. Range-partition those rows by (group, value): a large group spreads over
       many partitions, each holding a contiguous run of its sorted values. The
       result is checkpointed, since another pass could draw other boundaries.
    3. Count every group's values per partition (a small table) and, with
       running sums over the partitions in order, find the partition and the
       local rank of each middle position.
    4. Sort only those partitions' rows of the group locally and pick the values.
    """
    spark = values.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(partitions, *keys, value).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint()
    per_part = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_pc"))
    group = Window.partitionBy(*keys)
    before = F.sum("_pc").over(group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    n = F.sum("_pc").over(group)
    spans = per_part.select(
        "_pid", *keys, F.coalesce(before, F.lit(0)).alias("_start"), "_pc", n.alias("n")
    )
    k1 = F.floor((F.col("n") - 1) / 2)
    k2 = F.ceil((F.col("n") - 1) / 2)

    def holds(k):
        return (F.col("_start") <= k) & (k < F.col("_start") + F.col("_pc"))

    targets = spans.where(holds(k1) | holds(k2)).select(
        "_pid", *keys, "_start", "n", k1.alias("_k1"), k2.alias("_k2")
    )
    target_side, _ = maybe_broadcast(
        targets.select("_pid", *[F.col(k).alias(f"_t_{k}") for k in keys], "_start", "n", "_k1", "_k2")
    )
    # NULL is a group value, so the keys match null-safely.
    on = [ranged["_pid"] == target_side["_pid"]] + [
        ranged[k].eqNullSafe(target_side[f"_t_{k}"]) for k in keys
    ]
    local = ranged.join(target_side, on).drop(target_side["_pid"])
    upto = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    hi = F.col("_start") + F.sum("_c").over(upto)
    lo = hi - F.col("_c")
    placed = local.select(*keys, value, "n", "_k1", "_k2", lo.alias("_lo"), hi.alias("_hi"))

    def covers(k):
        return (F.col("_lo") <= F.col(k)) & (F.col(k) < F.col("_hi"))

    picked = placed.where(covers("_k1") | covers("_k2")).select(
        *keys,
        "n",
        F.when(covers("_k1"), F.col(value)).alias("_v1"),
        F.when(covers("_k2"), F.col(value)).alias("_v2"),
    )
    return picked.groupBy(*keys).agg(
        F.first("n").alias("n"),
        ((F.max("_v1") + F.max("_v2")) / 2).alias("median"),
    )


def net_sales_median_by_category(tables: StarTables, year: int) -> DataFrame:
    """Exact median net amount per division and category (NULL and NaN ignored)."""
    m = _matched(tables, year, sale_cols=["netSales"], day_cols=[], store_cols=[],
                 product_cols=["division", "category"])
    values = m.where(usable_double("netSales")).select("division", "category", "netSales")
    return exact_median(values, ["division", "category"], "netSales")


def approx_net_sales_quantiles(tables: StarTables, year: int, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of net amounts per division and category.

    ``percentile_approx`` keeps a mergeable sketch per group; with the default
    accuracy its rank error is about n / accuracy, far inside 1% of n.
    """
    m = _matched(tables, year, sale_cols=["netSales"], day_cols=[], store_cols=[],
                 product_cols=["division", "category"])
    q = F.percentile_approx("netSales", [0.5, 0.9, 0.99], accuracy)
    agg = m.where(usable_double("netSales")).groupBy("division", "category").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "division",
        "category",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_products(tables: StarTables, year: int, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of the year's matched sale rows.

    Rows are counted per product with a partial aggregate, which leaves one
    row per product and task before the shuffle; that is as cheap as a
    sketch here and gives exact counts, so every product at or above the
    threshold is reported and none below it.
    """
    m = _matched(tables, year, sale_cols=[], store_cols=[], product_cols=[], day_cols=[])
    per_product = m.groupBy("productId").agg(F.count(F.lit(1)).alias("estRows"))
    total = per_product.select(F.sum("estRows")).scalar()
    return (
        per_product.where(F.col("estRows") >= F.lit(threshold) * total)
        .select("productId", "estRows", (F.col("estRows") / total).alias("share"))
    )


def stratified_sales_sample(sales: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each sale row independently with probability ``rate``, within every store.

    Every row gets its own draw, so each store (NULL included) is sampled at
    exactly ``rate`` and no stratum needs to be known in advance. ``sales`` must
    be read from Parquet files: the draw is a hash of the seed and the row's
    place in its file, so it does not depend on how the files are split.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    steps = 1_000_000_007
    return sales.where(F.pmod(draw, F.lit(steps)) < F.lit(int(rate * steps)))


def product_first_last_sale(tables: StarTables) -> DataFrame:
    """First and last sale date and dated sale rows of every product.

    A sale is dated when its dateId is a calendar key; its date is the first
    calendar day plus the key's offset from the smallest key. Each sale counts
    once, whatever the number of calendar rows with its key.
    """
    days = rename_calendar_key(tables.calendar).select("dateId").where(F.col("dateId").isNotNull())
    keys, _ = maybe_broadcast(days.distinct())
    anchor = anchor_key(tables.calendar)
    dated = (
        tables.sales.select("productId", "dateId")
        .where(F.col("productId").isNotNull())
        .join(keys, "dateId", "left_semi")
    )
    per_product = dated.groupBy("productId").agg(
        F.min("dateId").alias("_first"), F.max("dateId").alias("_last"),
        F.count(F.lit(1)).alias("saleRows"),
    )
    return per_product.select(
        "productId",
        date_from_epoch(F.col("_first") - anchor).alias("firstDate"),
        date_from_epoch(F.col("_last") - anchor).alias("lastDate"),
        "saleRows",
    )


def sales_key_skew(sales: DataFrame, k: int = 20) -> DataFrame:
    """The product and store keys holding the most sale rows, ranked per key column."""
    total = sales.select(F.count(F.lit(1))).scalar()
    parts = []
    for column in ["productId", "storeId"]:
        counts = (
            sales.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parts.append(
            counts.select(
                F.lit(column).alias("key_column"),
                F.col(column).cast("string").alias("key_value"),
                "rows",
            )
        )
    both = parts[0].unionByName(parts[1])
    rank = F.rank().over(Window.partitionBy("key_column").orderBy(F.desc("rows")))
    ranked = both.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    return ranked.select(
        "key_column", "key_value", "rank", "rows", (F.col("rows") / total).alias("share")
    )
