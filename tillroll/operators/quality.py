"""Data-quality checks on the star schema.

The report silently drops sales with missing or unknown keys, multiplies sales
joined to repeated dimension keys and splits groups whose attribute values
differ only in spelling. These operators make each of those effects visible.

Row equality follows Spark's grouping rules: NULL equals NULL and NaN equals
NaN (floating keys are normalized before hashing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import double_or_zero, usable_double
from tillroll.operators.calendar import rename_calendar_key
from tillroll.operators.joins import broadcast_small, maybe_broadcast
from tillroll.operators.matching import kept_days, product_dim, store_dim
from tillroll.sources.tables import SALES, SCHEMAS, StarTables, read_output

SALE_COLUMNS = ["saleId", "netSales", "salesUnits", "storeId", "dateId", "productId"]

#: Reasons a sale is rejected, in the order they are checked.
QUARANTINE_REASONS = ["null_key", "unknown_store", "unknown_product", "unknown_day", "bad_measure"]


def _key_set(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct non-NULL values of one key column, flagged for a left join."""
    keys = df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()
    return keys.withColumn(f"{alias}_known", F.lit(True))


def with_key_checks(tables: StarTables) -> DataFrame:
    """Sales with one boolean column per failed check (NULL checks count as False)."""
    stores = _key_set(store_dim(tables.stores), "storeId", "_s")
    products = _key_set(product_dim(tables.products), "productId", "_p")
    days = _key_set(rename_calendar_key(tables.calendar), "dateId", "_d")
    sales = tables.sales
    sides = broadcast_sides(stores, products, days)
    for side, fact_col, alias in zip(sides, ["storeId", "productId", "dateId"], ["_s", "_p", "_d"]):
        sales = sales.join(side, sales[fact_col] == side[alias], "left").drop(alias)
    null_key = F.col("storeId").isNull() | F.col("dateId").isNull() | F.col("productId").isNull()
    return sales.select(
        *SALE_COLUMNS,
        null_key.alias("null_key"),
        (F.col("storeId").isNotNull() & F.col("_s_known").isNull()).alias("unknown_store"),
        (F.col("productId").isNotNull() & F.col("_p_known").isNull()).alias("unknown_product"),
        (F.col("dateId").isNotNull() & F.col("_d_known").isNull()).alias("unknown_day"),
        (~usable_double("netSales") | F.col("salesUnits").isNull()).alias("bad_measure"),
    )


def sales_orphans(tables: StarTables) -> DataFrame:
    """Sale rows the report drops, counted under every reason each row has."""
    checked = with_key_checks(tables)
    reasons = QUARANTINE_REASONS[:4]
    tags = F.array(*[F.when(F.col(r), F.lit(r)) for r in reasons])
    exploded = checked.select(
        F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("reason"), "netSales"
    )
    return exploded.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(usable_double("netSales"), F.col("netSales")).otherwise(0.0)).alias("netSales"),
    )


def first_failing_check(checked: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check in order, NULL when all pass."""
    reason = F.lit(None).cast("string")
    for r in reversed(QUARANTINE_REASONS):
        reason = F.when(F.col(r), F.lit(r)).otherwise(reason)
    return checked.select(*SALE_COLUMNS, reason.alias("reason"))


def quarantine_sales(tables: StarTables, path: str) -> DataFrame:
    """Write every sale once, clean and rejected sales in tables of their own; return the rejected.

    One write makes both tables as partitions of ``path``: ``checked=clean`` and
    ``checked=rejected``, the latter with the first failing check as ``reason``.
    """
    tagged = first_failing_check(with_key_checks(tables))
    fit = F.when(F.col("reason").isNull(), "clean").otherwise("rejected")
    tagged.withColumn("checked", fit).write.mode("errorifexists").partitionBy("checked").parquet(path)
    return read_checked_sales(tables.sales.sparkSession, path, "rejected")


def read_checked_sales(spark: SparkSession, path: str, checked: str) -> DataFrame:
    """The ``clean`` or ``rejected`` sales that ``quarantine_sales`` wrote."""
    sales = read_output(spark, path, f"{SCHEMAS[SALES]}, reason STRING, checked STRING").where(F.col("checked") == checked)
    return sales.select(*SALE_COLUMNS, *["reason"] * (checked == "rejected"))


def sales_exact_repeats(sales: DataFrame) -> DataFrame:
    """Distinct sale rows occurring at least twice, with their number of copies."""
    return (
        sales.groupBy(*SALE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def sales_dedup(sales: DataFrame) -> DataFrame:
    """One copy of every distinct sale row."""
    return sales.select(*SALE_COLUMNS).distinct()


def sale_id_conflicts(sales: DataFrame) -> DataFrame:
    """Sale ids carried by at least two different row values."""
    variants = (
        sales.where(F.col("saleId").isNotNull())
        .groupBy(*SALE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        variants.groupBy("saleId")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def _key_repeats(df: DataFrame, table: str, key: str) -> DataFrame:
    rows = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("variants"))
    return per_key.where(F.col("rows") >= 2).select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        "rows",
        "variants",
    )


def dimension_key_repeats(tables: StarTables) -> DataFrame:
    """Dimension keys found on two or more rows, with their number of distinct rows."""
    parts = [
        _key_repeats(tables.calendar, "calendar_days", "datekey"),
        _key_repeats(tables.products, "products", "productid"),
        _key_repeats(tables.stores, "stores", "storeid"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalize_text(col: Column) -> Column:
    """Remove leading and trailing white space and upper-case (Unicode-aware)."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def attribute_spelling_variants(tables: StarTables) -> DataFrame:
    """Stored attribute values that differ from another value only in case or spaces."""
    sources = [
        (tables.products, ["division", "gender", "category"]),
        (tables.stores, ["channel", "country"]),
    ]
    parts = []
    for df, columns in sources:
        for c in columns:
            parts.append(
                df.where(F.col(c).isNotNull())
                .groupBy(F.col(c).alias("value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(c).alias("attribute"), "value", "rows")
            )
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.withColumn("normalized", normalize_text(F.col("value")))
    shared = F.count(F.lit(1)).over(Window.partitionBy("attribute", "normalized"))
    return (
        values.withColumn("_spellings", shared)
        .where(F.col("_spellings") >= 2)
        .select("attribute", "normalized", "value", "rows")
    )


def products_never_sold(tables: StarTables) -> DataFrame:
    """Distinct product rows whose id no sale carries (exact text match)."""
    sold = tables.sales.select("productId").where(F.col("productId").isNotNull()).distinct()
    products = product_dim(tables.products).where(F.col("productId").isNotNull()).distinct()
    return products.join(sold, "productId", "left_anti")


def stores_without_sales(tables: StarTables, year: int) -> DataFrame:
    """Distinct store rows without a sale on any calendar day of ``year``."""
    days = rename_calendar_key(tables.calendar)
    year_keys = days.where(F.col("datecalendaryear") == year).select("dateId").distinct()
    keys, _ = maybe_broadcast(year_keys)
    active = (
        tables.sales.select("storeId", "dateId")
        .join(keys, "dateId", "left_semi")
        .select("storeId")
        .distinct()
    )
    stores = store_dim(tables.stores).where(F.col("storeId").isNotNull()).distinct()
    return stores.join(active, "storeId", "left_anti")


def report_reconciliation(tables: StarTables, year: int, report: DataFrame) -> DataFrame:
    """Grand totals of the report next to the sales it counted and dropped.

    Each dimension is reduced to (key, number of rows with that key); joining
    sales to these multiplicities counts every matching combination without
    producing it, so repeated dimension rows cost nothing extra. Sales without
    a match stay in the join, so one pass counts all rows and the matched ones.
    """
    def multiplicity(df: DataFrame, key: str, alias: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(key)).agg(
            F.count(F.lit(1)).alias(alias)
        )

    md, ms, mp = broadcast_sides(
        multiplicity(kept_days(tables.calendar, year), "dateId", "_md"),
        multiplicity(store_dim(tables.stores), "storeId", "_ms"),
        multiplicity(product_dim(tables.products), "productId", "_mp"),
    )
    sales = tables.sales.select("dateId", "storeId", "productId", "netSales")
    joined = sales.join(md, "dateId", "left").join(ms, "storeId", "left").join(mp, "productId", "left")
    combos = F.col("_md") * F.col("_ms") * F.col("_mp")
    counted = joined.agg(
        F.count(F.lit(1)).alias("saleRows"),
        F.count(combos).alias("matchedRows"),
        F.sum(combos).alias("countedRows"),
        F.sum(double_or_zero("netSales") * combos).alias("countedNetSales"),
    )
    totals = report.agg(F.sum("totalNetSales").alias("_net"), F.sum("totalSalesUnits").alias("_units"))
    # Both sides are one row.
    return counted.crossJoin(totals).select(
        "saleRows",
        "matchedRows",
        F.coalesce("countedRows", F.lit(0)).cast("bigint").alias("countedRows"),
        F.coalesce("_net", F.lit(0.0)).alias("reportNetSales"),
        F.coalesce("_units", F.lit(0)).cast("bigint").alias("reportUnits"),
        F.coalesce("countedNetSales", F.lit(0.0)).alias("countedNetSales"),
    )


def late_booked_sales(tables: StarTables, year: int) -> DataFrame:
    """Per reported week, the sales booked after a sale of a later day.

    Sale ids increase with booking order, so a sale is booked late when some
    sale dated on a later calendar day has a smaller id. Per day key, the
    smallest id of any later day is found with a running minimum over the
    calendar's days (one small row per day), broadcast back to the sales when
    proven small. Sales on keys outside the calendar are not considered.
    Counted over the kept days of ``year``: sale rows, late rows, and their net
    sales (NULL and NaN as 0). A sale counts once, also when its calendar row is
    repeated; weeks without sales show zeros.
    """
    calendar_keys = (
        rename_calendar_key(tables.calendar).select("dateId").where(F.col("dateId").isNotNull()).distinct()
    )
    known, _ = maybe_broadcast(calendar_keys)
    sales = tables.sales.where(F.col("saleId").isNotNull()).join(known, "dateId", "left_semi")
    # One row per calendar day: the running minimum runs over the calendar, a fixed set.
    per_day = sales.groupBy("dateId").agg(F.min("saleId").alias("_min_id"))
    later = Window.orderBy(F.desc("dateId")).rowsBetween(Window.unboundedPreceding, -1)
    first_later = per_day.select("dateId", F.min("_min_id").over(later).alias("_later_min"))
    days = kept_days(tables.calendar, year).select("dateId", "datecalendaryear", "weekNumber").distinct()
    day_side, later_side = broadcast_sides(days, first_later)
    booked = sales.join(day_side, "dateId").join(later_side, "dateId")
    late = F.col("_later_min").isNotNull() & (F.col("saleId") > F.col("_later_min"))
    facts = booked.groupBy("datecalendaryear", "weekNumber").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("lateRows"),
        F.sum(F.when(late, double_or_zero("netSales")).otherwise(0.0)).alias("lateNetSales"),
    )
    weeks = days.select("datecalendaryear", "weekNumber").distinct()
    zeros = weeks.select(
        "datecalendaryear", "weekNumber",
        F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("lateRows"),
        F.lit(0.0).alias("lateNetSales"),
    )
    return zeros.unionByName(facts).groupBy("datecalendaryear", "weekNumber").agg(
        F.sum("rows").alias("rows"),
        F.sum("lateRows").alias("lateRows"),
        F.sum("lateNetSales").alias("lateNetSales"),
    )


def broadcast_sides(*dfs: DataFrame) -> list[DataFrame]:
    """The given sides, each broadcast if one counting job proves it small."""
    return [side for side, _ in broadcast_small(list(dfs))]


def store_channel_conflicts(tables: StarTables) -> DataFrame:
    """Store ids whose rows carry different channels, with the sales each channel receives.

    Every sale of such a store joins each of its rows, so each channel value
    (NULL included, spellings exact) receives all the store's sales and the
    report counts them once per row. Per (storeId, channel): the store rows
    with that channel, and the store's sale rows and net sales (NULL and NaN
    as 0). Sales are summed per store id first, so the join sees one row per
    store.
    """
    stores = store_dim(tables.stores).where(F.col("storeId").isNotNull())
    per_channel = stores.groupBy("storeId", "channel").agg(F.count(F.lit(1)).alias("storeRows"))
    conflicted = (
        per_channel.groupBy("storeId").agg(F.count(F.lit(1)).alias("_channels"))
        .where(F.col("_channels") >= 2)
        .select("storeId")
    )
    rows = per_channel.join(conflicted, "storeId", "left_semi")
    sales = tables.sales.groupBy("storeId").agg(
        F.count(F.lit(1)).alias("saleRows"),
        F.sum(double_or_zero("netSales")).alias("netSales"),
    )
    joined = rows.join(sales, "storeId", "left")
    return joined.select(
        "storeId",
        "channel",
        "storeRows",
        F.coalesce("saleRows", F.lit(0)).cast("bigint").alias("saleRows"),
        F.coalesce("netSales", F.lit(0.0)).alias("netSales"),
    )
