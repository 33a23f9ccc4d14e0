"""Matching sales to the star schema.

A sale counts once per combination of kept day, store row and product row
whose keys equal its ``dateId``, ``storeId`` and ``productId`` exactly. Nothing
is deduplicated: a repeated dimension row multiplies the sales joined to it,
and a sale with a NULL or unknown key, or outside the kept days, drops out of
the inner joins.

Plan shape. The kept days, the stores and the products are joined with a
broadcast when a bounded count proves them small; the partial aggregate then
runs in the scan's stage and only one row per group and task is shuffled.
When a dimension is too large to broadcast, sales are first joined to the
small ones and summed per report keys of those and the large one's own key: the
partial aggregate combines hot keys before anything moves, and the shuffled
join that follows sees one row per key combination instead of one per sale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import double_or_zero, int_or_zero
from tillroll.operators.calendar import reporting_calendar, reporting_calendar_all_years
from tillroll.operators.joins import BROADCAST_MAX_ROWS, small_sides
from tillroll.sources.tables import StarTables

PRODUCT_ATTRS = ["division", "gender", "category"]
DAY_KEYS = ["datecalendaryear", "weekNumber"]
REPORT_KEYS = PRODUCT_ATTRS + ["channel"] + DAY_KEYS
TOTALS = ["totalNetSales", "totalSalesUnits"]


def product_dim(products: DataFrame) -> DataFrame:
    """Products with the key in the fact table's spelling (``productId``)."""
    return products.withColumnRenamed("productid", "productId")


def store_dim(stores: DataFrame) -> DataFrame:
    """Stores with the key in the fact table's spelling (``storeId``)."""
    return stores.withColumnRenamed("storeid", "storeId")


def rename_keys(
    calendar_days: DataFrame, products: DataFrame, stores: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three dimensions with their keys in the fact table's spelling.

    ``datekey`` becomes ``dateId``, ``productid`` becomes ``productId`` and
    ``storeid`` becomes ``storeId``; rows, repeats and other columns are unchanged.
    """
    days = calendar_days.withColumnRenamed("datekey", "dateId")
    return days, product_dim(products), store_dim(stores)


def kept_days(calendar_days: DataFrame, year: int, week: int | None = None) -> DataFrame:
    """Reporting-calendar days with their report week; a NULL key gives week 0.

    Columns: dateId, datecalendaryear, weekNumber, date, weeknumberofseason.
    The week filter runs before the NULL week becomes 0, so asking for week 0
    keeps nothing.
    """
    days = reporting_calendar(calendar_days, year, week)
    return days.select(
        "dateId",
        "datecalendaryear",
        F.coalesce(F.col("weekNumber"), F.lit(0)).alias("weekNumber"),
        "date",
        "weeknumberofseason",
    )


def kept_days_all_years(calendar_days: DataFrame) -> DataFrame:
    """``kept_days`` of every stored year at once, each year anchored as on its own."""
    days = reporting_calendar_all_years(calendar_days)
    return days.select(
        "dateId",
        "datecalendaryear",
        F.coalesce(F.col("weekNumber"), F.lit(0)).alias("weekNumber"),
        "date",
        "weeknumberofseason",
    )


def _unique(cols: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(cols))


def _sides(
    tables: StarTables, days: DataFrame, stores: DataFrame, products: DataFrame, max_rows: int
) -> list[tuple[DataFrame, bool]]:
    """Broadcast decisions for the three dimensions, proven on the stored tables.

    ``days`` holds at most one row per calendar row and the store and product
    sides one row per table row, so counting the tables bounds them; an
    unfiltered Parquet count is answered from file footers.
    """
    flags = small_sides([tables.calendar, tables.stores, tables.products], max_rows)
    return [
        (F.broadcast(df) if small else df, small)
        for df, small in zip([days, stores, products], flags)
    ]


def matched_sales(
    tables: StarTables,
    days: DataFrame,
    sale_cols: Sequence[str] = ("saleId", "netSales", "salesUnits"),
    day_cols: Sequence[str] = DAY_KEYS,
    store_cols: Sequence[str] = ("channel",),
    product_cols: Sequence[str] = PRODUCT_ATTRS,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Sale rows joined to kept days, store rows and product rows, one row per match.

    Returns the requested sale, day, store and product columns plus the three
    keys. Repeats in any input are kept. ``days`` must come from
    ``tables.calendar`` (at most one row per calendar row).
    """
    keys = ["dateId", "storeId", "productId"]
    sales = tables.sales.select(*_unique(keys + list(sale_cols)))
    days = days.select(*_unique(["dateId"] + list(day_cols)))
    stores = store_dim(tables.stores).select(*_unique(["storeId"] + list(store_cols)))
    products = product_dim(tables.products).select(*_unique(["productId"] + list(product_cols)))
    (day_side, _), (store_side, _), (product_side, _) = _sides(tables, days, stores, products, max_rows)
    return sales.join(day_side, "dateId").join(store_side, "storeId").join(product_side, "productId")


def counted_totals(
    tables: StarTables,
    days: DataFrame,
    day_keys: Sequence[str] = DAY_KEYS,
    store_keys: Sequence[str] = ("channel",),
    product_keys: Sequence[str] = PRODUCT_ATTRS,
    max_rows: int = BROADCAST_MAX_ROWS,
    exact: bool = False,
) -> DataFrame:
    """Sums of counted sales per group that has at least one match.

    Groups are ``product_keys + store_keys + day_keys``; NULL is a group value.
    ``totalNetSales`` sums netSales with NULL and NaN as 0, ``totalSalesUnits``
    sums salesUnits with NULL as 0. With ``exact`` the net sales are summed as
    decimals of ten places, whose sum does not depend on the order.
    """
    day_keys, store_keys, product_keys = list(day_keys), list(store_keys), list(product_keys)
    sales = tables.sales.select(
        "dateId",
        "storeId",
        "productId",
        double_or_zero("netSales").cast("decimal(28,10)" if exact else "double").alias("_net"),
        int_or_zero("salesUnits").cast("bigint").alias("_units"),
    )
    days = days.select(*_unique(["dateId"] + day_keys))
    stores = store_dim(tables.stores).select(*_unique(["storeId"] + store_keys))
    products = product_dim(tables.products).select(*_unique(["productId"] + product_keys))
    (day_side, _), (store_side, stores_small), (product_side, products_small) = _sides(
        tables, days, stores, products, max_rows
    )

    joined = sales.join(day_side, "dateId")
    sides = [(store_side, stores_small, "storeId", store_keys), (product_side, products_small, "productId", product_keys)]
    for side, small, key, _ in sides:
        joined = joined.join(side, key) if small else joined
    if not (stores_small and products_small):
        known = [c for _, small, key, keys in sides for c in (keys if small else [key])]
        joined = joined.groupBy(*_unique(day_keys + known)).agg(
            F.sum("_net").alias("_net"), F.sum("_units").alias("_units")
        )
    for side, small, key, _ in sides:
        joined = joined if small else joined.join(side, key)
    groups = _unique(product_keys + store_keys + day_keys)
    return joined.groupBy(*groups).agg(
        F.sum("_net").alias("totalNetSales"), F.sum("_units").alias("totalSalesUnits")
    )
