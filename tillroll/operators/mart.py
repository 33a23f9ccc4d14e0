"""The clean sales table for analysts: each sale once, dated, with unambiguous attributes.

Dimension rows with the same key can disagree, and the report then counts a sale
for each of them. The mart never multiplies a sale: of an attribute it keeps the
one value that all rows of a key agree on, apart from case and outer spaces, and
leaves it NULL where they disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_from_epoch, iso_week, iso_year
from tillroll.operators.calendar import anchor_key, rename_calendar_key
from tillroll.operators.matching import product_dim, store_dim
from tillroll.operators.quality import broadcast_sides, normalize_text, sales_dedup
from tillroll.sources.tables import StarTables

MART_COLUMNS = [
    "saleId", "netSales", "salesUnits", "storeId", "dateId", "productId",
    "date", "isoYear", "weekNumber", "division", "gender", "category", "channel", "country",
]


def agreed_attributes(dimension: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row for each non-NULL key with each column's only value, NULL if there are several or none."""
    rows = dimension.where(F.col(key).isNotNull()).select(
        key, *[F.nullif(normalize_text(F.col(c)), F.lit("")).alias(c) for c in columns]
    )
    return rows.groupBy(key).agg(*[F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in columns])


def sales_mart(tables: StarTables) -> DataFrame:
    """Every distinct sale with its date, ISO week and agreed product and store attributes."""
    days = rename_calendar_key(tables.calendar).select("dateId").where("dateId is not null").distinct()
    dated = days.withColumn("date", date_from_epoch(F.col("dateId") - anchor_key(tables.calendar)))
    products = agreed_attributes(product_dim(tables.products), "productId", ["division", "gender", "category"])
    stores = agreed_attributes(store_dim(tables.stores), "storeId", ["channel", "country"])
    mart = sales_dedup(tables.sales)
    for side, key in zip(broadcast_sides(dated, stores, products), ["dateId", "storeId", "productId"]):
        mart = mart.join(side, key, "left")
    return mart.withColumns({"isoYear": iso_year(F.col("date")), "weekNumber": iso_week(F.col("date"))}).select(*MART_COLUMNS)


def write_sales_mart(tables: StarTables, path: str) -> DataFrame:
    """Write the mart as Parquet at ``path``, which must not exist, and return it read back."""
    sales_mart(tables).write.mode("errorifexists").parquet(path)
    return tables.sales.sparkSession.read.parquet(path)
