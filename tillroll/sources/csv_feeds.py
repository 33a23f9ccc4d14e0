"""The four CSV feeds of the report, read against declared schemas.

Each feed is headed CSV. Columns bind by position (header names are not
checked); an empty field is NULL, ``NaN`` is NaN, a field that does not parse
as its type becomes NULL while the row stays, short rows are padded with NULL
and extra fields dropped, and text keeps its spaces and leading zeros. These
are Spark's CSV defaults in permissive mode; nothing is inferred.

A missing path fails when the DataFrame is declared, before any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import StarTables

#: Declared feed schemas, in file column order.
CALENDAR_SCHEMA = "datekey BIGINT, datecalendarday INT, datecalendaryear INT, weeknumberofseason INT"
PRODUCT_SCHEMA = "productid STRING, division STRING, gender STRING, category STRING"
STORE_SCHEMA = "storeid BIGINT, channel STRING, country STRING"
SALES_SCHEMA = (
    "saleId BIGINT, netSales DOUBLE, salesUnits INT, storeId BIGINT, dateId BIGINT, productId STRING"
)


def csv_scan(
    spark: SparkSession, paths: str | list[str], schema: str, header: bool = True
) -> DataFrame:
    """Read headed CSV files (a file, a folder or a list of them) against ``schema``."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .csv(paths)
    )


def scan_calendar(spark: SparkSession, path: str) -> DataFrame:
    """The calendar feed with ``datekey`` renamed to ``dateId``."""
    return csv_scan(spark, path, CALENDAR_SCHEMA).withColumnRenamed("datekey", "dateId")


def scan_product(spark: SparkSession, path: str) -> DataFrame:
    """The product feed with ``productid`` renamed to ``productId``."""
    return csv_scan(spark, path, PRODUCT_SCHEMA).withColumnRenamed("productid", "productId")


def scan_store(spark: SparkSession, path: str) -> DataFrame:
    """The store feed with ``storeid`` renamed to ``storeId``."""
    return csv_scan(spark, path, STORE_SCHEMA).withColumnRenamed("storeid", "storeId")


def scan_sales(spark: SparkSession, path: str) -> DataFrame:
    """The sales fact feed, unchanged."""
    return csv_scan(spark, path, SALES_SCHEMA)


def read_feeds(
    spark: SparkSession, calendar_path: str, product_path: str, store_path: str, sales_path: str
) -> StarTables:
    """The four feeds, keys renamed to the fact table's spelling."""
    return StarTables(
        calendar=scan_calendar(spark, calendar_path),
        products=scan_product(spark, product_path),
        stores=scan_store(spark, store_path),
        sales=scan_sales(spark, sales_path),
    )
