"""Parquet inputs of the report: the four star-schema tables and the drop lines.

Each table is stored as ``<folder>/<name>.parquet``. Reads are lazy; column
pruning and filter pushdown reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CALENDAR = "calendar_days"
PRODUCTS = "products"
STORES = "stores"
SALES = "sale_records"
DROPS = "sales_drops"


#: Stored schemas of the tables. Declaring them skips Parquet schema inference
#: (a Spark job per read) and fails fast if a table changes its types.
SCHEMAS = {
    CALENDAR: "datekey BIGINT, datecalendarday INT, datecalendaryear INT, weeknumberofseason INT",
    PRODUCTS: "productid STRING, division STRING, gender STRING, category STRING",
    STORES: "storeid BIGINT, channel STRING, country STRING",
    SALES: "saleId BIGINT, netSales DOUBLE, salesUnits INT, storeId BIGINT, dateId BIGINT, productId STRING",
    DROPS: "file_name STRING, line_no INT, arrived_at TIMESTAMP_NTZ, line STRING",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet`` (declared schema if known)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job wrote, also if it wrote no rows: then no file tells the columns, or there is no folder."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class StarTables:
    """The four report inputs in their stored spelling.

    calendar_days(datekey, datecalendarday, datecalendaryear, weeknumberofseason),
    products(productid, division, gender, category), stores(storeid, channel,
    country) and sale_records(saleId, netSales, salesUnits, storeId, dateId,
    productId).
    """

    calendar: DataFrame
    products: DataFrame
    stores: DataFrame
    sales: DataFrame

    def with_sales(self, sales: DataFrame) -> "StarTables":
        return StarTables(self.calendar, self.products, self.stores, sales)


def read_star(spark: SparkSession, folder: str) -> StarTables:
    """Read the four report inputs from a folder of Parquet tables."""
    return StarTables(
        calendar=read_table(spark, folder, CALENDAR),
        products=read_table(spark, folder, PRODUCTS),
        stores=read_table(spark, folder, STORES),
        sales=read_table(spark, folder, SALES),
    )


def read_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw drop-file lines (file_name, line_no, arrived_at, line)."""
    return read_table(spark, folder, DROPS)
