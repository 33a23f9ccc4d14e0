"""The dense weekly report maintained while sales arrive as a stream.

Sales land as Parquet files in a folder (append only); calendar, stores and
products are static. Each micro-batch joins its new sales to the static
dimensions (broadcast when proven small) and a streaming aggregate keeps the
running totals per report key as state. The state holds one row per sold
report key, so it is as large as the report, not as the sales. Every batch
writes all totals as a snapshot; two snapshots take turns, so the last complete
one is never overwritten and nothing piles up. The current report is the zero
rows of the dense report plus the totals of the newest snapshot.

Progress and state live in the checkpoint folder: a restarted job continues
after the last committed batch and counts no sale twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.measures import double_or_zero, int_or_zero
from tillroll.operators.densify import dense_totals
from tillroll.operators.joins import broadcast_small
from tillroll.operators.matching import (
    DAY_KEYS,
    PRODUCT_ATTRS,
    REPORT_KEYS,
    kept_days,
    product_dim,
    store_dim,
)
from tillroll.operators.report import REPORT_COLUMNS, REPORT_SCHEMA
from tillroll.sources.csv_feeds import SALES_SCHEMA
from tillroll.sources.tables import StarTables, read_output

BATCH = "batch_id"
SLOT = "slot"
FILES_PER_BATCH = 1000


def read_sales_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the sale files landing under ``landing`` (``<landing>/*/*/*.parquet``)."""
    return (
        spark.readStream.schema(SALES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{landing.rstrip('/')}/*/*/*.parquet")
    )


def maintain_weekly_sales(
    spark: SparkSession,
    dims: StarTables,
    landing: str,
    output: str,
    checkpoint: str,
    year: int,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Consume every landed sale file not yet committed, updating the running totals."""
    (days, _), (stores, _), (products, _) = broadcast_small(
        [
            kept_days(dims.calendar, year).select("dateId", *DAY_KEYS),
            store_dim(dims.stores).select("storeId", "channel"),
            product_dim(dims.products).select("productId", *PRODUCT_ATTRS),
        ]
    )
    sales = read_sales_stream(spark, landing, files_per_batch).select(
        "dateId",
        "storeId",
        "productId",
        double_or_zero("netSales").alias("_net"),
        int_or_zero("salesUnits").cast("bigint").alias("_units"),
    )
    matched = sales.join(days, "dateId").join(stores, "storeId").join(products, "productId")
    totals = matched.groupBy(*REPORT_KEYS).agg(
        F.sum("_net").alias("totalNetSales"), F.sum("_units").alias("totalSalesUnits")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .withColumn(SLOT, F.lit(batch_id % 2))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SLOT)
            .parquet(output)
        )

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def current_weekly_sales(spark: SparkSession, dims: StarTables, output: str, year: int) -> DataFrame:
    """The dense report as maintained so far: zero rows plus the newest snapshot's totals."""
    snapshots = read_output(spark, output, f"{REPORT_SCHEMA}, {BATCH} BIGINT, {SLOT} INT")
    newest = snapshots.select(F.max(BATCH)).scalar()
    facts = snapshots.where(F.col(BATCH) == newest).select(*REPORT_COLUMNS)
    days = kept_days(dims.calendar, year)
    products = product_dim(dims.products).select(*PRODUCT_ATTRS).distinct()
    channels = store_dim(dims.stores).select("channel").distinct()
    weeks = days.select(*DAY_KEYS).distinct()
    return dense_totals(facts, products, [channels, weeks], REPORT_KEYS).select(*REPORT_COLUMNS)
