"""Merging drop files into the sales table, and refreshing the report after it.

The sales table is stored as Parquet partitioned by ranges of sale ids
(``saleId >> bits``). The number of bits follows the table's size, so that a
block holds about a gigabyte, and is part of the partition column's name, where
merges find it. Every version of a sale id lands in the same block, so a merge
reads and replaces exactly the blocks holding a merged id (dynamic partition
overwrite) and each of them gets its new versions back; every other block is
left as it is. Many tasks share the writing of a block. Sale ids increase with booking order, so new sales fill the
newest blocks and corrections of recent sales touch recent blocks. The winning
version of a sale id is the line with
the latest arrival, then the greatest file name, then the greatest line
number, so merging the same drops again changes nothing.

The weekly report is stored partitioned by year and week. After a merge only
the weeks of days whose sales changed (old or new versions) are recomputed
and their partitions replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import maybe_broadcast
from tillroll.functions.measures import double_or_zero, int_or_zero
from tillroll.operators.matching import DAY_KEYS, REPORT_KEYS, counted_totals, kept_days
from tillroll.operators.report import REPORT_COLUMNS, REPORT_SCHEMA, weekly_sales, weekly_sales_for_days
from tillroll.session import work_folder
from tillroll.sources.drops import SALE_COLUMNS, well_formed_sales
from tillroll.sources.tables import SALES, SCHEMAS, StarTables, read_output

#: The partition column's name, followed by the number of bits.
BLOCK = "sale_block_"
#: Sales of a block; a row takes about seven bytes in Parquet.
BLOCK_ROWS = 1 << 27
#: Most sale ids that are sent to every executor; an id takes about 60 bytes there.
SENT_IDS = 4_000_000
#: Parts of a block that different tasks can write.
BLOCK_PARTS = 512


def latest_versions(parsed: DataFrame) -> DataFrame:
    """One row per non-NULL saleId: the values of its latest delivered line.

    ``max`` over a struct ordered by (arrived_at, file_name, line_no) picks
    the winner in a partial aggregate, so a sale id delivered many times
    costs one row per task before the shuffle.
    """
    order = F.struct("arrived_at", "file_name", "line_no", *SALE_COLUMNS)
    best = parsed.where(F.col("saleId").isNotNull()).groupBy("saleId").agg(F.max(order).alias("_w"))
    return best.select(*[F.col(f"_w.{c}").alias(c) for c in SALE_COLUMNS])


def restated_ids(sales: DataFrame, ids: DataFrame, most: int = SENT_IDS) -> DataFrame:
    """``ids`` (one column, ``saleId``), made ready for a join with the sales that does not shuffle them.

    Most merged sales are new. If there are too many ids to send, only those that
    the sales have are returned, for which only ids are shuffled.
    """
    side, small = maybe_broadcast(ids, most)
    if not small:
        side, _ = maybe_broadcast(ids.join(sales.select("saleId"), "saleId", "left_semi").checkpoint(), most)
    return side


def merge_sales(sales: DataFrame, winners: DataFrame, most: int = SENT_IDS) -> DataFrame:
    """Sales rows without a new version, unchanged, plus one row per winning version."""
    ids = restated_ids(sales, winners.select("saleId"), most)
    kept = sales.select(*SALE_COLUMNS).join(ids, "saleId", "left_anti")
    return kept.unionByName(winners.select(*SALE_COLUMNS))


def restated_sales(sales: DataFrame, ids: DataFrame, most: int = SENT_IDS) -> DataFrame:
    """Sales whose id is in ``ids`` (one column, ``saleId``), without shuffling the sales."""
    return sales.join(restated_ids(sales, ids, most), "saleId", "left_semi")


def block_bits(sales: DataFrame, rows: int = BLOCK_ROWS) -> int:
    """Bits of a sale id within a block, so that a block holds about ``rows`` sales."""
    low, high, count = sales.agg(F.min("saleId"), F.max("saleId"), F.count("saleId")).first()
    spread = max(1, high - low) / count if count else 1
    return max(1, round(math.log2(spread * rows)))


def with_block(df: DataFrame, bits: int) -> DataFrame:
    """Add the sale id's block (NULL for a NULL id, which is never merged)."""
    return df.withColumn(f"{BLOCK}{bits}", F.shiftright(F.col("saleId"), bits))


def write_blocks(df: DataFrame, path: str, mode: str, bits: int) -> None:
    """Write rows partitioned by their sale id's block; ``overwrite`` replaces only blocks with rows in ``df``.

    Many tasks share a block, each with its own file, as a block may hold the whole table.
    """
    share = F.pmod(F.xxhash64(*SALE_COLUMNS), F.lit(BLOCK_PARTS))
    writer = (
        with_block(df, bits)
        .repartition(f"{BLOCK}{bits}", share)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(f"{BLOCK}{bits}")
    )
    writer.parquet(path)


def write_sales_table(sales: DataFrame, path: str, bits: int | None = None) -> None:
    """Create a block-partitioned sales table at ``path`` (fails if it exists)."""
    write_blocks(sales.select(*SALE_COLUMNS), path, "errorifexists", block_bits(sales) if bits is None else bits)


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    return read_output(spark, path, SCHEMAS[SALES]).select(*SALE_COLUMNS)


def touched_blocks(spark: SparkSession, path: str, winners: DataFrame) -> tuple[DataFrame, int]:
    """The table's blocks that hold a winner's id, and the table's bits.

    The blocks' numbers (one for each gigabyte touched) are a literal filter on
    the partition column, so no other file is opened.
    """
    table = read_output(spark, path, SCHEMAS[SALES])
    column = next((c for c in table.columns if c.startswith(BLOCK)), None)
    if column is None:  # a table without sales has no blocks yet
        return table, block_bits(table)
    bits = int(column.removeprefix(BLOCK))
    blocks = [r[0] for r in with_block(winners.select("saleId"), bits).select(column).distinct().collect()]
    return table.where(F.col(column).isin(blocks)), bits


def replaced_versions(spark: SparkSession, path: str, winners: DataFrame) -> DataFrame:
    """Rows of the table that a winning version replaces, from the touched blocks only."""
    table, _ = touched_blocks(spark, path, winners)
    return restated_sales(table.select(*SALE_COLUMNS), winners.select("saleId"))


def upsert_sales_table(
    spark: SparkSession, path: str, drops: DataFrame, winners: DataFrame | None = None
) -> DataFrame:
    """Merge the well-formed lines of ``drops`` into the sales table at ``path``, in place.

    Returns the winning versions (one row per merged sale id); pass them as
    ``winners`` if already computed. The merged blocks are written to the shared
    work folder before they are written back, since the write replaces files the
    merge reads.
    """
    if winners is None:
        winners = latest_versions(well_formed_sales(drops)).checkpoint()
    current, bits = touched_blocks(spark, path, winners)
    merged = work_folder(spark, "merged_sales")
    merge_sales(current, winners).write.parquet(merged)
    write_blocks(read_output(spark, merged, SCHEMAS[SALES]), path, "overwrite", bits)
    return winners


def write_report(report: DataFrame, path: str) -> None:
    """Write report rows partitioned by year and week, replacing only those weeks.

    Rows are first shuffled by week, so each week partition is written as one
    file by one task; a week holds one row per attribute triple and channel.
    """
    (
        report.select(*REPORT_COLUMNS)
        .repartition(*DAY_KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*DAY_KEYS)
        .parquet(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Report rows read back from a partitioned folder, in report column order."""
    return read_output(spark, path, REPORT_SCHEMA).select(*REPORT_COLUMNS)


def touched_days(calendar_days: DataFrame, year: int, changed: DataFrame) -> DataFrame:
    """Kept days of every week of ``year`` that holds a day in ``changed`` (one column, ``dateId``).

    The days are stored: Spark would otherwise repeat a filter on their weeks for
    every sale, and date each sale anew for every touched week.
    """
    days = kept_days(calendar_days, year)
    side, _ = maybe_broadcast(changed)
    weeks = days.join(side, "dateId", "left_semi").select(*DAY_KEYS).distinct()
    return days.join(weeks, DAY_KEYS, "left_semi").checkpoint()


def refresh_weekly_report(
    spark: SparkSession,
    tables: StarTables,
    sales_path: str,
    report_path: str,
    drops: DataFrame,
    year: int,
) -> DataFrame:
    """Merge ``drops`` into the sales table and rewrite only the report weeks they touch.

    Touched weeks are the kept weeks of ``year`` holding the day of a replaced
    (old) or merged (new) version of a sale. Returns the refreshed report.
    """
    winners = latest_versions(well_formed_sales(drops)).checkpoint()
    old = replaced_versions(spark, sales_path, winners)
    changed = old.select("dateId").unionByName(winners.select("dateId")).distinct().checkpoint()
    days = touched_days(tables.calendar, year, changed)
    upsert_sales_table(spark, sales_path, drops, winners)
    if days.isEmpty():
        return read_report(spark, report_path)
    merged = tables.with_sales(read_sales_table(spark, sales_path))
    fresh = weekly_sales_for_days(merged, days)
    write_report(fresh, report_path)
    return read_report(spark, report_path)


def changed_sales(sales: DataFrame, winners: DataFrame) -> DataFrame:
    """What a merge of ``winners`` adds to and takes from the sales, with signed measures.

    A replaced sale counts negatively and its new version positively; a version
    that repeats the stored values changes nothing and is left out.
    """
    old = restated_sales(sales.select(*SALE_COLUMNS), winners.select("saleId"))
    both = old.withColumn("_sign", F.lit(-1)).unionByName(winners.select(*SALE_COLUMNS).withColumn("_sign", F.lit(1)))
    moved = both.groupBy(*SALE_COLUMNS).agg(F.sum("_sign").cast("int").alias("_sign")).where("_sign <> 0")
    return moved.withColumns(
        {
            "netSales": double_or_zero("netSales") * F.col("_sign"),
            "salesUnits": (int_or_zero("salesUnits") * F.col("_sign")).cast("int"),
        }
    ).select(*SALE_COLUMNS)


def drops_report_diff(tables: StarTables, drops: DataFrame, year: int) -> DataFrame:
    """What merging ``drops`` into the sales would change in the weekly report of ``year``.

    The change comes from the added and altered sales alone, summed as decimals,
    so the order of summation leaves no trace in it. Rows: the report keys whose
    units or net sales change, with their totals before and after.
    """
    winners = latest_versions(well_formed_sales(drops)).checkpoint()
    moved = changed_sales(tables.sales, winners).checkpoint()
    days = kept_days(tables.calendar, year)
    change = counted_totals(tables.with_sales(moved), days, exact=True).where(
        (F.col("totalNetSales") != 0) | (F.col("totalSalesUnits") != 0)
    )
    change = change.select(
        *REPORT_KEYS,
        F.lit(0.0).alias("netBefore"),
        F.col("totalNetSales").cast("double").alias("netChange"),
        F.lit(0).cast("bigint").alias("unitsBefore"),
        F.col("totalSalesUnits").alias("unitsChange"),
        F.lit(1).alias("_changed"),
    )
    before = weekly_sales(tables, year).select(
        *REPORT_KEYS,
        F.col("totalNetSales").alias("netBefore"),
        F.lit(0.0).alias("netChange"),
        F.col("totalSalesUnits").alias("unitsBefore"),
        F.lit(0).cast("bigint").alias("unitsChange"),
        F.lit(0).alias("_changed"),
    )
    # One aggregate instead of a join: NULL attributes are values and group together.
    sums = ["netBefore", "netChange", "unitsBefore", "unitsChange"]
    both = before.unionByName(change).groupBy(*REPORT_KEYS).agg(
        *[F.sum(c).alias(c) for c in sums], F.max("_changed").alias("_changed")
    )
    return both.where("_changed = 1").select(
        *REPORT_KEYS,
        "netBefore",
        (F.col("netBefore") + F.col("netChange")).alias("netAfter"),
        "netChange",
        "unitsBefore",
        (F.col("unitsBefore") + F.col("unitsChange")).alias("unitsAfter"),
        "unitsChange",
    )
