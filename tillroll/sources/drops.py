"""Sales drop files: raw CSV lines with their lineage, parsed and validated.

A drop file starts with the header ``saleId,netSales,salesUnits,storeId,
dateId,productId`` and then holds sale lines. Lines arrive with their file
name, 1-based line number and the file's arrival time. Parsing is tolerant, as
the CSV feed reader is: a bad field becomes NULL and the line still yields a
row. Validation is strict: a line whose field count is not six, or with a
non-empty field that is not a value of its type, is kept aside with a reason.

Everything here is a column expression over the line, so parsing runs inside
the scan's stage with no shuffle, whatever the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import (
    is_bad_double,
    is_bad_int,
    is_bad_long,
    parse_double,
    parse_int,
    parse_long,
    split_fields,
    unquote,
)

LINEAGE = ["file_name", "line_no", "arrived_at"]
SALE_COLUMNS = ["saleId", "netSales", "salesUnits", "storeId", "dateId", "productId"]
PARSED_COLUMNS = LINEAGE + SALE_COLUMNS
FIELD_COUNT = len(SALE_COLUMNS)


def data_lines(drops: DataFrame) -> DataFrame:
    """Lines other than each file's header (line 1) and empty lines."""
    return drops.where((F.col("line_no") != 1) & (F.col("line") != ""))


FIELDS = "_fields"


def _fields(line: Column) -> Column:
    return F.transform(split_fields(line), unquote)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the line's unquoted fields as one array column, split once per line."""
    if FIELDS in lines.columns:
        return lines
    return lines.withColumn(FIELDS, _fields(F.col("line")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed sale columns for every data line, with its lineage.

    Fields bind by position; missing trailing fields are NULL and extra ones
    are ignored. The product id keeps spaces and leading zeros.
    """
    lines = with_fields(lines)
    f = F.col(FIELDS)

    def field(i: int) -> Column:
        return F.when(F.size(f) > i, f[i])

    return lines.select(
        *LINEAGE,
        parse_long(field(0)).alias("saleId"),
        parse_double(field(1)).alias("netSales"),
        parse_int(field(2)).alias("salesUnits"),
        parse_long(field(3)).alias("storeId"),
        parse_long(field(4)).alias("dateId"),
        F.when(field(5) != "", field(5)).alias("productId"),
    )


def malformed_reason(f: Column) -> Column:
    """``field_count``, ``bad_value`` or NULL for a well-formed line, from its fields."""
    bad_value = (
        is_bad_long(f[0])
        | is_bad_double(f[1])
        | is_bad_int(f[2])
        | is_bad_long(f[3])
        | is_bad_long(f[4])
    )
    return (
        F.when(F.size(f) != FIELD_COUNT, F.lit("field_count"))
        .when(bad_value, F.lit("bad_value"))
    )


def with_reason(drops: DataFrame) -> DataFrame:
    """Data lines with their fields and ``reason`` (NULL for well-formed lines)."""
    lines = with_fields(data_lines(drops))
    return lines.withColumn("reason", malformed_reason(F.col(FIELDS)))


def quarantined_lines(drops: DataFrame) -> DataFrame:
    """Malformed data lines with their lineage, text and reason."""
    tagged = with_reason(drops)
    return tagged.where(F.col("reason").isNotNull()).select(*LINEAGE, "line", "reason")


def well_formed_sales(drops: DataFrame) -> DataFrame:
    """Parsed rows of the well-formed data lines only."""
    tagged = with_reason(drops)
    return parse_lines(tagged.where(F.col("reason").isNull()))


def split_drops(drops: DataFrame, sales_path: str, quarantine_path: str) -> DataFrame:
    """Load well-formed lines into a sales table and malformed ones into a quarantine table.

    Both tables are written as Parquet (failing if a path exists); the
    quarantine table is returned, read back.
    """
    tagged = with_reason(drops)
    parse_lines(tagged.where(F.col("reason").isNull())).write.mode("errorifexists").parquet(
        sales_path
    )
    tagged.where(F.col("reason").isNotNull()).select(*LINEAGE, "line", "reason").write.mode(
        "errorifexists"
    ).parquet(quarantine_path)
    return drops.sparkSession.read.parquet(quarantine_path)


def arrival_lag(drops: DataFrame, anchor: Column, epoch: str = "2018-01-01") -> DataFrame:
    """Per drop file: data lines, well-formed lines and how late its sales arrive.

    ``arrivalKey`` is the day key of the arrival date (``anchor`` stands for
    ``epoch``); ``maxLagDays`` is that key minus the smallest day key among the
    file's well-formed lines, NULL when it has none.
    """
    is_data = (F.col("line_no") != 1) & (F.col("line") != "")
    tagged = with_fields(drops)
    f = F.col(FIELDS)
    good = is_data & malformed_reason(f).isNull()
    day = F.when(good, parse_long(f[4]))
    per_file = tagged.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.when(is_data, 1)).alias("dataLines"),
        F.count(F.when(good, 1)).alias("wellFormed"),
        F.min(day).alias("_first_day"),
    )
    arrival_key = anchor + F.date_diff(F.to_date("arrived_at"), F.lit(epoch).cast("date"))
    return per_file.select(
        "file_name",
        "arrived_at",
        "dataLines",
        "wellFormed",
        arrival_key.cast("bigint").alias("arrivalKey"),
        (arrival_key - F.col("_first_day")).cast("bigint").alias("maxLagDays"),
    )
