"""Drop files as a stream: ingestion, first-delivery dedup and watermarked daily totals.

Drop files land in a folder as Parquet files of raw lines with their lineage
(``file_name``, ``line_no``, ``arrived_at``, ``line``). The file source takes new
files in order of modification time, which is their arrival order, and a
micro-batch takes many of them. Where the order of the drop files matters
within a batch, it is taken from the lines' lineage.

Progress is kept in a checkpoint folder, so a stopped job restarts after the
last committed file. Every sink write is keyed by the micro-batch id and
replaces that batch's own output (dynamic partition overwrite), so a batch
retried after a failure neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.measures import double_or_zero
from tillroll.sources.drops import LINEAGE, PARSED_COLUMNS, parse_lines, with_reason
from tillroll.sources.tables import SALES, SCHEMAS, read_output

DROP_SCHEMA = "file_name STRING, line_no INT, arrived_at TIMESTAMP_NTZ, line STRING"
PARSED_SCHEMA = f"file_name STRING, line_no INT, arrived_at TIMESTAMP_NTZ, {SCHEMAS[SALES]}"
#: The fields of a delivery in the order in which deliveries are compared.
FIRST_FIELDS = f"arrived_at TIMESTAMP_NTZ, file_name STRING, line_no INT, {SCHEMAS[SALES]}"
BATCH = "batch_id"
#: Drop files of one micro-batch at most.
FILES_PER_BATCH = 1000


def read_drop_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the drop files landing under ``landing`` (``<landing>/*/*/*.parquet``)."""
    return (
        spark.readStream.schema(DROP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{landing.rstrip('/')}/*/*/*.parquet")
    )


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``<path>/batch_id=<id>``, replacing that batch only."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _run(stream_writer, checkpoint: str) -> StreamingQuery:
    query = (
        stream_writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def ingest_drops(
    spark: SparkSession,
    landing: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append well-formed drop lines, parsed, to ``target``; malformed ones to ``quarantine``.

    Processes every file that has landed and is not yet committed, then stops.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = with_reason(batch).persist()
        good = parse_lines(tagged.where(F.col("reason").isNull()))
        bad = tagged.where(F.col("reason").isNotNull()).select(*LINEAGE, "line", "reason")
        _write_batch_partition(good, target, batch_id)
        _write_batch_partition(bad, quarantine, batch_id)
        tagged.unpersist()

    stream = read_drop_stream(spark, landing, files_per_batch)
    return _run(stream.writeStream.foreachBatch(write), checkpoint)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested sales table without its batch column."""
    return read_output(spark, target, PARSED_SCHEMA).select(*PARSED_COLUMNS)


def dedup_drops(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Keep each sale id's first delivery, ordered by (arrived_at, file_name, line_no).

    A streaming aggregate keeps, per sale id, the smallest delivery seen so
    far; a later delivery never replaces it, and a batch holding several
    deliveries of one id keeps the earliest line. Each micro-batch writes the
    ids it updated to a change log.
    """
    order = F.struct("arrived_at", "file_name", "line_no", *PARSED_COLUMNS[3:])
    stream = read_drop_stream(spark, landing, files_per_batch)
    good = with_reason(stream).where(F.col("reason").isNull())
    first = (
        parse_lines(good)
        .where(F.col("saleId").isNotNull())
        .groupBy("saleId")
        .agg(F.min(order).alias("_first"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, output, batch_id)

    writer = first.writeStream.outputMode("update").foreachBatch(write)
    return _run(writer, checkpoint)


def read_first_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """The first delivery of every sale id, from the change log."""
    log = read_output(spark, output, f"saleId BIGINT, _first STRUCT<{FIRST_FIELDS}>")
    best = log.groupBy("saleId").agg(F.min("_first").alias("_first"))
    return best.select(
        *[F.col(f"_first.{c}").alias(c) for c in LINEAGE],
        "saleId",
        *[F.col(f"_first.{c}").alias(c) for c in PARSED_COLUMNS[4:]],
    )


def daily_totals_with_watermark(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    delay_days: int = 14,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Daily totals of drop lines, dropping lines more than ``delay_days`` behind the stream.

    The watermark before a drop file is the largest day key in all earlier files
    minus ``delay_days``; a line of the file whose day key is below it is late.
    (Late lines never hold the largest key, so they need not be left out.) The
    result is the same however many files a batch takes. Each batch writes three
    outputs keyed by its id: per-day partial totals of its accepted lines
    (``<output>/accepted``), its late lines with lineage (``<output>/late``, the
    side output) and the largest day key so far (``<output>/watermark``), a
    single number that the next batches read back, so a retried batch sees the
    same one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = (
            parse_lines(with_reason(batch).where(F.col("reason").isNull()))
            .where(F.col("dateId").isNotNull())
            .persist()
        )
        previous = F.lit(_largest_day_before(spark, f"{output}/watermark", batch_id)).cast("bigint")
        # One row for each file of the batch.
        files = lines.groupBy("file_name").agg(F.max("arrived_at").alias("_at"), F.max("dateId").alias("_top"))
        earlier = Window.orderBy("_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
        files = files.select("file_name", F.greatest(F.max("_top").over(earlier), previous).alias("_before"))
        marked = lines.join(files, "file_name").withColumn(
            "_late", F.coalesce(F.col("dateId") < F.col("_before") - delay_days, F.lit(False))
        )
        accepted = marked.where(~F.col("_late"))
        per_day = accepted.groupBy("dateId").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(double_or_zero("netSales")).alias("netSales"),
        )
        _write_batch_partition(per_day, f"{output}/accepted", batch_id)
        _write_batch_partition(marked.where("_late").select(*PARSED_COLUMNS), f"{output}/late", batch_id)
        top = lines.agg(F.greatest(F.max("dateId"), previous).alias("maxDateId"))
        _write_batch_partition(top, f"{output}/watermark", batch_id)
        lines.unpersist()

    stream = read_drop_stream(spark, landing, files_per_batch)
    return _run(stream.writeStream.foreachBatch(write), checkpoint)


def _largest_day_before(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """The largest day key of earlier batches; None before the first one has written."""
    try:
        marks = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = marks.where(F.col(BATCH) < batch_id).agg(F.max("maxDateId")).first()
    return None if row is None else row[0]


def read_daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """Accepted lines per day key: rows and net sales (NULL and NaN as 0)."""
    acc = read_output(spark, f"{output}/accepted", "dateId BIGINT, rows BIGINT, netSales DOUBLE")
    return acc.groupBy("dateId").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("netSales").alias("netSales")
    )


def read_late_lines(spark: SparkSession, output: str) -> DataFrame:
    """The side output: lines dropped as late, with their lineage."""
    return read_output(spark, f"{output}/late", PARSED_SCHEMA).select(*PARSED_COLUMNS)
