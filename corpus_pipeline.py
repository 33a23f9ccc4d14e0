"""From raw documents to a training mix: the stages in order, each written before the next one reads it.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame. All but the last return
the columns of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, language_id, mixture, near_duplicates, secret_scan
from tillroll.session import ship_package, work_folder

#: Documents that a Python worker gets at once. A batch is held by Spark and by the worker, besides what is made from it.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Set the session up for long texts and send the package to its workers."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    ship_package(spark)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language stays unclear; ``lang`` is kept as it is."""
    prepare(spark)
    found = language_id.identify(docs, language_id.learn(docs))
    return found.where("accepted").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    prepare(spark)
    return near_duplicates.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    prepare(spark)
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets inside the texts."""
    prepare(spark)
    return secret_scan.mask_secrets(docs, secret_scan.train(secret_scan.example_findings()))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out each source's documents to its share of the mix; ``copy`` numbers the repeats."""
    prepare(spark)
    return mixture.repeat_documents(docs)


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("secret_scan", without_secrets),
    ("source_mixture", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    work = work_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
