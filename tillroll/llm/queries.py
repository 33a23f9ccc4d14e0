"""The operators of this package applied to whole tables: functions of (session, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    fill_in_middle,
    language_id,
    license_scan,
    mixture,
    near_duplicates,
    page_text,
    personal_data,
    quality_rules,
    secret_scan,
    token_counts,
    warc_archive,
)
from tillroll.session import ship_package, work_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/pages.parquet")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32k piece model in the folder TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(documents(spark, folder), model)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning.

    A row without ``doc_id`` is not learned from, and its ``held_out`` is null.
    """
    docs = documents(spark, folder)
    held_out = language_id.remainder("doc_id") == 1
    model = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(documents(spark, folder))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all sources takes of every document."""
    docs = documents(spark, folder)
    return mixture.mix(docs.select("doc_id", "source", mixture.words("text").alias("size")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its words that agree."""
    return decontamination.contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC files and read back through their index."""
    archive = f"{work_folder(spark, 'page_archive')}/warc"
    index = warc_archive.write_archive(pages(spark, folder), archive)
    return warc_archive.read_records(index, archive, payloads=False).drop("payload")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret found in a document: position, score and a short preview."""
    forest = secret_scan.train(secret_scan.example_findings())
    return secret_scan.find_secrets(documents(spark, folder), forest)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the fixed formats, and all spans."""
    found = personal_data.find_personal_data(documents(spark, folder))
    fixed = F.filter("spans", lambda s: s["fixed"])
    kinds = F.transform(fixed, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.listed(fixed).cast("binary"), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_pages(pages(spark, folder), page_text.train(page_text.example_pages()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, perplexity and the quality rules' verdict for every document."""
    return quality_rules.apply_rules(documents(spark, folder))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, where it is cut, and digests both ways."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle.fill_in_middle(documents(spark, folder)).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(fill_in_middle.restore()).alias("restored_sha256"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan.scan_licenses(documents(spark, folder)).drop("notices")
