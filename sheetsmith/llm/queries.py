"""The corpus operators applied to the tables of a folder.

Each function takes a session and a folder with ``documents``, ``pages``, ``benchmark`` and
``labels`` as Parquet, covers the whole table, and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetsmith.llm import decontamination, language, licenses, main_text, mixing, near_duplicates, packing, quality, secret_scan, sharding, url_filter
from sheetsmith.session import Scratch, written

SHARDS = 40
URL_RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/"),
]

SOURCE_WEIGHTS = [3, 1, 2]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the shared passages."""
    return decontamination.leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of up to 2048 tokens from all documents, with checksums of their ids."""
    pieces = packing.pack(_table(spark, folder, "documents"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("input_ids").alias("ids_crc32"), "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, its place there, and its shard if there were one more."""
    shards = sharding.tree(SHARDS)
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"))
    return written(spark, "shards", lambda scratch: sharding.assign_shards(docs, shards, scratch).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        sharding.shard_of("doc_id", sharding.with_region(shards)).alias("grown_shard")))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The URL of every page under a small set of host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    judged = url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    labeller = main_text.train_labeller(pages)
    return pages.select("page_id", "url", main_text.main_text("html", labeller).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 percent of their pairs of neighbouring words."""
    docs = _table(spark, folder, "documents")
    return written(spark, "duplicates", lambda scratch: near_duplicates.near_duplicates(docs, scratch, width=2).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return written(spark, "secrets", lambda scratch: secret_scan.scan_secrets(docs, scratch).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it reads like the trusted ones."""
    docs = _table(spark, folder, "documents")
    scratch = Scratch(spark, "quality")
    try:
        model = quality.train_ratio(docs, _table(spark, folder, "labels").where("quality = 1"), scratch)
    finally:
        scratch.clear()
    return quality.judge_quality(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, by family."""
    docs = _table(spark, folder, "documents")
    return licenses.find_licenses(docs, licenses.train_license_model(docs))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs its sources 3 to 1 to 2, in turn."""
    docs = _table(spark, folder, "documents")
    place = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(SOURCE_WEIGHTS)
    weights = docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), place).alias("weight"))
    return written(spark, "mix", lambda scratch: mixing.mix_sources(docs, weights, scratch).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")))
