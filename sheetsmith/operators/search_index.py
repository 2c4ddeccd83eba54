"""A word index of product texts: which products hold a term, and how often.

The index lies in folders by a hash of the term, and is sorted by term and product within
them. A search reads one folder, and there only the parts of its files that can hold the term. A
term of very many products fills several files, so no single task has to write it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.session import Scratch, materialize

INDEX_SCHEMA = "term string, prodid string, occurrences bigint, bucket int"
# Unicode letters, marks and numbers; any other character ends a term.
TERM = r"[\p{L}\p{M}\p{N}]+"


def term_counts(texts: DataFrame) -> DataFrame:
    """``(term, prodid, occurrences)`` of ``texts(prodid, texts)``, an array of texts in each row.

    Terms are in lower case and otherwise as written. Null texts, and rows without a product
    id, give nothing. The texts of a product are brought together before they are cut into terms,
    so a task counts each pair of term and product once, and only texts are shuffled.
    """
    text = texts.where("prodid is not null").repartition("prodid").select("prodid", F.explode("texts").alias("text"))
    terms = text.select("prodid", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
    return terms.groupBy(F.lower("term").alias("term"), "prodid").agg(F.count("*").alias("occurrences"))


def _bucket(term: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(buckets)).cast("int")


def write_index(counts: DataFrame, path: str, scratch: Scratch, buckets: int) -> None:
    """Write ``counts`` as an index with ``buckets`` folders at ``path``."""
    # Cutting ranges reads its input twice, so the counts are stored first.
    counts = materialize(counts.withColumn("bucket", _bucket(F.col("term"), buckets)), scratch.path("terms"))
    order = ["bucket", "term", "prodid"]
    counts.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the index at ``path``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path).drop("bucket")


def find_term(spark: SparkSession, path: str, term: str, buckets: int) -> DataFrame:
    """``(prodid, occurrences)`` of the products that hold ``term``, in any case.

    ``buckets`` is the number the index was written with.
    """
    wanted = F.lower(F.lit(term))
    rows = spark.read.schema(INDEX_SCHEMA).parquet(path).where((F.col("bucket") == _bucket(wanted, buckets)) & (F.col("term") == wanted))
    return rows.select("prodid", "occurrences")
