"""From raw documents to training sequences, in stages.

Each stage takes the session, the documents that the stage before kept, and the folder of the
source tables. ``run`` writes every stage's result and hands it to the next one, so a lost
executor costs at most the tasks of one stage. It removes the documents of a stage once the next
ones are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.llm.decontamination import without_leaks
from sheetsmith.llm.language import UNKNOWN, language, train_language_model
from sheetsmith.llm.near_duplicates import surplus_documents, without_surplus
from sheetsmith.llm.packing import pack, write_buckets
from sheetsmith.llm.secret_scan import mask, scan_secrets
from sheetsmith.session import Scratch, materialize, run_dir, written

LEAST_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language; documents without a clear one go."""
    found = docs.select(F.struct("*").alias("row"), language("text", train_language_model(docs)).alias("found"))
    clear = found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= LEAST_SCORE))
    return clear.select(*(F.col("found.lang") if name == "lang" else F.col("row")[name].alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return without_surplus(docs, written(spark, "surplus", lambda scratch: surplus_documents(docs, scratch)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold half of a benchmark item or more go."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets are replaced in the texts; every document stays."""
    return written(spark, "masked", lambda scratch: scan_secrets(docs, scratch).withColumn("text", mask("text", "spans")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 2048 tokens: ``doc_id, start, length, doc_tokens, input_ids``."""
    return pack(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the training sequences, stored by length."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch(spark, "corpus")
    for name, stage in STAGES[:-1]:
        after = Scratch(spark, "corpus")
        with before:
            docs = materialize(stage(spark, docs, sf_dir), after.path(name.replace(" ", "-")))
        before = after
    with before:
        return write_buckets(STAGES[-1][1](spark, docs, sf_dir), run_dir(spark, "corpus-sequences"))
