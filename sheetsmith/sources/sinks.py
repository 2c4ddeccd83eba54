"""Writing documents and tables, and reading them back.

Every writer goes through Spark's file commit protocol, so a failed task or lost
executor leaves no partial output behind; readers use fixed schemas.

Tables that are refreshed are cut into parts by a hash of the product id, their *buckets*. A
refresh writes a new version of the buckets that hold changed products, beside the older ones:
``<path>/version=<n>/bucket=<k>``. Readers take the newest complete version of each bucket. So no
file is ever changed or removed, the other buckets are not written again, and a refresh that
stops half-way shows nothing. Older versions can be deleted once nobody reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.functions.columns import json_string

# The member that separates the product id from the document in a document line.
_DOCUMENT_MEMBER = ',"document":'


def bucket_of(prodid: str, buckets: int) -> Column:
    """The bucket of a product among ``buckets``."""
    return F.pmod(F.xxhash64(prodid), F.lit(buckets)).cast("int")


def touched_buckets(products: DataFrame, buckets: int) -> list[int]:
    """The buckets that hold some products."""
    return [r[0] for r in products.select(bucket_of("prodid", buckets)).distinct().collect()]


def _listed(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getName() for found in system.listStatus(folder)] if system.exists(folder) else []


def _number(name: str) -> int:
    """The number in a folder name like ``bucket=7``."""
    return int(name.partition("=")[2])


def _newest(spark: SparkSession, path: str, touched: list[int] | None) -> list[str]:
    """The folders of the newest complete version of each bucket, or of the ``touched`` ones."""
    newest: dict[int, str] = {}
    for version in sorted((name for name in _listed(spark, path) if name.startswith("version=")), key=_number):
        names = _listed(spark, f"{path}/{version}")
        if "_SUCCESS" in names:
            newest |= {_number(name): f"{path}/{version}/{name}" for name in names if name.startswith("bucket=")}
    return [folder for bucket, folder in sorted(newest.items()) if touched is None or bucket in touched]


def write_table_version(table: DataFrame, path: str, buckets: int, touched: list[int]) -> None:
    """Write the rows of the ``touched`` buckets of the product table at ``path`` anew, as its next version.

    Each bucket also gets one row without a product, which readers leave out, so that a bucket
    whose products are all gone has a new version too. Rows are written where they are, in a file
    for each bucket among them, so whole documents aren't moved once more.
    """
    spark = table.sparkSession
    version = 1 + max((_number(name) for name in _listed(spark, path) if name.startswith("version=")), default=0)
    marks = spark.createDataFrame([(bucket,) for bucket in touched], "bucket int").coalesce(1)
    rows = table.withColumn("bucket", bucket_of("prodid", buckets)).unionByName(marks, allowMissingColumns=True)
    rows.write.option("compression", "zstd").partitionBy("bucket").parquet(f"{path}/version={version}")


def read_table_version(spark: SparkSession, path: str, schema: str, touched: list[int] | None = None) -> DataFrame:
    """The newest rows of a product table with a fixed schema: of some buckets, or all."""
    return spark.read.schema(schema).parquet(*_newest(spark, path, touched)).where("prodid is not null")


def _line() -> Column:
    """A product's document line."""
    return F.concat(F.lit('{"prodid":'), json_string(F.col("prodid")), F.lit(_DOCUMENT_MEMBER), F.col("document"), F.lit("}"))


def export_documents(docs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON line per product: ``{"prodid": ..., "document": {...}}``.

    The document text is embedded as it was rendered, so member order is kept byte for
    byte; files are gzip-free text so any JSON-lines reader can stream them.
    """
    docs.select(_line().alias("value")).write.mode(mode).text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read document lines written by :func:`export_documents` as (prodid, document)."""
    return _documents(spark.read.text(path))


def _documents(lines: DataFrame) -> DataFrame:
    # A product id is a JSON string, in which every quote is escaped, so the first
    # unescaped separator member ends it.
    start = F.instr(F.col("value"), _DOCUMENT_MEMBER) + len(_DOCUMENT_MEMBER)
    document = F.col("value").substr(start, F.length("value") - start)
    # Only the part before the document is parsed for the id.
    head = F.concat(F.substring_index("value", _DOCUMENT_MEMBER, 1), F.lit("}"))
    return lines.select(F.get_json_object(head, "$.prodid").alias("prodid"), document.alias("document"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a typed table as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
