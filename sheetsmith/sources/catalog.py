"""The catalog tables, read with fixed schemas.

A catalog folder holds one Parquet table per name below (``<folder>/<name>.parquet``).
Reading with an explicit schema keeps column types stable whatever the files say and lets
Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.operators.relational import select_products
from sheetsmith.session import Scratch, materialize

# Column layout of every catalog table, as DDL strings.
SCHEMAS: dict[str, str] = {
    # One row per content item of the listing: snippet, document or image rendition.
    "digital_content": "contentguid STRING, mediatypeid INT, url STRING",
    # Product to content bridge (many to many).
    "content_links": "prodid STRING, contentguid STRING",
    # Image rendition attributes as entity-attribute-value rows.
    "content_meta": "contentguid STRING, metaatrid INT, metavalueid STRING",
    # Attribute value vocabulary.
    "meta_values": "metavalueid STRING, metavaluename STRING",
    # Standard product description.
    "std_descriptions": "prodid STRING, description STRING",
    # Main specification lines and their vocabulary.
    "main_specs": "prodid STRING, hdrid STRING, bodyid STRING, displayorder INT",
    "main_vocab": "id STRING, text STRING",
    # Extended specification lines and their vocabulary.
    "ext_specs": "prodid STRING, sectid STRING, hdrid STRING, bodyid STRING",
    "ext_vocab": "id STRING, text STRING",
    # The content table: XML snippets already loaded, one row per content id.
    "content_store": "contentguid STRING, mediatypeid INT, content STRING",
    # Downloaded snippet files, as a binary file listing shows them.
    "content_files": "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY",
    # Event stream whose props column carries JSON object fragments.
    "events": (
        "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, "
        "value DOUBLE, props STRING"
    ),
}

CONTENT_TABLE_SCHEMA = SCHEMAS["content_store"]
FILE_LISTING_SCHEMA = SCHEMAS["content_files"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one catalog table from ``folder``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Catalog:
    """Lazy handles on the tables of one catalog folder.

    Tables may be replaced (for example the content table after a reload) with
    :meth:`replace`, and restricted to a set of products with :meth:`for_products`.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, **tables: DataFrame):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = dict(tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.folder is None:
                raise KeyError(f"catalog has no table {name!r}")
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> "Catalog":
        """A catalog equal to this one but with some tables replaced."""
        merged = dict(self._tables)
        merged.update(tables)
        return Catalog(self.spark, self.folder, **merged)

    def for_products(self, ids: DataFrame | list[str], scratch: Scratch) -> "Catalog":
        """Restrict every product-keyed input to the products ``ids`` (a list, or a column prodid).

        Product tables keep the wanted ids only, by a filter in the scan for a list and by a
        semi join for a table. Their links are written to ``scratch`` once; content-keyed
        tables are semi-joined with the content ids in them, so that only the snippets and
        image renditions of the requested products are parsed, pivoted and joined.
        """
        wanted = ids.select("prodid").where(F.col("prodid").isNotNull()) if isinstance(ids, DataFrame) else ids
        links = materialize(select_products(self.table("content_links"), wanted), scratch.path("links"))
        linked = links.select("contentguid").where(F.col("contentguid").isNotNull())
        restricted = {
            "content_links": links,
            "std_descriptions": select_products(self.table("std_descriptions"), wanted),
            "main_specs": select_products(self.table("main_specs"), wanted),
            "ext_specs": select_products(self.table("ext_specs"), wanted),
            "digital_content": select_products(self.table("digital_content"), linked, "contentguid"),
            "content_meta": select_products(self.table("content_meta"), linked, "contentguid"),
            "content_store": select_products(self.table("content_store"), linked, "contentguid"),
        }
        return self.replace(**restricted)

    @cached_property
    def digital_content(self) -> DataFrame:
        return self.table("digital_content")

    @cached_property
    def content_links(self) -> DataFrame:
        return self.table("content_links")

    @cached_property
    def content_meta(self) -> DataFrame:
        return self.table("content_meta")

    @cached_property
    def meta_values(self) -> DataFrame:
        return self.table("meta_values")

    @cached_property
    def std_descriptions(self) -> DataFrame:
        return self.table("std_descriptions")

    @cached_property
    def main_specs(self) -> DataFrame:
        return self.table("main_specs")

    @cached_property
    def main_vocab(self) -> DataFrame:
        return self.table("main_vocab")

    @cached_property
    def ext_specs(self) -> DataFrame:
        return self.table("ext_specs")

    @cached_property
    def ext_vocab(self) -> DataFrame:
        return self.table("ext_vocab")

    @cached_property
    def content_store(self) -> DataFrame:
        return self.table("content_store")

    @cached_property
    def content_files(self) -> DataFrame:
        return self.table("content_files")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("events")


def scan_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Open the catalog stored in ``folder``."""
    return Catalog(spark, folder)
