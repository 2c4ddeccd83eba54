"""Downloadable documents of products: data sheets, user manuals and quick start guides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetsmith.operators.relational import filter_media

# Media types of downloadable documents and their names, in the order a product page lists them.
DOWNLOAD_NAMES = {11: "Product data sheet", 12: "User manual", 13: "Quick start guide"}


def product_downloads(digital_content: DataFrame, content_links: DataFrame) -> DataFrame:
    """Each product's distinct downloads {name, url}, by kind, then by URL.

    Products without a download have no row, nor have links without a product id and
    documents without a URL. Repeats are dropped by the aggregation, before its shuffle,
    so that both sides of the join stay plain scans and a much-linked document can be split.
    """
    listed = filter_media(digital_content, list(DOWNLOAD_NAMES)).where(F.col("url").isNotNull())
    linked = content_links.where(F.col("prodid").isNotNull()).join(listed, "contentguid")
    found = linked.groupBy("prodid").agg(F.sort_array(F.collect_set(F.struct("mediatypeid", "url"))).alias("found"))
    names = F.create_map(*(F.lit(x) for pair in DOWNLOAD_NAMES.items() for x in pair))
    return found.select("prodid", F.transform("found", lambda d: F.struct(
        names[d["mediatypeid"]].alias("name"), d["url"].alias("url"))).alias("downloads"))
