"""Catalog quality reports: dangling references, shared content, unlinked snippets.

Each report aggregates before it joins: ids are counted per source (map-side partial
aggregation), so a hot id that holds a large share of rows arrives at the join as one
row, and the anti-join against the target ids is then cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetsmith.sources.catalog import Catalog

# References checked: (source table, source column, target table, target column).
REFERENCES = [
    ("content_links", "contentguid", "digital_content", "contentguid"),
    ("content_meta", "contentguid", "digital_content", "contentguid"),
    ("content_meta", "metavalueid", "meta_values", "metavalueid"),
    ("main_specs", "hdrid", "main_vocab", "id"),
    ("main_specs", "bodyid", "main_vocab", "id"),
    ("ext_specs", "sectid", "ext_vocab", "id"),
    ("ext_specs", "hdrid", "ext_vocab", "id"),
    ("ext_specs", "bodyid", "ext_vocab", "id"),
]


def dangling_references(catalog: Catalog) -> DataFrame:
    """Non-NULL ids found in no target row: (source 'table.column', id, rows holding it).

    The ids of a target and of all columns that refer to it are counted side by side, in one
    aggregation by id. So no two tables are sorted and joined, and a task holds a few counters
    for each of its ids.
    """
    found = []
    for target in dict.fromkeys(reference[2:] for reference in REFERENCES):
        columns = [(table, column) for table, column, *to in REFERENCES if tuple(to) == target]
        ids = [catalog.table(table).select(F.col(column).alias("id"), F.lit(f"{table}.{column}").alias("source"))
               for table, column in columns]
        ids.append(catalog.table(target[0]).select(F.col(target[1]).alias("id"), F.lit(None).cast("string").alias("source")))
        sources = [f"{table}.{column}" for table, column in columns]
        counted = reduce(DataFrame.unionByName, ids).where("id is not null").groupBy("id").agg(
            F.count_if(F.col("source").isNull()).alias("known"),
            *(F.count_if(F.col("source") == source).alias(f"rows{k}") for k, source in enumerate(sources)))
        rows = F.array(*(F.struct(F.lit(source).alias("source"), F.col(f"rows{k}").alias("rows")) for k, source in enumerate(sources)))
        found.append(counted.where("known = 0").select("id", F.explode(rows).alias("found")).where("found.rows > 0").select(
            "found.source", "id", "found.rows"))
    return reduce(DataFrame.unionByName, found)


def shared_content_usage(content_links: DataFrame) -> DataFrame:
    """Content ids linked to at least two distinct products: products and link rows.

    Links are first counted per (content, product), so a content id linked to a third
    of all products reaches the final aggregation pre-combined on every map task.
    """
    pairs = content_links.where(F.col("contentguid").isNotNull()).groupBy("contentguid", "prodid").agg(
        F.count(F.lit(1)).alias("n")
    )
    usage = pairs.groupBy("contentguid").agg(
        F.count("prodid").alias("products"), F.sum("n").alias("links")
    )
    return usage.where(F.col("products") >= 2)


def unlinked_content(content_store: DataFrame, content_links: DataFrame) -> DataFrame:
    """Stored snippets that no product links to."""
    linked = content_links.select("contentguid").where(F.col("contentguid").isNotNull()).distinct()
    return content_store.select("contentguid", "mediatypeid").join(linked, "contentguid", "left_anti")


# Vocabularies checked for ids with several texts: (table, id column, text column).
VOCABULARIES = [
    ("meta_values", "metavalueid", "metavaluename"),
    ("main_vocab", "id", "text"),
    ("ext_vocab", "id", "text"),
]

# Tables whose repeated rows multiply document entries or report rows.
ROW_TABLES = ["digital_content", "content_links", "content_meta", "main_specs", "ext_specs"]


def vocabulary_conflicts(catalog: Catalog) -> DataFrame:
    """Vocabulary ids holding more than one distinct text (NULL counted as a text).

    Each such id multiplies every specification line or image attribute that uses it.
    Columns: vocabulary, id, texts (distinct texts), rows (vocabulary rows of the id).
    """
    out = None
    for table, id_col, text_col in VOCABULARIES:
        per_text = (
            catalog.table(table).where(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        per_id = per_text.groupBy("id").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("rows"))
        found = per_id.where(F.col("texts") >= 2).select(
            F.lit(table).alias("vocabulary"), "id", "texts", "rows"
        )
        out = found if out is None else out.unionByName(found)
    return out


def repeated_catalog_rows(catalog: Catalog) -> DataFrame:
    """Per table: rows, distinct rows, rows present more than once and their extra copies.

    Columns: table, rows, distinct_rows, repeated_rows (distinct rows with copies),
    extra_copies (rows beyond the first copy). NULLs compare equal here.
    """
    out = None
    for table in ROW_TABLES:
        df = catalog.table(table)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        summary = copies.agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(F.col("n") > 1, 1)).alias("repeated_rows"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).alias("extra_copies"),
        )
        found = summary.select(
            F.lit(table).alias("table"),
            F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
            "distinct_rows", "repeated_rows", F.col("extra_copies").cast("long").alias("extra_copies"),
        )
        out = found if out is None else out.unionByName(found)
    return out


def section_text_variants(ext_vocab: DataFrame) -> DataFrame:
    """Vocabulary texts that differ only by letter case or surrounding white space.

    Extended specifications group blocks by exact section text, so 'General' and
    'general ' become two blocks. One row per normalised text (lower case, trimmed) with
    at least two distinct exact spellings: normalised, variants (distinct spellings, in
    code point order) and ids (vocabulary ids carrying any of them).
    """
    texts = ext_vocab.where(F.col("text").isNotNull()).select(
        "id", "text", F.lower(F.trim(F.col("text"))).alias("normalised")
    )
    grouped = texts.groupBy("normalised").agg(
        F.sort_array(F.collect_set("text")).alias("variants"),
        F.countDistinct("id").alias("ids"),
    )
    return grouped.where(F.size("variants") >= 2).select("normalised", "variants", "ids")
