"""Which products a new catalog delivery affects.

Every table of two deliveries is compared as a bag of rows. Changed rows lead to products
by their product id, by the links of their content id, or by the lines that use their
vocabulary id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetsmith.sources.catalog import Catalog


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The non-NULL values of ``key`` whose rows differ, repeats counted."""
    columns = after.columns
    sides = before.select(*columns, F.lit(-1).alias("side")).unionByName(after.select(*columns, F.lit(1).alias("side")))
    differing = sides.groupBy(*columns).agg(F.sum("side").alias("more")).where("more <> 0")
    return differing.select(key).where(F.col(key).isNotNull()).distinct()


def _users(table: DataFrame, id_cols: list[str], changed: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` in rows that hold a changed id in any of ``id_cols``."""
    return reduce(DataFrame.unionByName, (
        table.join(changed.toDF(column), column, "left_semi").select(key) for column in id_cols))


def affected_products(before: Catalog, after: Catalog) -> DataFrame:
    """Products whose document may differ between two deliveries, new and gone ones included.

    A product that only lost its use of a changed id has changed rows of its own, so ids
    are looked up in the later delivery alone.
    """
    def changed(table: str, key: str) -> DataFrame:
        return changed_keys(before.table(table), after.table(table), key)

    def snippets(catalog: Catalog) -> DataFrame:
        return catalog.content_store.withColumn("content", F.sha2("content", 256))

    content = reduce(DataFrame.unionByName, [
        changed("digital_content", "contentguid"), changed("content_meta", "contentguid"),
        changed_keys(snippets(before), snippets(after), "contentguid"),
        _users(after.content_meta, ["metavalueid"], changed("meta_values", "metavalueid"), "contentguid")])
    products = [changed(table, "prodid") for table in ("content_links", "std_descriptions", "main_specs", "ext_specs")]
    products += [
        _users(after.content_links, ["contentguid"], content, "prodid"),
        _users(after.main_specs, ["hdrid", "bodyid"], changed("main_vocab", "id"), "prodid"),
        _users(after.ext_specs, ["sectid", "hdrid", "bodyid"], changed("ext_vocab", "id"), "prodid")]
    return reduce(DataFrame.unionByName, products).where(F.col("prodid").isNotNull()).distinct()
