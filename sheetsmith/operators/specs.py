"""Standard description, main specifications and extended specifications.

Vocabulary decoding is one inner join per id role. Header and section ids come from a
small fixed set, so every line of the catalog shares a few dozen join keys. For these roles
the vocabulary is cut to the ids in use, which adaptive execution then broadcasts, so no
single task receives all lines of a common header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetsmith.functions.columns import asc
from sheetsmith.operators.relational import (
    collect_records,
    decode_vocabulary,
    first_row_per_key,
    nest_groups,
)


def standard_description(std_descriptions: DataFrame) -> DataFrame:
    """One description per product: the smallest non-NULL text by code point.

    NULL when all of a product's descriptions are NULL; products without rows are absent.
    """
    return first_row_per_key(std_descriptions, ["prodid"], "description", "description")


def decoded_main_specs(main_specs: DataFrame, main_vocab: DataFrame) -> DataFrame:
    """Main specification lines with header and body texts in place of their ids."""
    decoded = decode_vocabulary(main_specs, main_vocab, [("hdrid", "name"), ("bodyid", "lines")], common=["hdrid"])
    return decoded.select("prodid", "displayorder", "name", "lines")


def main_specifications(decoded: DataFrame) -> DataFrame:
    """Each product's main specification items in display order (NULL orders last)."""
    item = F.struct(F.col("name"), F.col("lines"))
    order = [asc("displayorder"), asc("name"), asc("lines")]
    return collect_records(decoded, ["prodid"], order, item, "items")


def decoded_ext_specs(ext_specs: DataFrame, ext_vocab: DataFrame) -> DataFrame:
    """Extended specification lines with section, header and body texts."""
    decoded = decode_vocabulary(
        ext_specs, ext_vocab, [("sectid", "head"), ("hdrid", "name"), ("bodyid", "lines")],
        common=["sectid", "hdrid"],
    )
    return decoded.select("prodid", "head", "name", "lines")


def extended_specifications(decoded: DataFrame) -> DataFrame:
    """Each product's extended specifications as blocks grouped by section text.

    Grouping is by exact text, so two section ids reading the same form one block and a
    NULL section text forms a block of its own; items are ordered by name, then text.
    """
    item = F.struct(F.col("name"), F.col("lines"))
    return nest_groups(decoded, ["prodid"], "head", item, [asc("name"), asc("lines")])


def specification_lines(main: DataFrame, extended: DataFrame) -> DataFrame:
    """``(prodid, name, value)`` of all decoded main and extended lines, repeats included."""
    columns = ["prodid", "name", F.col("lines").alias("value")]
    return main.select(columns).unionByName(extended.select(columns))


def specification_filters(lines: DataFrame) -> DataFrame:
    """How many products have each specification name and value, from :func:`specification_lines`.

    A product counts once for a pair, wherever and however often it states it. Lines
    without a product id, name or value are left out.
    """
    return lines.dropna().groupBy("name", "value").agg(F.countDistinct("prodid").alias("products"))
