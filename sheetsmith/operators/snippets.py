"""XML snippet sections: marketing text, selling points, box contents and features.

Snippets are parsed once each, before they meet the product links: a shared marketing
snippet linked to many products is parsed once, not once per product. Repeated links are
first counted per (product, snippet), so the join carries one row per pair and the count
repeats the snippet's lines in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetsmith.functions.columns import asc, collect_sorted
from sheetsmith.functions.xmltext import (
    BODY_TEXT,
    FEATURE_NAME_TEXT,
    LIST_ITEM_TEXT,
    xml_line_sets,
    xml_lines,
)

# Media types of the XML snippets, and the fixed labels the document gives them.
MARKETING_TEXT, KEY_SELLING_POINTS, BOX_CONTENTS, PRODUCT_FEATURES = 4, 5, 10, 14
SNIPPET_MEDIA_TYPES = (MARKETING_TEXT, KEY_SELLING_POINTS, BOX_CONTENTS, PRODUCT_FEATURES)
KEY_SELLING_POINTS_NAME = "Key Selling Points"
FEATURES_HEAD = "Product Features"
MARKETING_NAME = "Marketing Description"


def linked_content(content_store: DataFrame, content_links: DataFrame) -> DataFrame:
    """Stored snippets attached to the products linking them, repeated links kept."""
    stored = content_store.select("contentguid", "mediatypeid")
    return content_links.select("prodid", "contentguid").join(stored, "contentguid", "inner").select(
        "prodid", "contentguid", "mediatypeid"
    )


def xml_text_lines(content_store: DataFrame, path: str = LIST_ITEM_TEXT) -> DataFrame:
    """Every line of ``path`` in every stored snippet, with its 1-based position."""
    store = content_store
    lines = store.select("contentguid", xml_lines(F.col("content"), path).alias("lines"))
    return lines.select("contentguid", F.posexplode("lines").alias("pos", "line")).select(
        "contentguid", (F.col("pos") + 1).cast("int").alias("pos"), "line"
    )


def _pairs(names: Column, texts: Column) -> Column:
    """Names and texts zipped by position, the shorter side padded with NULL."""
    return F.transform(
        F.arrays_zip(names.alias("name"), texts.alias("lines")),
        lambda p: F.struct(p["name"].alias("name"), p["lines"].alias("lines")),
    )


def xml_feature_pairs(content_store: DataFrame) -> DataFrame:
    """Feature names paired with feature texts by position in each features snippet."""
    features = content_store.where(F.col("mediatypeid") == PRODUCT_FEATURES)
    sets = features.select(
        "contentguid",
        xml_line_sets(F.col("content"), [FEATURE_NAME_TEXT, LIST_ITEM_TEXT]).alias("x"),
    )
    pairs = sets.select("contentguid", _pairs(F.col("x.p0"), F.col("x.p1")).alias("items"))
    return pairs.select("contentguid", F.posexplode("items").alias("pos", "item")).select(
        "contentguid", (F.col("pos") + 1).cast("int").alias("pos"),
        F.col("item.name").alias("name"), F.col("item.lines").alias("lines"),
    )


def snippet_sections(content_store: DataFrame, media_types=SNIPPET_MEDIA_TYPES) -> DataFrame:
    """Stored snippets of the given media types, each parsed once into document entries.

    Columns: contentguid, mediatypeid, ``lines`` (the body text lines of a marketing
    snippet, the list item lines of a selling-point or box snippet) and ``items`` (the
    {name, lines} feature items of a features snippet); empty results are NULL. The media
    type filter is applied before parsing and reaches the Parquet scan.
    """
    snippets = content_store.where(F.col("mediatypeid").isin(list(media_types)))
    parsed = snippets.select(
        "contentguid", "mediatypeid",
        xml_line_sets(F.col("content"), [BODY_TEXT, LIST_ITEM_TEXT, FEATURE_NAME_TEXT]).alias("x"),
    )
    mt = F.col("mediatypeid")
    lines = F.when(mt == MARKETING_TEXT, F.col("x.p0")).when(
        mt.isin(KEY_SELLING_POINTS, BOX_CONTENTS), F.col("x.p1")
    )
    items = F.when(mt == PRODUCT_FEATURES, _pairs(F.col("x.p2"), F.col("x.p1")))
    return parsed.select(
        "contentguid", "mediatypeid",
        F.when(F.size(lines) > 0, lines).alias("lines"),
        F.when(F.size(items) > 0, items).alias("items"),
    )


def link_counts(content_links: DataFrame) -> DataFrame:
    """How many times each product links each content id (map-side pre-aggregated)."""
    return content_links.where(F.col("contentguid").isNotNull()).groupBy("prodid", "contentguid").agg(
        F.count(F.lit(1)).cast("int").alias("n")
    )


def _collect_entries(
    content_store: DataFrame, counts: DataFrame, mediatype: int, entries: str, alias: str
) -> DataFrame:
    """Per product: the entries of its linked snippets of one media type.

    Only snippets of that type are parsed. Entries are ordered by content id, then
    position; a snippet linked n times repeats each entry n times in place, which is that
    order with ties kept.
    """
    sections = snippet_sections(content_store, [mediatype])
    chosen = sections.where(F.col(entries).isNotNull()).select("contentguid", F.col(entries).alias("e"))
    joined = counts.join(chosen, "contentguid", "inner")
    repeated = F.flatten(F.transform(F.col("e"), lambda x: F.array_repeat(x, F.col("n"))))
    per_snippet = joined.select("prodid", "contentguid", repeated.alias("e"))
    value = F.struct(F.col("contentguid"), F.col("e"))
    collected = per_snippet.groupBy("prodid").agg(collect_sorted([asc("contentguid")], value).alias("s"))
    return collected.select("prodid", F.flatten(F.transform("s", lambda x: x["e"])).alias(alias))


# The column of each media type in the table of all snippet sections, and where its entries are.
SECTIONS = {
    MARKETING_TEXT: ("mkt_lines", "lines"), KEY_SELLING_POINTS: ("selling_points", "lines"),
    BOX_CONTENTS: ("box_lines", "lines"), PRODUCT_FEATURES: ("features", "items"),
}


def snippet_lists(content_store: DataFrame, counts: DataFrame, media_types=SNIPPET_MEDIA_TYPES) -> DataFrame:
    """Each product's snippet sections side by side, from one parse and one join with the links.

    Columns: prodid and, for each media type, the column named in ``SECTIONS``: the entries that
    :func:`marketing_text` and its siblings collect, NULL where there are none.
    """
    joined = counts.join(snippet_sections(content_store, media_types).where("lines is not null or items is not null"), "contentguid", "inner")
    lists = []
    for mediatype in media_types:
        name, entries = SECTIONS[mediatype]
        repeated = F.flatten(F.transform(entries, lambda x: F.array_repeat(x, F.col("n"))))
        found = F.when(F.col("mediatypeid") == mediatype, F.struct("contentguid", repeated.alias("e")))
        ordered = F.flatten(F.transform(F.sort_array(F.collect_list(found)), lambda x: x["e"]))
        lists.append(F.when(F.size(ordered) > 0, ordered).alias(name))
    return joined.groupBy("prodid").agg(*lists)


def marketing_text(content_store: DataFrame, counts: DataFrame) -> DataFrame:
    """Each product's marketing text lines (body text of its marketing snippets)."""
    return _collect_entries(content_store, counts, MARKETING_TEXT, "lines", "lines")


def key_selling_points(content_store: DataFrame, counts: DataFrame) -> DataFrame:
    """Each product's key selling points, labelled as a named list."""
    lines = _collect_entries(content_store, counts, KEY_SELLING_POINTS, "lines", "lines")
    return lines.select("prodid", F.lit(KEY_SELLING_POINTS_NAME).alias("name"), "lines")


def box_contents(content_store: DataFrame, counts: DataFrame) -> DataFrame:
    """Each product's what's-in-the-box lines, all languages and repeats kept."""
    return _collect_entries(content_store, counts, BOX_CONTENTS, "lines", "lines")


def product_features(content_store: DataFrame, counts: DataFrame) -> DataFrame:
    """Each product's own feature items {name, lines}."""
    return _collect_entries(content_store, counts, PRODUCT_FEATURES, "items", "items")


def feature_block(features: DataFrame) -> DataFrame:
    """Feature items under the fixed heading of the document's feature sections."""
    return features.select("prodid", F.lit(FEATURES_HEAD).alias("head"), "items")


def marketing_feature_block(marketing: DataFrame, features: DataFrame) -> DataFrame:
    """Marketing lines and feature items side by side, for products with either."""
    # Null-safe, so that lines and features without a product id share one row as well.
    items = features.select(F.col("prodid").alias("id"), "items")
    joined = marketing.select("prodid", "lines").join(items, F.col("prodid").eqNullSafe(F.col("id")), "full_outer")
    return joined.select(
        F.coalesce("prodid", "id").alias("prodid"),
        F.struct(F.lit(MARKETING_NAME).alias("name"), F.col("lines")).alias("mktdesc"),
        F.struct(F.lit(FEATURES_HEAD).alias("head"), F.col("items")).alias("features"),
    )
