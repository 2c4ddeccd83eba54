"""The product document: every section of every product, assembled and rendered.

The plan computes each section once for the whole catalog (each ends in an aggregation
on ``prodid``), left-joins them to the set of products, and renders JSON once at the
end. Sections stay typed structs until then, so nothing is re-parsed per key.

Document keys, in order:

* ``ccs-tiled-gallery`` and ``ccs-gallery`` ({images}) and ``ccs-standard-image``
  ({json_array_elements: first image}) -- all three only when the product has a gallery;
* ``ccs-mkt-desc`` {lines}, ``ccs-in-the-box`` {lines}, ``ccs-features`` {items},
  ``ccs-ksp-features`` {features: {head, items}}, ``ccs-mkt-ksp-features``
  {mktDesc: {name, lines}, features: {head, items}} -- always, NULL lists when empty;
* ``ccs-standard-desc`` and ``ccs-product-name`` -- only when a description row exists;
* ``ccs-main-spec`` {items} and ``ccs-ext-spec`` {blocks} -- always.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetsmith.functions.columns import json_members_text, xml_escape
from sheetsmith.operators import images as img
from sheetsmith.operators import snippets as snip
from sheetsmith.operators import specs
from sheetsmith.session import Scratch, materialize
from sheetsmith.sources.catalog import Catalog

TABLE_COLUMNS = [
    "prodid", "images", "standard_image", "mkt_lines", "box_lines", "features",
    "has_description", "description", "main_items", "ext_blocks",
]
# The columns that depend on the content table.
SNIPPET_COLUMNS = ["mkt_lines", "box_lines", "features"]


@dataclass
class Sections:
    """The per-product sections of a catalog, each keyed by ``prodid``."""

    gallery: DataFrame
    snippets: DataFrame
    description: DataFrame
    main: DataFrame
    extended: DataFrame


def image_renditions(catalog: Catalog, scratch: Scratch) -> DataFrame:
    """Product image renditions of a catalog (pivot, listing and links joined).

    The listed renditions are written to ``scratch``, which must outlive the result.
    """
    renditions = img.pivot_image_attributes(catalog.content_meta, catalog.meta_values)
    listed = materialize(img.listed_renditions(catalog.digital_content, renditions), scratch.path("listed"))
    return img.product_image_renditions(catalog.content_links, listed)


# Key selling points have a section of their own, but none in the document.
DOCUMENT_SNIPPETS = (snip.MARKETING_TEXT, snip.BOX_CONTENTS, snip.PRODUCT_FEATURES)


def build_sections(catalog: Catalog, scratch: Scratch, media_types=DOCUMENT_SNIPPETS) -> Sections:
    """Plan every section of the document for all products of ``catalog``.

    ``media_types`` are the snippets to collect. The sections read intermediate tables in
    ``scratch``, which must outlive them.
    """
    return Sections(
        gallery=img.image_gallery(img.image_thumbnails(image_renditions(catalog, scratch))),
        snippets=snip.snippet_lists(catalog.content_store, snip.link_counts(catalog.content_links), media_types),
        description=specs.standard_description(catalog.std_descriptions),
        main=specs.main_specifications(specs.decoded_main_specs(catalog.main_specs, catalog.main_vocab)),
        extended=specs.extended_specifications(
            specs.decoded_ext_specs(catalog.ext_specs, catalog.ext_vocab)
        ),
    )


def catalog_products(catalog: Catalog) -> DataFrame:
    """Every product id named by the links, descriptions or specification tables."""
    ids = [
        catalog.content_links.select("prodid"),
        catalog.std_descriptions.select("prodid"),
        catalog.main_specs.select("prodid"),
        catalog.ext_specs.select("prodid"),
    ]
    union = ids[0]
    for more in ids[1:]:
        union = union.unionByName(more)
    return union.where(F.col("prodid").isNotNull()).distinct()


def document_table(products: DataFrame, sections: Sections) -> DataFrame:
    """One typed row per product: every section as nested columns, NULL when absent."""
    first = F.get(F.col("images"), 0)
    parts = [
        sections.gallery.select("prodid", "images", first.alias("standard_image")),
        sections.snippets.select("prodid", *SNIPPET_COLUMNS),
        sections.description.select("prodid", F.lit(True).alias("has_description"), "description"),
        sections.main.select("prodid", F.col("items").alias("main_items")),
        sections.extended.select("prodid", F.col("blocks").alias("ext_blocks")),
    ]
    table = products.select("prodid")
    for part in parts:
        table = table.join(part, "prodid", "left")
    return table.select(
        *[
            F.coalesce(F.col(c), F.lit(False)).alias(c) if c == "has_description" else F.col(c)
            for c in TABLE_COLUMNS
        ]
    )


def document_texts(catalog: Catalog) -> DataFrame:
    """``(prodid, texts)``: the texts of every product's document, in several rows each.

    They are taken from the lines that the sections are built of, so nothing is collected per
    product only to be taken apart again. The heading of a block counts once, as in the document.
    """
    snippets = snip.snippet_lists(catalog.content_store, snip.link_counts(catalog.content_links), DOCUMENT_SNIPPETS)
    empty = F.array().cast("array<string>")
    lists = [F.coalesce(F.col(c), empty) for c in ("mkt_lines", "box_lines", "features.name", "features.lines")]
    extended = specs.decoded_ext_specs(catalog.ext_specs, catalog.ext_vocab)
    parts = [
        snippets.select("prodid", F.concat(*lists).alias("texts")),
        specs.standard_description(catalog.std_descriptions).select("prodid", F.array("description").alias("texts")),
        specs.decoded_main_specs(catalog.main_specs, catalog.main_vocab).select("prodid", F.array("name", "lines").alias("texts")),
        extended.select("prodid", F.array("name", "lines").alias("texts")),
        extended.select("prodid", "head").distinct().select("prodid", F.array("head").alias("texts")),
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_snippet_columns(table: DataFrame, catalog: Catalog, products: DataFrame, scratch: Scratch) -> DataFrame:
    """Rows of ``table`` for ``products`` with their snippet columns rebuilt from ``catalog``.

    Images, descriptions and specifications do not depend on the content table, so they
    are taken from the stored rows; only marketing lines, box lines and features are
    recomputed, from the snippets the requested products link to.
    """
    restricted = catalog.for_products(products, scratch)
    rows = table.join(products.select("prodid"), "prodid", "left_semi").drop(*SNIPPET_COLUMNS)
    snippets = snip.snippet_lists(restricted.content_store, snip.link_counts(restricted.content_links), DOCUMENT_SNIPPETS)
    return rows.join(snippets, "prodid", "left").select(*TABLE_COLUMNS)


def escape_snippet_text(table: DataFrame) -> DataFrame:
    """The document table with snippet lines re-escaped as XML text (``&amp;`` etc.)."""
    def esc_lines(c: str) -> Column:
        return F.transform(F.col(c), xml_escape)

    features = F.transform(
        F.col("features"),
        lambda f: F.struct(xml_escape(f["name"]).alias("name"), xml_escape(f["lines"]).alias("lines")),
    )
    return table.withColumns(
        {"mkt_lines": esc_lines("mkt_lines"), "box_lines": esc_lines("box_lines"), "features": features}
    )


def render_documents(table: DataFrame) -> DataFrame:
    """Render the document table as JSON text: (prodid, document).

    Each group of keys is rendered with NULLs kept and the groups that must be absent are
    left out, so ``null`` lists and missing keys stay distinct.
    """
    images = F.struct(F.col("images").alias("images"))
    gallery = F.when(
        F.col("images").isNotNull(),
        json_members_text(
            F.struct(
                images.alias("ccs-tiled-gallery"),
                images.alias("ccs-gallery"),
                F.struct(F.col("standard_image").alias("json_array_elements")).alias("ccs-standard-image"),
            )
        ),
    )
    head = F.lit(snip.FEATURES_HEAD).alias("head")
    features = F.struct(head, F.col("features").alias("items"))
    sections = json_members_text(
        F.struct(
            F.struct(F.col("mkt_lines").alias("lines")).alias("ccs-mkt-desc"),
            F.struct(F.col("box_lines").alias("lines")).alias("ccs-in-the-box"),
            F.struct(F.col("features").alias("items")).alias("ccs-features"),
            F.struct(features.alias("features")).alias("ccs-ksp-features"),
            F.struct(
                F.struct(F.lit(snip.MARKETING_NAME).alias("name"), F.col("mkt_lines").alias("lines"))
                .alias("mktDesc"),
                features.alias("features"),
            ).alias("ccs-mkt-ksp-features"),
        )
    )
    description = F.when(
        F.col("has_description"),
        json_members_text(
            F.struct(
                F.col("description").alias("ccs-standard-desc"),
                F.col("description").alias("ccs-product-name"),
            )
        ),
    )
    spec_keys = json_members_text(
        F.struct(
            F.struct(F.col("main_items").alias("items")).alias("ccs-main-spec"),
            F.struct(F.col("ext_blocks").alias("blocks")).alias("ccs-ext-spec"),
        )
    )
    body = F.concat_ws(",", gallery, sections, description, spec_keys)
    return table.select("prodid", F.concat(F.lit("{"), body, F.lit("}")).alias("document"))


def section_coverage(products: DataFrame, sections: Sections) -> DataFrame:
    """Per product: the number of entries in each section and whether a description exists.

    ``sections`` must hold the snippets of every media type.

    Sizes are taken right after each section's aggregation, so the joins to the products
    carry integers rather than the nested arrays.
    """
    parts = [
        sections.gallery.select("prodid", F.size("images").alias("images")),
        sections.snippets.select("prodid", F.size("mkt_lines").alias("marketing_lines"), *(
            F.size(name).alias(name) for name in ("box_lines", "features", "selling_points"))),
        sections.description.select("prodid", F.lit(True).alias("has_description")),
        sections.main.select("prodid", F.size("items").alias("main_items")),
        sections.extended.select("prodid", F.size("blocks").alias("ext_blocks")),
    ]
    table = products.select("prodid")
    for part in parts:
        table = table.join(part, "prodid", "left")
    counts = ["images", "marketing_lines", "box_lines", "features", "selling_points"]
    return table.select(
        "prodid",
        *[F.greatest(F.col(c), F.lit(0)).cast("int").alias(c) for c in counts],
        F.coalesce(F.col("has_description"), F.lit(False)).alias("has_description"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ["main_items", "ext_blocks"]],
    )


def document_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products whose document differs between two document tables: (prodid, change).

    change is 'added' (only in ``after``), 'removed' (only in ``before``) or 'changed'
    (different document text); identical documents are left out. One shuffle join on
    prodid, of SHA-256 digests: documents are compared as written, to the byte, but not moved.
    """
    b = before.select("prodid", F.unhex(F.sha2("document", 256)).alias("old"))
    a = after.select("prodid", F.unhex(F.sha2("document", 256)).alias("new"))
    joined = b.join(a, "prodid", "full_outer")
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.col("old") != F.col("new"), F.lit("changed"))
    )
    return joined.select("prodid", change.alias("change")).where(F.col("change").isNotNull())
