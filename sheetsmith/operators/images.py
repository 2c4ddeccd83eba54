"""Image renditions: attribute pivot, widest renditions, thumbnails and the gallery.

An image (``imageid``) has several renditions (content items of media type 15), each with
width, height and weight attributes stored as entity-attribute-value rows. The gallery
shows, per product, every image's widest rendition with its 200 and 75 pixel URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetsmith.functions.columns import asc, collect_sorted, desc, int_text
from sheetsmith.operators.relational import (
    filter_media,
    groupwise_max,
    max_per_group,
    pivot_attributes,
)

# Attribute ids of the image metadata, and the column each becomes.
WIDTH, HEIGHT, WEIGHT, IMAGE_ID = 3, 4, 7, 8
INTEGER_ATTRIBUTES = {WIDTH: "width", HEIGHT: "height", WEIGHT: "weight"}
IMAGE_MEDIA_TYPE = 15
# Thumbnail widths of a gallery entry: the 200 pixel and the 75 pixel rendition.
SMALL_WIDTH, TINY_WIDTH = 200, 75

RENDITION_COLUMNS = ["prodid", "contentguid", "url", "width", "height", "weight", "imageid"]


def resolve_attributes(content_meta: DataFrame, meta_values: DataFrame, attrs) -> DataFrame:
    """Attribute rows of the given ids with their value texts (unresolved ids drop)."""
    rows = content_meta.where(F.col("metaatrid").isin(list(attrs)))
    return rows.join(meta_values, "metavalueid", "inner").select(
        "contentguid", "metaatrid", F.col("metavaluename").alias("value")
    )


def pivot_image_attributes(content_meta: DataFrame, meta_values: DataFrame) -> DataFrame:
    """One wide row per rendition and combination of its width, height, weight and image id.

    Width, height and weight are read as integers (other texts drop out) and the image id
    is kept as text; a rendition missing any of the four yields no row. The vocabulary
    join is broadcast while the vocabulary is small; otherwise adaptive execution splits
    the partitions of hot value ids (one value id may stand for a tenth of all rows).
    """
    columns = {attr: (name, int_text) for attr, name in INTEGER_ATTRIBUTES.items()}
    columns[IMAGE_ID] = ("imageid", None)
    return pivot_attributes(
        content_meta, meta_values, "contentguid", "metaatrid", "metavalueid", "metavaluename", columns
    )


def image_attribute_rejects(content_meta: DataFrame, meta_values: DataFrame) -> DataFrame:
    """Resolved width, height and weight values that are not integer texts (distinct).

    A value without a text is one of them: it drops its rendition as well.
    """
    resolved = resolve_attributes(content_meta, meta_values, list(INTEGER_ATTRIBUTES))
    return resolved.where(int_text("value").isNull()).distinct()


def listed_renditions(digital_content: DataFrame, renditions: DataFrame) -> DataFrame:
    """Renditions with the URL of their listing row."""
    images = filter_media(digital_content, [IMAGE_MEDIA_TYPE]).select("contentguid", "url")
    return renditions.join(images, "contentguid", "inner")


def product_image_renditions(content_links: DataFrame, listed: DataFrame) -> DataFrame:
    """Listed renditions attached to products: URL, integer size, weight and image id.

    ``listed`` should be a stored table: adaptive execution splits the links of a content
    id shared by very many products only if both sides of the join come straight from a
    shuffle.
    """
    linked = content_links.select("prodid", "contentguid").join(listed, "contentguid", "inner")
    return linked.select(*RENDITION_COLUMNS)


def max_width_per_image(renditions: DataFrame) -> DataFrame:
    """The largest rendition width of each image of each product."""
    return max_per_group(renditions, ["prodid", "imageid"], "width", "max_width")


def widest_renditions(renditions: DataFrame) -> DataFrame:
    """The renditions at their image's largest width, ties and repeats kept."""
    return groupwise_max(renditions, ["prodid", "imageid"], "width")


def image_thumbnails(renditions: DataFrame) -> DataFrame:
    """Each image's widest rendition paired with its 200 and 75 pixel renditions.

    An image lacking either thumbnail gives no row; several of them multiply rows. The
    renditions of an image, a handful of sizes, are gathered once and sorted out in place.
    """
    key = ["prodid", "imageid"]
    gathered = renditions.dropna(subset=key).groupBy(*key).agg(
        F.max("width").alias("widest"), F.collect_list(F.struct("width", "height", "weight", "url")).alias("all"))

    def wide(width: Column | int) -> Column:
        return F.explode(F.filter("all", lambda r: r["width"] == width))

    paired = gathered.select(*key, "all", wide(F.col("widest")).alias("full")).select(*key, "all", "full", wide(SMALL_WIDTH).alias("small")).select(
        *key, "full", "small", wide(TINY_WIDTH).alias("tiny"))
    return paired.select(
        *key, "full.weight", F.col("full.url").alias("full"), F.col("full.width").alias("w"), F.col("full.height").alias("h"),
        F.col("small.url").alias("s200"), F.col("tiny.url").alias("p75"))


IMAGE_FIELDS = ["full", "w", "h", "s200", "p75"]


def image_gallery(thumbnails: DataFrame) -> DataFrame:
    """Each product's gallery: weight and width descending, then image id and URLs."""
    order = [desc("weight"), desc("w"), asc("imageid"), asc("full"), asc("s200"), asc("p75")]
    image = F.struct(*[F.col(c) for c in IMAGE_FIELDS])
    return thumbnails.groupBy("prodid").agg(collect_sorted(order, image).alias("images"))


def standard_image(gallery: DataFrame) -> DataFrame:
    """The first entry of each product's gallery, as columns."""
    first = F.get(F.col("images"), 0)
    return gallery.select("prodid", *[first[c].alias(c) for c in IMAGE_FIELDS])


def listed_images(digital_content: DataFrame, content_meta: DataFrame, meta_values: DataFrame) -> DataFrame:
    """The image ids of every listed rendition, whatever other attributes it has."""
    ids = resolve_attributes(content_meta, meta_values, [IMAGE_ID]).where(F.col("value").isNotNull())
    return listed_renditions(digital_content, ids.select("contentguid", F.col("value").alias("imageid"))).drop("url")


def rendition_coverage(content_links: DataFrame, images: DataFrame, renditions: DataFrame) -> DataFrame:
    """Per product: how many of its images have a rendition of each kind and reach the gallery.

    ``images`` are all listed images (a stored table, as in :func:`product_image_renditions`)
    and ``renditions`` the products' complete renditions. ``gallery_share`` is the share of
    images with both thumbnails. Rows without a product or image id are left out.
    """
    key = ["prodid", "imageid"]
    known = content_links.join(images, "contentguid").select(*key, F.lit(None).cast("int").alias("width"))

    def some(found: Column, name: str) -> Column:
        return F.max(F.coalesce(found, F.lit(False)).cast("int")).alias(name)

    width = F.col("width")
    flags = known.unionByName(renditions.select(*key, "width")).dropna(subset=key).groupBy(key).agg(
        some(width.isNotNull(), "widest"), some(width == SMALL_WIDTH, "200"), some(width == TINY_WIDTH, "75"))
    counts = [F.sum(value).alias(f"{word}_{name}") for name in ("widest", "200", "75")
              for word, value in (("with", F.col(name)), ("without", 1 - F.col(name)))]
    counted = flags.groupBy("prodid").agg(
        F.count(F.lit(1)).alias("images"), *counts, F.sum(F.col("200") * F.col("75")).alias("in_gallery"))
    return counted.withColumn("gallery_share", F.col("in_gallery") / F.col("images"))


def dropped_gallery_images(renditions: DataFrame) -> DataFrame:
    """Images with renditions that never reach the gallery for want of a thumbnail.

    An image reaches the gallery exactly when it has both a 75 and a 200 pixel rendition
    (its widest rendition always exists), so one aggregation finds the others.
    """
    flags = renditions.groupBy("prodid", "imageid").agg(
        F.max((F.col("width") == TINY_WIDTH).cast("int")).alias("t"),
        F.max((F.col("width") == SMALL_WIDTH).cast("int")).alias("s"),
    )
    out = flags.select(
        "prodid", "imageid", (F.col("t") == 1).alias("has_75"), (F.col("s") == 1).alias("has_200")
    )
    return out.where(~(F.col("has_75") & F.col("has_200")))
