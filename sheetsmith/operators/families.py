"""Product families: products that share pictures, directly or through other products.

Members that share a hub (here products and pictures) are joined in passes. In each pass every
member moves to the smallest member it meets at one of its hubs, and on to where that one moved.
Members that moved together are one from then on, so the links shrink with every pass. A hub is
never turned into pairs of its members, however many it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetsmith.operators.relational import filter_media
from sheetsmith.session import Scratch, materialize

PICTURE = 15


def connected_groups(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(member, group)`` for links ``(member, hub)``; group is the smallest member of the group.

    Members that share no hub have no row. Links may repeat; those with a null end connect
    nothing. Intermediate tables go to ``scratch``, which must outlive the result.
    """
    links = materialize(links.dropna().distinct(), scratch.path("links"))
    groups = None
    while True:
        lowest = links.groupBy("hub").agg(F.min("member").alias("low"), F.max("member").alias("high")).where("low < high")
        links = materialize(links.join(lowest.select("hub", "low"), "hub"), scratch.path("shared"))
        moves = materialize(links.groupBy("member").agg(F.min("low").alias("to")), scratch.path("moves"))
        if moves.isEmpty():
            return moves.toDF("member", "group") if groups is None else groups
        while True:
            onward = moves.toDF("to", "onward")
            further = materialize(moves.join(onward, "to").select("member", F.col("onward").alias("to"), (F.col("onward") < F.col("to")).alias("moved")), scratch.path("moves"))
            moves = further.select("member", "to")
            if further.where("moved").isEmpty():
                break
        links = materialize(links.join(moves, "member").select(F.col("to").alias("member"), "hub").distinct(), scratch.path("links"))
        if groups is None:
            groups = moves.toDF("member", "group")
        else:
            moved = groups.join(moves.toDF("group", "to"), "group", "left")
            groups = materialize(moved.select("member", F.coalesce("to", "group").alias("group")), scratch.path("groups"))


def product_families(products: DataFrame, content_links: DataFrame, digital_content: DataFrame, scratch: Scratch) -> DataFrame:
    """``(prodid, family, products)``: each product's family and how many products it has.

    ``products`` holds every product id once. A family is named by its smallest product id;
    a product that shares no picture is a family of its own. Only content listed as a picture
    connects products.
    """
    pictures = filter_media(digital_content, [PICTURE]).select("contentguid")
    shown = content_links.join(pictures, "contentguid", "left_semi").select(F.col("prodid").alias("member"), F.col("contentguid").alias("hub"))
    groups = connected_groups(shown, scratch).withColumnRenamed("member", "prodid")
    placed = materialize(
        products.join(groups, "prodid", "left").select("prodid", F.coalesce("group", "prodid").alias("family")), scratch.path("families"))
    return placed.join(placed.groupBy("family").agg(F.count("*").alias("products")), "family").select("prodid", "family", "products")
