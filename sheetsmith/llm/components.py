"""Connected components of a link table, by a distributed union-find.

Every node points to a parent. A round hooks the parents of linked nodes onto the smaller
grandparent (union) and lets each node skip to its grandparent (find with path halving), until
nothing changes; the number of rounds grows with the logarithm of the longest chain. Rounds
are written to the shared folder, so joins read stored tables: adaptive execution can then
split the partition of a node that has very many links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetsmith.session import Scratch, materialize


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the smallest id reachable.

    Links need no order and may repeat; links with a null end are ignored. An empty table
    gives an empty result.
    """
    def offers_of(*pairs: tuple[str, str]) -> Column:
        """One row ``node, to`` for each pair of columns."""
        return F.inline(F.array(*(F.struct(F.col(node).alias("node"), F.col(to).alias("to")) for node, to in pairs)))

    # A link is stored and joined once and serves both of its ends.
    links = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = materialize(links, scratch.path("links"))
    roots = materialize(
        links.select(offers_of(("a", "b"), ("b", "a"))).groupBy("node").agg(F.min("to").alias("least"))
        .select("node", F.least("node", "least").alias("parent")),
        scratch.path("roots"),
    )
    while True:
        higher = roots.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        grand = materialize(roots.join(higher, "parent").select("node", "parent", "grand"), scratch.path("grand"))
        near = links.join(grand.toDF("b", "parent_b", "grand_b"), "b")
        hooks = near.join(grand.toDF("a", "parent_a", "grand_a"), "a")
        offers = (
            hooks.select(offers_of(("a", "grand_b"), ("parent_a", "grand_b"), ("b", "grand_a"), ("parent_b", "grand_a")))
            .union(grand.select("node", "grand"))
            .groupBy("node").agg(F.min("to").alias("to"))
        )
        after = materialize(
            grand.join(offers, "node").select("node", F.least("grand", "to").alias("parent"), F.col("parent").alias("was")),
            scratch.path("roots"),
        )
        changed = not after.where("parent != was").isEmpty()
        roots = after.select("node", "parent")
        if not changed:
            return roots.withColumnRenamed("parent", "root")
