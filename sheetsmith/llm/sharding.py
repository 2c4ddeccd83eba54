"""Sharding by a hierarchical weighted hash tree.

Shards hang below racks and racks below regions. A key descends the tree: at each node every
child draws a hash of the key and its own name, scaled by its weight, and the best draw wins.
A child that is added or gains weight can only win keys, and no other pair of children changes
places, so keys move only into the subtree whose weight grew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetsmith.session import Scratch, materialize


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: where it stands, and its share of the keys."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def tree(shards: int, per_rack: int = 2, racks: int = 5) -> list[Shard]:
    """``shards`` equal shards in racks of ``per_rack`` and regions of ``racks`` racks."""
    return [Shard(f"region-{k // (per_rack * racks)}", f"rack-{k // per_rack}", k) for k in range(shards)]


def with_region(shards: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own, so that keys move only into it."""
    k = max(s.shard for s in shards) + 1
    return [*shards, Shard(f"region-of-{k}", f"rack-of-{k}", k, weight)]


def shard_of(key: str | Column, shards: list[Shard]) -> Column:
    """The shard of a key. A null key has a shard as well, the same for all null keys.

    A shard of weight 0 takes no keys; one shard at least needs a weight above 0.
    """
    shards = [s for s in shards if s.weight > 0]
    if not shards:
        raise ValueError("no shard has a weight above 0")
    key = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit("\x00null"))
    children: dict[str, dict[str, float]] = {}
    for s in shards:
        path = ["", s.region, f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.shard}"]
        for parent, child in zip(path, path[1:]):
            level = children.setdefault(parent, {})
            level[child] = level.get(child, 0.0) + s.weight

    def nodes(level: dict[str, float]) -> Column:
        return F.array(*(F.struct(F.lit(name).alias("name"), F.lit(float(w)).alias("weight")) for name, w in level.items()))

    table = F.create_map(*(x for parent, level in children.items() for x in (F.lit(parent), nodes(level))))

    def descend(parent: Column) -> Column:
        def draw(child: Column) -> Column:
            # Uniform over (0, 1): the upper 53 bits of a hash.
            uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
            return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

        return F.array_min(F.transform(table[parent], draw))["name"]

    path = descend(descend(descend(F.lit(""))))
    return F.element_at(F.split(path, "/"), -1).cast("int")


def assign_shards(docs: DataFrame, shards: list[Shard], scratch: Scratch, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place in its shard, from 0 without gaps.

    Rows that repeat an id go to one shard and get a slot each. Rows are numbered within each
    stretch of the table, and the sizes of the stretches before are added, so that no task gets
    a whole shard. Columns named ``shard`` or ``slot`` are replaced. Select narrow columns
    first: the rows are written to ``scratch``, which the caller clears.
    """
    placed = materialize(
        docs.drop("shard", "slot").withColumns({
            "shard": shard_of(id_col, shards), "_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}),
        scratch.path("placed"),
    )
    sizes = placed.groupBy("shard", "_part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_place")) - 1
    return placed.withColumn("_within", within).join(offsets, ["shard", "_part"]).withColumn(
        "slot", F.col("_within") + F.col("_offset")).drop("_within", "_offset", "_part", "_place")
