"""A Merkle manifest of a dataset: one digest for all documents, and a short proof for each.

Every document is a leaf. The leaves of a group, in the order of their ids, form a tree in which
eight neighbours at a time become their common digest; the trees' tops, in the order of the
groups, form one more tree with the root. Whoever knows the root can check a single document
with the digests of its siblings on the way up.

The place of a leaf is its id's rank in its group, and no leaves are sorted to find it. The ids of
a group are kept as a bitmap of 64-bit words, of which only those with a bit set are stored. A
directory tells how many bits are set before each word; the rest is a popcount within the word.
The directory is summed over ever wider ranges of ids, so that no task has to go through all words
of a large group. Then each level of a tree is one aggregation into keyed slots, an eighth as large as
the one below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetsmith.session import Scratch, materialize

WIDTH = 8
WORD = 6  # 2**6 ids share a word of the bitmap
WIDER = 16  # each range of the directory spans 2**16 of the next narrower ones
PROOF = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """The lower-case hexadecimal SHA-256 of texts, one behind the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(columns: list[str]) -> Column:
    """The digest of a row: each value with its length in bytes, or a dash for null."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(field, columns))


def fold(start: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings, level by level."""
    return F.aggregate(proof, start, lambda found, at: digest(at["before"], found, at["after"]))


def proof_digest(proof: str) -> Column:
    """One digest for all siblings of a proof, from left to right and from the leaf up."""
    return digest(F.array_join(F.transform(proof, lambda at: F.concat(at["before"], at["after"])), ""))


def directory(ids: DataFrame, scratch: Scratch) -> DataFrame:
    """The bitmap of each group's ids: ``group, word, bits, before``.

    ``word`` is the id without its last six bits, ``before`` the number of ids in earlier words.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("id").bitwiseAND(F.lit(63)).cast("int"))
    words = materialize(ids.groupBy("group", F.shiftright("id", WORD).alias("word")).agg(F.bit_or(bit).alias("bits")), scratch.path("words"))
    levels = [words.select("group", F.col("word").alias("range"), F.bit_count("bits").cast("bigint").alias("n"))]
    while WORD + WIDER * len(levels) < 64:
        levels.append(levels[-1].groupBy("group", F.shiftright("range", WIDER).alias("range")).agg(F.sum("n").alias("n")))

    def earlier(*keys: str) -> Column:
        """The ids in earlier ranges of those that share ``keys``."""
        return F.coalesce(F.sum("n").over(Window.partitionBy("group", *keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    found = levels[-1].select("group", "range", earlier().alias("before"))
    for level in reversed(levels[:-1]):
        near = level.withColumn("wider", F.shiftright("range", WIDER)).withColumn("near", earlier("wider"))
        far = found.select("group", F.col("range").alias("wider"), F.col("before").alias("far"))
        found = near.join(far, ["group", "wider"]).select("group", "range", (F.col("near") + F.col("far")).alias("before"))
    return words.join(found.withColumnRenamed("range", "word"), ["group", "word"])


def _rank() -> Column:
    """How many ids of the group are less than ``id``, in a row with its word of the directory."""
    from_here = F.call_function("shiftleft", F.lit(-1).cast("bigint"), F.col("id").bitwiseAND(F.lit(63)).cast("int"))
    return F.col("before") + F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(from_here)))


def _siblings(slots: str, place: str) -> Column:
    """The digests beside a place of a run, as one step of a proof."""
    at = (F.col(place) % WIDTH).cast("int")
    before, after = F.slice(slots, F.lit(1), at), F.slice(slots, at + 2, F.lit(WIDTH))
    return F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))


def _no_proof() -> Column:
    return F.array().cast(PROOF)


def _tree(nodes: DataFrame, largest: int, scratch: Scratch) -> DataFrame:
    """``group, run, slots, proof, top`` for each run of eight neighbours among ``nodes``.

    ``nodes`` has ``group, place, size, hash``; ``size`` counts the nodes of the group, at most
    ``largest``. ``slots`` are the digests of the run, and ``proof`` leads from theirs to ``top``.
    """
    place = F.col("place")
    slots = F.array_compact(F.array(*(F.min(F.when(place % WIDTH == k, F.col("hash"))) for k in range(WIDTH))))
    runs = nodes.groupBy("group", "size", F.shiftright(place, 3).alias("run")).agg(slots.alias("slots"))
    # A group's last node stays as it is while larger groups go on.
    joint = F.when(F.col("size") == 1, F.col("slots")[0]).otherwise(digest(F.array_join("slots", "")))
    runs = materialize(runs.withColumn("hash", joint), scratch.path("runs"))
    if largest <= WIDTH:
        return runs.select("group", "run", "slots", _no_proof().alias("proof"), F.col("hash").alias("top"))
    size = F.shiftright(F.col("size") + (WIDTH - 1), 3)
    above = _tree(runs.select("group", F.col("run").alias("place"), size.alias("size"), "hash"), -(-largest // WIDTH), scratch)
    above = above.select("group", F.col("run").alias("higher"), F.col("slots").alias("beside"), F.col("proof").alias("further"), "top")
    step = F.when(size > 1, _siblings("beside", "run")).otherwise(_no_proof())
    return runs.withColumn("higher", F.shiftright("run", 3)).join(above, ["group", "higher"]).select(
        "group", "run", "slots", F.concat(step, "further").alias("proof"), "top")


@dataclass
class Manifest:
    """The stored tables of a manifest: the leaves, and what the leaves of a run share."""

    columns: list[str]
    id_col: str
    group_col: str
    leaves: DataFrame  # group, id, leaf, place, size
    runs: DataFrame  # group, run, slots, proof, subroot, root


def _leaves(docs: DataFrame, columns: list[str], id_col: str, group_col: str) -> DataFrame:
    """``group, id, leaf``; the group is a text that is never null and sorts as the value does, null first."""
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    return docs.select(group.alias("group"), F.col(id_col).cast("bigint").alias("id"), leaf(columns).alias("leaf"))


def build_manifest(docs: DataFrame, columns: list[str], scratch: Scratch, id_col: str = "doc_id", group_col: str = "lang") -> Manifest:
    """The manifest of ``docs`` over the values of ``columns``, in this order.

    ``id_col`` holds integers. A null group is one like any other. A row without an id has no
    place in the manifest; of rows that repeat an id in a group, only the one with the least
    digest has. There is one row for each group in a single task, so groups are to be few, as
    languages are. The tables live in ``scratch``.
    """
    # Partitioned by word of the bitmap, as both the bitmap and the search for places need them.
    leaves = _leaves(docs, columns, id_col, group_col).where("id is not null").withColumn("word", F.shiftright("id", WORD))
    leaves = materialize(leaves.repartition("group", "word").groupBy("group", "word", "id").agg(F.min("leaf").alias("leaf")), scratch.path("leaves"))
    bitmap = materialize(directory(leaves, scratch), scratch.path("directory"))
    sizes = bitmap.groupBy("group").agg(F.sum(F.bit_count("bits")).alias("size"))
    places = leaves.join(bitmap, ["group", "word"]).select("group", "id", "leaf", _rank().alias("place"))
    places = materialize(places.join(sizes, "group"), scratch.path("places"))
    trees = _tree(places.withColumnRenamed("leaf", "hash"), places.agg(F.max("size")).first()[0] or 0, scratch)
    trees = materialize(trees, scratch.path("trees"))

    tops = trees.where("run = 0").select(
        F.col("group").alias("of"), F.col("top").alias("hash"), F.lit("").alias("group"),
        (F.row_number().over(Window.orderBy("group")) - 1).cast("bigint").alias("place"), F.count("*").over(Window.partitionBy()).alias("size"))
    tops = materialize(tops, scratch.path("tops"))
    forest = _tree(tops.drop("of"), tops.count(), scratch).select("run", F.col("slots").alias("beside"), F.col("proof").alias("further"), F.col("top").alias("root"))
    step = F.when(F.col("size") > 1, _siblings("beside", "place")).otherwise(_no_proof())
    upper = tops.withColumn("run", F.shiftright("place", 3)).join(forest, "run").select(F.col("of").alias("group"), F.concat(step, "further").alias("upper"), "root")
    runs = trees.join(upper, "group").select("group", "run", "slots", F.concat("proof", "upper").alias("proof"), F.col("top").alias("subroot"), "root")
    return Manifest(columns, id_col, group_col, places, runs)


def verify(copies: DataFrame, manifest: Manifest) -> DataFrame:
    """Check rows that should equal those of the manifest: one result for each row of ``copies``.

    Returns ``id, leaf, subroot, root, proof, folded_root, verified``: the manifest's digests for
    that id and group, the siblings on the way up, and the root that follows from the copy with
    them. A row whose id or group the manifest lacks has nulls there and is not verified.
    """
    found = _leaves(copies, manifest.columns, manifest.id_col, manifest.group_col).withColumnRenamed("leaf", "copy")
    found = found.join(manifest.leaves, ["group", "id"], "left").withColumn("run", F.shiftright("place", 3))
    found = found.join(manifest.runs, ["group", "run"], "left")
    step = F.when(F.col("size") > 1, _siblings("slots", "place")).otherwise(_no_proof())
    proved = found.select("id", "copy", "leaf", "subroot", "root", F.when(F.col("root").isNotNull(), F.concat(step, "proof")).alias("proof"))
    folded = proved.withColumn("folded_root", fold(F.col("copy"), F.col("proof")))
    return folded.select("id", "leaf", "subroot", "root", "proof", "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
