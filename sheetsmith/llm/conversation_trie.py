"""A prefix trie of conversations: what they share from their first turn on.

A node is a distinct run of first turns; its members are the conversations that begin with it.
Conversations with equal turns collapse into one weighted sequence before anything is counted, so
the work grows with distinct sequences and not with copies. Sequences that merely begin others
are found by an anti-join; the rest are the leaves.

A node is known by a 128-bit fingerprint, the exclusive or of one hash for each turn and its
place. It can be summed up in any order, so even a conversation with very many turns is spread over
tasks: its turns are cut into blocks, and each block needs just the totals of those before.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetsmith.llm.columns import word_count
from sheetsmith.session import Scratch, materialize

BLOCK = 4096  # turns
NODE = ["depth", "print_a", "print_b"]


def _running(rows: DataFrame, key: str, block: Column, order: list[Column], **totals: tuple) -> DataFrame:
    """``rows`` with running totals over each ``key``, this row included.

    ``totals`` maps a new column to an aggregate function, the column it takes, and a function that
    joins two results. Blocks ascend in the given order of the rows.
    """
    rows = rows.withColumn("block", block)
    sums = rows.groupBy(key, "block").agg(*(take(column).alias(name) for name, (take, column, _) in totals.items()))
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(key, "block", *(F.coalesce(take(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name, (take, _, _) in totals.items()))
    within = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(sums, [key, "block"])
    return joined.select(*(c for c in rows.columns if c != "block"), *(
        join(take(column).over(within), F.col(f"{name}_before")).alias(name) for name, (take, column, join) in totals.items()))


def _plus(a: Column, b: Column) -> Column:
    return a + b


def place_turns(turns: DataFrame, scratch: Scratch, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of each conversation, numbered from 1: ``conv_id, place, role, text``.

    They are ordered by ``turn_col``, null first; ties by role, then text. A null role or text is
    empty, and repeated rows are turns of their own. Rows without a conversation are left out.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"), F.lit(1).cast("bigint").alias("one"))
    # A long conversation spans several ranges; each is a block of its turns.
    rows = materialize(rows.repartitionByRange("conv_id", F.asc_nulls_first("turn")).withColumn("range", F.spark_partition_id()), scratch.path("ranges"))
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    return _running(rows, "conv_id", F.col("range"), order, place=(F.sum, "one", _plus)).select("conv_id", "place", "role", "text")


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows ``depth, print_a, print_b, conv_id`` to comma-joined lists of up to 1,000 ids."""
    for batch in batches:
        ids, rows, texts = batch.column(3).to_pylist(), [], []
        keys = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
        first = 0
        for k in range(1, len(ids) + 1):
            if k == len(ids) or keys[k] != keys[first] or k - first == 1000:
                rows.append(first)
                texts.append(",".join(map(str, ids[first:k])))
                first = k
        yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows, pa.int64())).columns, pa.array(texts, pa.string())], [*NODE, "conv_id", "ids"])


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted lists of ids to one SHA-256 for each node, of all its lists joined by commas."""
    kind = pa.schema([(name, pa.int64()) for name in NODE] + [("ends_sha256", pa.string())])
    node, found = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2, 4))):
            if key == node:
                found.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, found.hexdigest()))
            node, found = key, sha256(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(kind.names, row)) for row in done], kind)
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip(kind.names, (*node, found.hexdigest())))], kind)


def end_lists(ends: DataFrame) -> DataFrame:
    """``depth, print_a, print_b, ends_sha256`` from the last node of each conversation.

    The digest is over the ascending ids. They are joined in ranges, so however many conversations
    are equal, a task only ever holds a batch of them.
    """
    ids = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    lists = ids.mapInArrow(_id_lists, "depth bigint, print_a bigint, print_b bigint, conv_id bigint, ids string")
    return lists.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        _list_digests, "depth bigint, print_a bigint, print_b bigint, ends_sha256 string")


def conversation_trie(turns: DataFrame, scratch: Scratch, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """One row for each distinct run of first turns, and one for the empty root.

    Returns ``conv_id`` (the smallest member), ``depth`` (turns), ``parent_conv_id`` (the smallest
    member one turn up; null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children in the subtree), ``saved_words`` (words that the subtree's members
    share: those of each node's last turn, for all members but one) and ``ends_sha256`` (digest of
    the comma-joined ids that end here, ascending).

    Turns are ordered as by :func:`place_turns`, which takes the same ``columns``. ``conversations``
    may name more ids in a column ``conv_id``; those without turns are members of the root. An
    empty table gives an empty result.
    """
    turn = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    placed = place_turns(turns, scratch, **columns).select("conv_id", F.col("place").alias("depth"), turn.alias("turn"), word_count("text").alias("words"))
    placed = placed.select("conv_id", "depth", "words", F.xxhash64("depth", "turn").alias("hash_a"), F.xxhash64("turn", "depth").alias("hash_b"))
    xor = Column.bitwiseXOR
    paths = _running(materialize(placed, scratch.path("turns")), "conv_id", F.floor(F.col("depth") / BLOCK), [F.col("depth")],
                     print_a=(F.bit_xor, "hash_a", xor), print_b=(F.bit_xor, "hash_b", xor))
    paths = materialize(paths.select("conv_id", *NODE, xor(F.col("print_a"), F.col("hash_a")).alias("up_a"),
                                     xor(F.col("print_b"), F.col("hash_b")).alias("up_b"), "words"), scratch.path("paths"))

    ends = paths.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("end"))
    if conversations is not None:
        ends = conversations.select(F.col("conv_id").cast("bigint")).where("conv_id is not null").distinct().join(ends, "conv_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    ends = materialize(ends.select("conv_id", *(F.coalesce(F.col("end")[name], zero).alias(name) for name in NODE)), scratch.path("ends"))
    sequences = materialize(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), scratch.path("sequences"))

    # The turns of one conversation of each sequence, and the root.
    weights = sequences.select("conv_id", "weight", F.col("depth").alias("length"))
    root = weights.select("conv_id", *(zero.alias(name) for name in (*NODE, "up_a", "up_b", "words")), "weight", "length")
    prefixes = materialize(paths.join(weights, "conv_id").unionByName(root), scratch.path("prefixes"))
    continued = prefixes.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = prefixes.join(leaves, "conv_id", "left").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        *(F.max(name).alias(name) for name in ("words", "up_a", "up_b")))
    nodes = materialize(nodes.withColumn("saves", (F.col("n_convs") - 1) * F.col("words")), scratch.path("nodes"))

    # Each node counts for the one sequence whose conversation names it. These nodes are the lower end of
    # that sequence, so a subtree saves what the sequences through its top save in all, but for the
    # top's own sequence, of which only the part from the top down counts.
    below = _running(nodes, "conv_id", -F.floor(F.col("depth") / BLOCK), [F.desc("depth")], below=(F.sum, "saves", _plus))
    totals = materialize(nodes.groupBy("conv_id").agg(F.sum("saves").alias("total")).where("total > 0"), scratch.path("totals"))
    through = prefixes.select("conv_id", *NODE).join(totals, "conv_id").groupBy(*NODE).agg(F.sum("total").alias("through"))
    saved = F.col("below") + F.coalesce("through", zero) - F.coalesce("total", zero)
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("print_a"), F.col("up_b").alias("print_b")).agg(
        F.count("*").alias("n_children"))
    found = below.join(totals, "conv_id", "left").join(through, NODE, "left").join(children, NODE, "left").join(end_lists(ends), NODE, "left").select(
        "conv_id", *NODE, (F.col("depth") - 1).alias("up"), "up_a", "up_b", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
        saved.alias("saved_words"), F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
    found = materialize(found, scratch.path("found"))
    # Both sides are stored, so adaptive execution can split a parent with very many children.
    parents = nodes.select(F.col("depth").alias("up"), F.col("print_a").alias("up_a"), F.col("print_b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return found.join(parents, ["up", "up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_sha256")
