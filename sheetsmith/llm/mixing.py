"""Mixing sources to target weights, with budgets met by hash thresholds.

Sources share a budget of words by weight. A source's budget is a number of whole passes over
its documents and a part of one more. Which documents the last part takes is settled by a
threshold on a hash of their ids: all below it are taken once more. So a larger budget takes
all that a smaller one takes, reruns agree, and no table is sorted.

The threshold comes from histograms. Words are summed by source and hash bucket, and running
sums over a source's buckets tell in which one the budget ends. Only the documents of that
bucket are summed anew, by the next bits of the hash, until it holds no more than one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetsmith.llm.columns import word_count
from sheetsmith.session import Scratch, materialize

DIGIT = 12  # bits of the hash that one histogram tells apart
DIGITS = 5


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """``sizes(source, weight, source_size)`` with the ``target`` of every source.

    All targets together are ``share`` times all sizes. They are in proportion to the weights,
    but for sources that would exceed ``most`` times their size: those stop there, and the
    others share what is left. One row per source is all that this handles.
    """
    cap = F.col("source_size") * F.lit(float(most))
    # Sources stop in the order of this quotient. The first that doesn't has the highest level of those
    # that don't, and settles the words per weight of them all.
    order = Window.orderBy(cap / F.col("weight"), "source")
    before, on = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    level = (F.col("budget") - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(on)
    levels = sizes.withColumn("budget", F.sum("source_size").over(everywhere) * F.lit(float(share))).where("weight > 0").withColumn("cap", cap).withColumn("level", level)
    shared = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everywhere)
    target = F.least("cap", F.coalesce(shared * F.col("weight"), "cap"))
    return levels.select("source", "source_size", target.alias("target"))


def _thresholds(docs: DataFrame, budgets: DataFrame, scratch: Scratch) -> DataFrame:
    """``(source, below)``: the documents whose ``draw`` is less fill each source's ``budget`` best.

    ``docs`` has ``source, draw, size``; ``budgets`` has ``source, budget``. The document at the
    end of a budget is taken if that brings the sum closer to it.
    """
    found = []
    open_ends = budgets.select("source", "budget", F.lit(0).cast("bigint").alias("prefix"))
    for digit in range(DIGITS):
        left = DIGIT * (DIGITS - 1 - digit)
        ends = open_ends.select(F.col("source").alias("of"), "budget", "prefix")
        inside = docs.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("draw", left + DIGIT) == F.col("prefix")))
        histogram = inside.groupBy("source", "budget", F.shiftright("draw", left).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("draw").alias("first"), F.max("draw").alias("last"))
        running = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        ended = histogram.withColumn("after", running).where(F.col("after") > F.col("budget")).groupBy("source").agg(
            F.min_by(F.struct("budget", "bucket", "size", "after", "first", "last"), "bucket").alias("end")).select("source", "end.*")
        rest = F.col("budget") - (F.col("after") - F.col("size"))
        ended = materialize(ended.select("source", rest.alias("budget"), F.col("bucket").alias("prefix"), "size", "first", "last"), scratch.path("ends"))
        whole = F.col("first") == F.col("last")
        found.append(ended.where(whole).select("source", F.when(F.col("budget") * 2 > F.col("size"), F.col("last") + 1).otherwise(F.col("first")).alias("below")))
        open_ends = ended.where(~whole)
        if open_ends.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(docs: DataFrame, weights: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", share: float = 1.5, most: float = 2) -> DataFrame:
    """How often a mix takes each document: ``id, size, source_size, target, times``.

    ``weights`` has one row ``source, weight`` for each source; a null source is one like any
    other. Together the sources give ``share`` times the words of all documents, divided by
    weight, but none gives more than ``most`` times its own (see :func:`source_targets`).
    ``size`` is the number of words, none for a null text, and ``times`` a whole number of at
    most ``most`` rounded up. Each source comes as close to its target as whole documents
    allow: within half the document at its threshold. A source without a weight, or with
    weight 0, has target 0. Rows that repeat an id, also a null one, are taken together.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - DIGIT * DIGITS)
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), draw.alias("draw")), scratch.path("sizes"))
    weights = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).join(weights, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", F.coalesce("weight", F.lit(0.0)).alias("weight"), "source_size")
    totals = materialize(totals, scratch.path("totals"))
    targets = totals.join(source_targets(totals, share, most).select(F.col("source").alias("of"), "target"), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = materialize(targets.withColumn("passes", passes), scratch.path("targets"))
    budgets = targets.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"))
    thresholds = _thresholds(sized, budgets, scratch).select(F.col("source").alias("with"), "below")
    plan = targets.join(thresholds, F.col("source").eqNullSafe(F.col("with")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "passes", F.coalesce("below", F.lit(0)).alias("below"))
    plan = materialize(plan, scratch.path("plan"))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "size", "source_size", "target", (F.col("passes") + (F.col("draw") < F.col("below")).cast("int")).alias("times"))
