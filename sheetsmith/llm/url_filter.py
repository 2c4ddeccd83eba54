"""URL rules applied by a sort-merge range join.

A rule names a host and the beginning of a path; it fits the host with all its subdomains. Host
labels are reversed, and a URL gets one key for its host and each parent domain, followed by its
path. Under such a key a rule is a prefix, and a prefix is an interval of the sort order;
intervals of one host are nested or apart. Sorting keys and the ends of intervals together lets
a sweep keep the stack of open rules: the running count of openings less closings is its depth,
and the rule on top is the last one opened at that depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: str) -> Column:
    """The host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lowered."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """The path: after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict, host, path``. Of the rules that fit, the longest host wins, then
    the longest path; of two verdicts for one rule, ``block``. Without a fitting rule ``rule``
    is null and the verdict ``default``; so it is for a null URL or one without ``://``, whose
    host and path are empty. Columns of those four names are replaced. The URLs of one domain are
    swept in as many parts as a shuffle of the session has partitions, each with all its rules.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.drop(*(c for c in ("host", "path", "rule", "verdict") if c != url_col))
    named = pages.select(F.struct("*").alias("page"), url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    # One key per host level (com, com.example, com.example.www); the first carries the page.
    labels = F.reverse(F.split("host", r"\."))
    keys = named.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "page", "host", "path", F.explode(F.transform(
            F.sequence(F.lit(1), F.size(labels)), lambda n: F.struct(n.alias("level"), F.array_join(F.slice(labels, 1, n), ".").alias("domain")))).alias("at"))
    events = keys.select(
        "at.domain", F.pmod("row", F.lit(parts)).alias("part"), F.encode("path", "utf-8").alias("key"), F.lit(1).alias("turn"),
        F.lit(0).alias("step"), F.lit(None).cast("struct<path: string, verdict: string>").alias("rule"), "row",
        F.when(F.col("at.level") == 1, F.struct("page", "host", "path")).alias("source"))

    rules = rules.groupBy("host", F.coalesce("path", F.lit("")).alias("path")).agg(F.max("verdict").alias("verdict")).where("host is not null")
    # No byte of UTF-8 text is 0xFF, so a prefix followed by it closes the interval.
    start = F.encode("path", "utf-8")
    ends = F.array(
        F.struct(start.alias("key"), F.lit(0).alias("turn"), F.lit(1).alias("step")),
        F.struct(F.concat(start, F.lit(b"\xff")).alias("key"), F.lit(2).alias("turn"), F.lit(-1).alias("step")))
    bounds = rules.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))).select(
        _reversed(F.col("host")).alias("domain"), "part", F.struct("path", "verdict").alias("rule"), F.explode(ends).alias("end"),
    ).select("domain", "part", "end.*", "rule", F.lit(None).cast("bigint").alias("row"),
             F.lit(None).cast(events.schema["source"].dataType).alias("source"))

    # At equal keys intervals open before the URLs and close after them.
    sweep = Window.partitionBy("domain", "part").orderBy("key", "turn")
    depth = F.sum("step").over(sweep.rowsBetween(Window.unboundedPreceding, 0))
    opened = F.when(F.col("step") == 1, F.col("rule"))
    stack = Window.partitionBy("domain", "part", "depth").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    top = F.when(F.col("depth") > 0, F.last(opened, ignorenulls=True).over(stack))
    longest = F.max(F.when(F.col("top").isNotNull(), F.struct(F.length("domain").alias("size"), F.col("domain"), F.col("top"))))
    judged = events.unionByName(bounds).withColumn("depth", depth).withColumn("top", top).where("row is not null").groupBy("row").agg(
        F.first("source", ignorenulls=True).alias("source"), longest.alias("best"))
    return judged.select(
        "source.page.*", "source.host", "source.path", F.concat(_reversed(F.col("best.domain")), F.col("best.top.path")).alias("rule"),
        F.coalesce("best.top.verdict", F.lit(default)).alias("verdict"))
