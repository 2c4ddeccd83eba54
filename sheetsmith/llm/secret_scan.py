"""Secrets in documents, found once per distinct content and kept in a ledger.

Every version of a document is addressed by the SHA-256 of its text, its blob. The ledger is a
table of what each blob was scanned for and what was found, by rule version: a rule's version
is a digest of its pattern, so a changed rule counts as a new one. A scan reads only blobs that
lack some rule version, and only for those rules, and appends to the ledger. Every finding names
the rule version that made it; those of current versions are joined back to all documents that
ever held the blob, so rules can change or go and the result is that of a fresh scan.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.session import Scratch, materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the group that must hold it."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return hashlib.sha256(repr((self.kind, self.pattern, self.group, self.least)).encode()).hexdigest()[:16]


# Patterns with character classes for letter case, as only ASCII letters may differ in case.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)

FINDINGS = "array<struct<version: string, start: int, end: int>>"
LEDGER = f"blob string, versions array<string>, findings {FINDINGS}"


def find_secrets(text: str, rule: Rule) -> list[tuple[int, int]]:
    """The spans of a rule's secrets in code points, from left to right without overlap."""
    return [match.span() for match in re.finditer(rule.pattern, text, re.ASCII)
            if match.end(rule.group) - match.start(rule.group) >= rule.least]


def blob(text: str | Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


def _scanner(rules: tuple[Rule, ...]):
    versions = {rule.version: rule for rule in rules}
    kind = pa.list_(pa.struct([("version", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(FINDINGS)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, wanted in batches:
            yield pa.array([
                [{"version": version, "start": start, "end": end} for version in missing.as_py() for start, end in find_secrets(text.as_py() or "", versions[version])]
                for text, missing in zip(texts, wanted)], kind)

    return scan


def _ledger(spark: SparkSession, path: str) -> DataFrame | None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    there = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
    return spark.read.schema(LEDGER).parquet(path) if there else None


def scan_blobs(docs: DataFrame, ledger: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents of ``docs`` that the ledger folder lacks and append what was found."""
    versions = F.array(*(F.lit(rule.version) for rule in rules))
    # Copies meet before they are shuffled: each task passes on one text per blob.
    blobs = docs.groupBy(blob(text_col).alias("blob")).agg(F.first(text_col).alias("text"))
    known = _ledger(docs.sparkSession, ledger)
    if known is None:
        blobs = blobs.withColumn("versions", versions)
    else:
        done = known.groupBy("blob").agg(F.flatten(F.collect_list("versions")).alias("done"))
        blobs = blobs.join(done, "blob", "left").withColumn(
            "versions", F.array_except(versions, F.coalesce("done", F.array().cast("array<string>")))).where(F.size("versions") > 0)
    blobs.select("blob", "versions", _scanner(rules)("text", "versions").alias("findings")).write.mode("append").parquet(ledger)


def scan_secrets(docs: DataFrame, scratch: Scratch, ledger: str | None = None, text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``blob`` and ``spans``: every secret of each whole text, by start and rule.

    ``ledger`` is a folder that successive scans share; without one the scan is complete in
    itself. ``spans`` is empty for a null text or one without secrets. Repeated rows each get
    the findings of their content. Columns named ``blob`` or ``spans`` are replaced.
    """
    path = ledger or scratch.path("ledger")
    scan_blobs(docs, path, text_col, rules)
    current = F.create_map(*(x for k, rule in enumerate(rules) for x in (
        F.lit(rule.version), F.struct(F.lit(k).alias("rank"), F.lit(rule.kind).alias("kind")))))
    known = F.filter("findings", lambda f: f["version"].isin([rule.version for rule in rules]))
    spans = F.transform(known, lambda f: F.struct(
        f["start"].alias("start"), current[f["version"]]["rank"].alias("rank"), current[f["version"]]["kind"].alias("kind"), f["end"].alias("end")))
    found = _ledger(docs.sparkSession, path).select("blob", spans.alias("spans")).where(F.size("spans") > 0)
    # Scans that ran side by side may have entered a finding twice.
    found = found.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    found = materialize(found, scratch.path("found"))
    docs = docs.drop("blob", "spans").withColumn("blob", blob(text_col))
    return docs.join(found, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)))


def mask(text: str | Column, spans: str | Column, by: str = "[secret]") -> Column:
    """``text`` with every span replaced; overlapping spans become one replacement."""
    text = F.col(text) if isinstance(text, str) else text
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done, span):
        fresh = span["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.when(fresh, F.concat(done["out"], between, F.lit(by))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], span["end"]).alias("at"))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))
