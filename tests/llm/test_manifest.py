"""The Merkle manifest against trees built node by node, and the search for changed rows. All rows are made up."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from sheetsmith.llm import manifest
from sheetsmith.session import Scratch

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node that remains, and the siblings of every node on the way there."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(places):
            proofs[k] += [nodes[j] for j in range(at // 8 * 8, min(at // 8 * 8 + 8, len(nodes))) if j != at]
        nodes, places = [digest(*nodes[j : j + 8]) for j in range(0, len(nodes), 8)], [at // 8 for at in places]
    return nodes[0], proofs


def check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("group", F.lit(1)).repartition(5)
    with Scratch(spark, "test") as scratch:
        found = manifest.verify(docs, manifest.build_manifest(docs, COLUMNS, scratch)).withColumn("proof", manifest.proof_digest("proof")).collect()
    langs = sorted({row[1] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = {lang: sorted(row for row in rows if row[1] == lang) for lang in langs}
    tops = {lang: tree([leaf(row) for row in group]) for lang, group in groups.items()}
    root, upper = tree([tops[lang][0] for lang in langs])
    expected = {
        (row[0], leaf(row), tops[lang][0], root, digest(*tops[lang][1][k], *upper[at]), root, True)
        for at, lang in enumerate(langs) for k, row in enumerate(groups[lang])}
    assert len(found) == len(rows)
    assert {(r.id, r.leaf, r.subroot, r.root, r.proof, r.folded_root, r.verified) for r in found} == expected


def test_manifest_equals_brute_force(spark):
    rng = random.Random(1)
    # Dense and far ids, at the edges of words and ranges; groups of 1, 8, 9, 64, 65 and more rows.
    ids = [*range(120), -1, -64, -65, 63 << 16, (1 << 63) - 1, -(1 << 63), *(rng.randint(-(1 << 62), 1 << 62) for _ in range(400)), *range(1 << 22, (1 << 22) + 70)]
    langs = [None] + ["", "e"] * 8 + ["e"] + ["de"] * 64 + ["é"] * 65
    rows = [(id_, langs[k] if k < len(langs) else "en", rng.choice([None, "", "text", "Überall"])) for k, id_ in enumerate(rng.sample(ids, len(ids)))]
    check(spark, rows)


def test_small_manifests(spark):
    check(spark, [(5, None, None)])
    check(spark, [(5, None, "a"), (5, "en", "a")])
    check(spark, [(k, f"l{k}", "a") for k in range(10)])


def test_changed_rows_are_not_verified(spark):
    rows = [(k, "en", f"text {k}") for k in range(30)]
    schema = "doc_id long, lang string, text string"
    changed = [(3, "en", "other"), (4, "de", "text 4"), (99, "en", "new"), (None, "en", "a"), (5, "en", "text 5"), (5, "en", "text 5")]
    with Scratch(spark, "test") as scratch:
        made = manifest.build_manifest(spark.createDataFrame([*rows, rows[7], (8, "en", "a second row of this id"), (None, "en", "a")], schema), COLUMNS, scratch)
        got = manifest.verify(spark.createDataFrame(changed, schema), made).collect()
        same = manifest.verify(spark.createDataFrame(rows, schema), made).where("verified").count()
        none = manifest.build_manifest(spark.createDataFrame([], schema), COLUMNS, scratch)
        assert manifest.verify(spark.createDataFrame([], schema), none).count() == 0
        assert [r.verified for r in manifest.verify(spark.createDataFrame(rows[:1], schema), none).collect()] == [False]
    assert sorted((r.id or 0, r.verified, r.leaf is None) for r in got) == [
        (0, False, True), (3, False, False), (4, False, True), (5, True, False), (5, True, False), (99, False, True)]
    assert same in (29, 30)  # of the two rows with id 8, the one with the least digest is in the manifest
