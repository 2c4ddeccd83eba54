"""Column helpers against plain Python on seeded random rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sheetsmith.functions.columns import asc, collect_sorted, desc, int_text


def _python_order(rows):
    """weight descending, then name ascending, NULLs last in both; ties by the value."""
    def key(r):
        _, weight, name, value = r
        return (weight is None, -(weight or 0), name is None, name or "", value)
    return [r[3] for r in sorted(rows, key=key)]


def test_collect_sorted_matches_python(spark):
    rng = random.Random(7)
    names = [None, "", "a", "B", "b", "é", "z", "™"]
    weights = [None, -2147483648, -1, 0, 1, 5, 2147483647]
    rows = [
        (f"g{rng.randrange(12)}", rng.choice(weights), rng.choice(names), f"v{rng.randrange(40):02d}")
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "g string, weight int, name string, value string")
    got = {
        r.g: r.values
        for r in df.groupBy("g").agg(
            collect_sorted([desc("weight"), asc("name")], F.col("value")).alias("values")
        ).collect()
    }
    for group in {r[0] for r in rows}:
        assert got[group] == _python_order([r for r in rows if r[0] == group]), group


def test_int_text_accepts_only_integer_texts(spark):
    cases = {
        "400": 400, " 200": 200, "200 ": 200, "+7": 7, "-1": -1, "007": 7, "\t12\n": 12,
        "2147483647": 2147483647, "2147483648": None, "75px": None, "": None, "n/a": None,
        "400.0": None, "1,000": None, "1 000": None, "--1": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.n for r in df.select("v", int_text("v").alias("n")).collect()}
    assert got == cases
