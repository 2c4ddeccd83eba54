"""Source mixes against targets shared out step by step. All rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from sheetsmith.llm import mixing
from sheetsmith.llm.columns import word_count
from sheetsmith.session import Scratch

SCHEMA = "doc_id long, text string, source string, size int"


def brute_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Share by weight; while a source is above its limit, it stops there and the rest is shared anew."""
    stopped: dict = {}
    while True:
        going = [s for s in sizes if s not in stopped and weights.get(s)]
        left = share * sum(sizes.values()) - sum(stopped.values())
        targets = {s: left * weights[s] / sum(weights[t] for t in going) for s in going}
        above = {s: most * sizes[s] for s in going if targets[s] > most * sizes[s]}
        if not above:
            return {s: 0.0 for s in sizes} | targets | stopped
        stopped |= above


@pytest.mark.parametrize("share, most", [(1.5, 2), (0.3, 1), (1, 1), (2.5, 2)])
def test_each_source_comes_within_half_a_document_of_its_target(spark, share, most):
    rng = random.Random(4)
    rows = [(k, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "é", None]), 1) for k in range(3000)]
    rows += [(9000, " \n ", "empty", 1), (9001, None, "empty", 1), (9002, "one two", "no weight", 1), (9003, "w " * 5000, "c", 1)]
    weights = {"a": 1, "b": 3, "é": 2, None: 1, "empty": 2, "c": 1}
    docs, table = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(list(weights.items()), "source string, weight int")
    runs = []
    for part in (docs.repartition(3), docs.repartition(11)):
        with Scratch(spark, "test") as scratch:
            runs.append({r.id: r for r in mixing.mix_sources(part, table, scratch, share=share, most=most).collect()})
    assert runs[0] == runs[1] and len(runs[0]) == len(rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for id_, text, source, _ in rows:
        size = len((text or "").split())
        assert runs[0][id_].size == size and 0 <= runs[0][id_].times <= most
        sizes[source] += size
        taken[source] += size * runs[0][id_].times
        largest[source] = max(largest[source], size)
    targets = brute_targets(sizes, weights, share, most)
    for id_, _, source, _ in rows:
        assert runs[0][id_].target == pytest.approx(targets[source]) and runs[0][id_].source_size == sizes[source]
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1e-6 for s in sizes)


def test_a_larger_budget_takes_all_that_a_smaller_one_takes(spark):
    docs = spark.createDataFrame([(k, "a b c", "s", 1) for k in range(500)], SCHEMA)
    weights = spark.createDataFrame([("s", 1)], "source string, weight int")
    taken = []
    for share in (0.2, 0.5, 0.9):
        with Scratch(spark, "test") as scratch:
            taken.append({r.id for r in mixing.mix_sources(docs, weights, scratch, share=share).collect() if r.times})
    assert taken[0] < taken[1] < taken[2] and [len(t) for t in taken] == [100, 250, 450]


def test_odd_tables(spark):
    weights = spark.createDataFrame([("s", 1)], "source string, weight int")
    with Scratch(spark, "test") as scratch:
        assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), weights, scratch).count() == 0
        repeated = spark.createDataFrame([(1, "a b", "s", 1)] * 4 + [(None, "c", "s", 1)], SCHEMA)
        got = mixing.mix_sources(repeated, weights, scratch, share=1).collect()
    assert [r.times for r in got] == [1] * 5


def test_word_count(spark):
    texts = [None, "", " \t\n", "a", " é  x\x0by\x0c🙂 ", "a\xa0b\x1cc d"]
    assert [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(word_count("text")).collect()] == [0, 0, 0, 1, 4, 2]
