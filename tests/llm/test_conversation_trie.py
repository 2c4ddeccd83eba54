"""The prefix trie of conversations against one built turn by turn. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from sheetsmith.llm import conversation_trie as trie
from sheetsmith.session import Scratch


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> set:
    """The rows of the trie; ``conversations`` maps each id to its turns in order."""
    members: dict = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    children: dict = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = sum(saved[child] for child in below) + (len(members[node]) - 1) * words
        ends = sorted(key for key in members[node] if len(conversations[key]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves[node],
                  saved[node], sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def ordered(rows: list[tuple]) -> dict:
    """Turns of each conversation as the operator orders them, from rows of id, turn, role and text."""
    found: dict = {}
    for key, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(key, []).append((role or "", text or ""))
    return found


@pytest.mark.parametrize("block", [2, trie.BLOCK])
def test_trie_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "BLOCK", block)  # small blocks cut the conversations below into several
    rng = random.Random(2)
    rows = [(0, None, None, None), (0, 1, "user", "a b"), (0, 1, "user", "a b"), (-3, 5, "user", "x"), (-3, 5, "system", "x"), (2, 9, "", "")]
    for key in range(10, 80):
        rows += [(key, turn, "user" if turn % 2 else "assistant", rng.choice(["yes", "no  way", "a\tb c"])) for turn in range(rng.randint(1, 7))]
    rows += [(key, turn, "user", "same words") for key in range(100, 160) for turn in range(3)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(5,), (0,), (5,), (None,)], "conv_id long")
    with Scratch(spark, "test") as scratch:
        got = [tuple(r) for r in trie.conversation_trie(turns, scratch, ids).collect()]
    expected = brute_trie({**ordered(rows), 5: []})
    assert len(got) == len(set(got)) and set(got) == expected


def test_turns_are_numbered_across_ranges(spark):
    rows = [(7, k, "user", str(k)) for k in range(5000)] + [(8, 1, "user", "b"), (8, None, "user", "c"), (8, 1, "user", "a"), (None, 1, "user", "d")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    with Scratch(spark, "test") as scratch:
        got = {(r.conv_id, r.place): r.text for r in trie.place_turns(turns, scratch).collect()}
    assert got == {**{(7, k + 1): str(k) for k in range(5000)}, (8, 1): "c", (8, 2): "a", (8, 3): "b"}


def test_long_end_lists_are_digested_in_order(spark):
    ends = spark.range(0, 25_000).selectExpr("1L as depth", "id % 2 as print_a", "5L as print_b", "id - 9000 as conv_id")
    got = {r.print_a: r.ends_sha256 for r in trie.end_lists(ends).collect()}
    assert got == {k: sha256(",".join(str(i - 9000) for i in range(k, 25_000, 2)).encode()).hexdigest() for k in (0, 1)}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string, depth int")
    with Scratch(spark, "test") as scratch:
        assert trie.conversation_trie(turns, scratch).count() == 0
