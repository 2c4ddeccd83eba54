"""JSON fragment queries against Python's JSON parser (order and repeated names kept)."""

from __future__ import annotations

import json

import pytest

from sheetsmith import jobs
from sheetsmith.functions.jsontext import object_members
from sheetsmith.operators import fragments
from sheetsmith.session import run_dir
from tests import brute
from tests.conftest import data_dir


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, None, u, "view", 0.0, p) for i, u, p in rows],
        "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
    )


def _brute_members(events_rows):
    out = []
    for event_id, user_id, props in events_rows:
        for pos, (name, value) in enumerate(brute.members(props) or [], start=1):
            out.append((event_id, user_id, pos, name, json.dumps(brute.plain(value))))
    return out


def _norm_members(rows):
    return sorted(
        ((r[0], r[1], r[2], r[3], json.dumps(brute.parse_pairs(r[4]))) for r in rows), key=repr
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_members_on_tables(spark, folder):
    events = brute.read(data_dir(folder), "events")
    rows = [(r.event_id, r.user_id, r.props) for r in events.itertuples()]
    got = _norm_members(jobs.json_members(spark, data_dir(folder)).collect())
    assert got == sorted(_brute_members(rows), key=repr)


ODD_ROWS = [
    (1, 7, '{"a": 1, "b": "1", "a": [1, {"x": null}]}'),
    (2, 7, "[1, 2]"),
    (3, 7, "not json"),
    (4, 7, None),
    (5, 7, "{}"),
    (6, 8, '{"k": 2}'),
    (6, 8, '{"k": 2}'),
    (7, 9, "{}"),
    (8, 7, '{"z": true, "y": 1.5}'),
]


def test_json_members_keep_order_types_and_repeats(spark):
    got = _norm_members(fragments.json_members(_events(spark, ODD_ROWS)).collect())
    assert got == sorted(_brute_members(ODD_ROWS), key=repr)
    names = [r[3] for r in got if r[0] == 1]
    assert names == ["a", "b", "a"]


def test_merge_json_fragments(spark):
    checked = fragments.checked_fragments(_events(spark, ODD_ROWS))
    merged = {r.user_id: r.merged for r in fragments.merge_fragments(checked).collect()}
    assert brute.parse_pairs(merged[7]) == [["a", 1], ["b", "1"], ["a", [1, [["x", None]]]], ["z", True], ["y", 1.5]]
    assert brute.parse_pairs(merged[8]) == [["k", 2], ["k", 2]]
    assert merged[9] is None
    rejects = sorted(r.event_id for r in fragments.fragment_rejects(checked).collect())
    assert rejects == [2, 3]


# Deliberately odd and broken texts, made up for this test.
def test_merge_takes_whole_fragments_as_written(spark):
    number = "1" * 50
    first = _events(spark, [(2, 1, '{"a": 1, "b": 2}'), (2, 1, '{"a": 1, "b": 2}'), (3, 1, f' {{"n": {number}}}\n'), (4, 2, '{"a": {"x": 1, "x": 2}}'),
                            (5, 1, '{"a":1} trailing'), (6, 1, '{"a":1}{"b":2}'), (7, 1, '{"a":1},0],[1'), (8, 1, '{"a":1'), (9, 1, '"{}"')])
    second = _events(spark, [(1, 1, '{"z": 0}')])
    folder = run_dir(spark, "test")
    merged = {r.user_id: r.merged for r in jobs.merge_fragment_tables(first, second, out_path=f"{folder}/merged", quarantine_path=folder).collect()}
    assert merged[1] == f'{{"a": 1, "b": 2,"a": 1, "b": 2,"n": {number},"z": 0}}'
    assert merged[2] == '{"a": {"x": 1, "x": 2}}'
    assert sorted(r.event_id for r in spark.read.parquet(f"{folder}/rejects").collect()) == [5, 6, 7, 8, 9]
    members = sorted(tuple(r) for r in fragments.json_members(first).collect())
    assert members == [(2, 1, 1, "a", "1"), (2, 1, 1, "a", "1"), (2, 1, 2, "b", "2"), (2, 1, 2, "b", "2"), (3, 1, 1, "n", number), (4, 2, 1, "a", '{"x": 1, "x": 2}')]


# Deliberately odd and broken texts, made up for this test.
def test_values_stay_as_written():
    deep = "[" * 200 + "]" * 200
    assert object_members(' {"a" :1e400, "a": "1","b":1 ,"c":-0.10, "d": ' + "7" * 5000 + ', "\\u00e9\\"": "\\u00e9", "": null,\n"n":{"x":1, "x":[ ]}, "deep":' + deep + "}\t") == [
        ("a", "1e400"), ("a", '"1"'), ("b", "1"), ("c", "-0.10"), ("d", "7" * 5000), ('é"', '"\\u00e9"'), ("", "null"), ("n", '{"x":1, "x":[ ]}'), ("deep", deep)]
    assert object_members("{ }") == []
    for text in (None, "", " ", "{", "}", "{,}", '{"a"}', '{"a":}', '{"a":1,}', '{"a":1 "b":2}', "{a:1}", "{'a':1}", '{"a":NaN}', '{"a":-Infinity}', '{"a":01}', '{"a":1}}',
                 '{"a":"\n"}', '[{"a":1}]', '\ufeff{"a":1}', '{"a":' + "[" * 100_000):
        assert object_members(text) is None, text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_json_fragments_on_tables(spark, folder):
    events = brute.read(data_dir(folder), "events")
    by_user = {}
    for r in sorted(events.itertuples(), key=lambda r: (r.event_id, r.props is not None, r.props or "")):
        by_user.setdefault(r.user_id, [])
        by_user[r.user_id].extend(brute.plain(brute.members(r.props) or []))
    got = {r.user_id: r.merged for r in jobs.merge_json_fragments(spark, data_dir(folder)).collect()}
    assert set(got) == set(by_user)
    for user, pairs in by_user.items():
        assert (brute.parse_pairs(got[user]) if got[user] is not None else []) == pairs, user
