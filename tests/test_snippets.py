"""XML snippet queries against DOM-based brute force, and edge cases on built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheetsmith import jobs
from sheetsmith.functions.xmltext import file_status, path_steps, text_runs
from sheetsmith.operators import snippets as snip
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("path", ["/body/text()", "/body/ul/li/text()"])
def test_xml_text_lines(spark, folder, path):
    got = sorted(tuple(r) for r in jobs.xml_text_lines(spark, data_dir(folder), path).collect())
    steps = path_steps(path)
    want = []
    for r in brute.read(data_dir(folder), "content_store").itertuples():
        for pos, line in enumerate(brute.dom_lines(r.content, steps) or [], start=1):
            want.append((r.contentguid, pos, line))
    assert got == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_xml_feature_pairs(spark, folder):
    got = sorted(tuple(r) for r in jobs.xml_feature_pairs(spark, data_dir(folder)).collect())
    want = []
    for r in brute.read(data_dir(folder), "content_store").itertuples():
        if r.mediatypeid != 14:
            continue
        for pos, item in enumerate(brute.feature_items(r.content) or [], start=1):
            want.append((r.contentguid, pos, item["name"], item["lines"]))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _as_dict(rows, key="prodid", value="lines"):
    return {r[key]: [x.asDict() if hasattr(x, "asDict") else x for x in r[value]] for r in rows}


@pytest.mark.parametrize("folder", FOLDERS)
def test_line_sections(spark, folder):
    d = data_dir(folder)
    cases = [
        (jobs.marketing_text, 4, brute.BODY),
        (jobs.key_selling_points, 5, brute.ITEMS),
        (jobs.box_contents, 10, brute.ITEMS),
    ]
    for job, mediatype, steps in cases:
        got = _as_dict(job(spark, d).collect())
        want = brute.product_lists(d, mediatype, lambda c, s=steps: brute.dom_lines(c, s))
        assert got == want, job.__name__


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_features(spark, folder):
    d = data_dir(folder)
    got = _as_dict(jobs.product_features(spark, d).collect(), value="items")
    assert got == brute.product_lists(d, 14, brute.feature_items)


def test_key_selling_points_label(spark):
    rows = jobs.key_selling_points(spark, data_dir("sf0.01")).select("name").distinct().collect()
    assert [r.name for r in rows] == ["Key Selling Points"]


def _store(spark, rows):
    return spark.createDataFrame(rows, "contentguid string, mediatypeid int, content string")


def _links(spark, rows):
    return spark.createDataFrame(rows, "prodid string, contentguid string")


def test_lines_decode_entities_cdata_and_keep_repeats(spark):
    store = _store(spark, [
        ("A", 10, "<body><ul><li>Lamp &amp; cable</li><li>p<![CDATA[<q>]]>r</li><li> </li></ul></body>"),
        ("B", 10, "\ufeff<body><ul><li>Lámpara</li></ul></body>"),
        ("C", 10, "<body><ul></ul></body>"),
        ("D", 10, "<body><ul><li>cut"),
    ])
    links = _links(spark, [("P1", "B"), ("P1", "A"), ("P1", "A"), ("P1", "C"), ("P1", "D"), ("P2", "C")])
    out = snip.box_contents(store, snip.link_counts(links)).collect()
    assert [(r.prodid, r.lines) for r in out] == [
        ("P1", ["Lamp & cable", "Lamp & cable", "p<q>r", "p<q>r", " ", " ", "Lámpara"])
    ]


def test_features_pair_by_position_and_stay_per_product(spark):
    store = _store(spark, [
        ("F1", 14, "<body><ul><li><strong>Dimmer</strong>Five levels</li><li>No name</li></ul></body>"),
        ("F2", 14, "<body><ul><li><strong>Quiet</strong>Low noise</li></ul></body>"),
    ])
    links = _links(spark, [("P1", "F1"), ("P2", "F2")])
    out = {r.prodid: [i.asDict() for i in r.items]
           for r in snip.product_features(store, snip.link_counts(links)).collect()}
    assert out == {
        "P1": [{"name": "Dimmer", "lines": "Five levels"}, {"name": None, "lines": "No name"}],
        "P2": [{"name": "Quiet", "lines": "Low noise"}],
    }


def test_marketing_feature_block_has_either_side(spark):
    store = _store(spark, [
        ("M", 4, "<body>Small.<br/>Bright.</body>"),
        ("F", 14, "<body><ul><li><strong>a</strong>b</li></ul></body>"),
    ])
    links = _links(spark, [("P1", "M"), ("P2", "F")])
    counts = snip.link_counts(links)
    block = snip.marketing_feature_block(snip.marketing_text(store, counts), snip.product_features(store, counts))
    out = {r.prodid: r.asDict(recursive=True) for r in block.collect()}
    assert out["P1"]["mktdesc"] == {"name": "Marketing Description", "lines": ["Small.", "Bright."]}
    assert out["P1"]["features"] == {"head": "Product Features", "items": None}
    assert out["P2"]["mktdesc"]["lines"] is None
    assert out["P2"]["features"]["items"] == [{"name": "a", "lines": "b"}]


@pytest.mark.parametrize(
    "data,status",
    [
        (b"", "empty"),
        (b"caf\xe9", "encoding"),
        (b"<body>a</body><body>b</body>", "malformed"),
        (b"<body>cut", "malformed"),
        (b"<body>a & b</body>", "malformed"),
        (b"<?xml version='1.0'?>\n<body>a &amp; <![CDATA[<b>]]></body>", "ok"),
        (b"\xef\xbb\xbf<body>caf\xc3\xa9</body>", "ok"),
        (b"<body/><!-- trailing comment --> ", "ok"),
    ],
)
def test_file_status(data, status):
    assert file_status(data) == status


def test_text_runs_split_at_child_elements():
    runs = text_runs("<body>a<b>x</b>c<br/>d</body>", [("body",), ("body", "b")])
    assert runs == [["a", "c", "d"], ["x"]]


def test_malformed_or_other_root_gives_no_lines(spark):
    store = _store(spark, [
        ("X", 4, "<html><body>x</body></html>"),
        ("Y", 4, "<body>x</body><body>y</body>"),
        ("Z", 4, None),
    ])
    assert snip.xml_text_lines(store, "/body/text()").count() == 0
    assert snip.xml_text_lines(store.where(F.col("contentguid") == "X")).count() == 0


def test_parser_udfs_run_without_the_package_installed(tmp_path):
    import subprocess
    import sys

    from pyspark import cloudpickle

    from sheetsmith.functions import xmltext

    payload = tmp_path / "udfs.pkl"
    payload.write_bytes(cloudpickle.dumps((xmltext._file_status_udf.func, xmltext._lines_udf([xmltext.BODY_TEXT]).func)))
    script = (
        "import pickle, sys, pandas as pd\n"
        "assert not any('sheetsmith' in p for p in sys.path)\n"
        f"status, lines = pickle.loads(open({str(payload)!r}, 'rb').read())\n"
        "print(list(status(pd.Series([b'<body>a</body>', b'<a>']))), list(lines(pd.Series(['<body>x<br/>y</body>']))))\n"
    )
    env = {"PATH": "/usr/bin:/bin", "PYTHONPATH": ""}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert out.returncode == 0, out.stderr
    assert out.stdout.strip() == "['ok', 'malformed'] [['x', 'y']]"


def test_feature_blocks_have_one_row_per_product_without_id_too(spark):
    marketing = spark.createDataFrame([("p", ["a"]), (None, ["b"])], "prodid string, lines array<string>")
    features = spark.createDataFrame([(None, [("n", ["c"])]), ("q", [("m", ["d"])])], "prodid string, items array<struct<name: string, lines: array<string>>>")
    block = {r.prodid: (r.mktdesc.lines, r.features["items"]) for r in snip.marketing_feature_block(marketing, features).collect()}
    assert set(block) == {"p", "q", None} and block[None] == (["b"], [("n", ["c"])])
    assert snip.marketing_feature_block(marketing, features).count() == 3
    heads = {r.prodid: (r.head, r["items"]) for r in snip.feature_block(features).collect()}
    assert heads == {None: ("Product Features", [("n", ["c"])]), "q": ("Product Features", [("m", ["d"])])}
