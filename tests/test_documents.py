"""Product documents: each key checked against the section queries, key order included."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sheetsmith import jobs
from sheetsmith.plans import documents as docs
from sheetsmith.session import Scratch
from sheetsmith.sources.catalog import Catalog
from tests.conftest import data_dir

SKELETON = [
    ["ccs-mkt-desc", [["lines", None]]],
    ["ccs-in-the-box", [["lines", None]]],
    ["ccs-features", [["items", None]]],
    ["ccs-ksp-features", [["features", [["head", "Product Features"], ["items", None]]]]],
    ["ccs-mkt-ksp-features", [
        ["mktDesc", [["name", "Marketing Description"], ["lines", None]]],
        ["features", [["head", "Product Features"], ["items", None]]],
    ]],
    ["ccs-main-spec", [["items", None]]],
    ["ccs-ext-spec", [["blocks", None]]],
]


def pairs(text):
    """Parse JSON keeping member order: objects become lists of [name, value]."""
    return json.loads(text, object_pairs_hook=lambda kv: [[k, v] for k, v in kv])


def obj(d):
    """A dict (or list of dicts) as ordered pairs, the way ``pairs`` parses objects."""
    if isinstance(d, dict):
        return [[k, obj(v)] for k, v in d.items()]
    if isinstance(d, list):
        return [obj(v) for v in d]
    return d


def expected_document(s):
    """The document the section rows of one product describe."""
    out = []
    if s.get("images") is not None:
        gallery = [["images", obj(s["images"])]]
        out += [["ccs-tiled-gallery", gallery], ["ccs-gallery", gallery],
                ["ccs-standard-image", [["json_array_elements", obj(s["images"][0])]]]]
    features = [["head", "Product Features"], ["items", obj(s.get("features"))]]
    out += [
        ["ccs-mkt-desc", [["lines", s.get("mkt")]]],
        ["ccs-in-the-box", [["lines", s.get("box")]]],
        ["ccs-features", [["items", obj(s.get("features"))]]],
        ["ccs-ksp-features", [["features", features]]],
        ["ccs-mkt-ksp-features", [
            ["mktDesc", [["name", "Marketing Description"], ["lines", s.get("mkt")]]],
            ["features", features],
        ]],
    ]
    if "description" in s:
        out += [["ccs-standard-desc", s["description"]], ["ccs-product-name", s["description"]]]
    out += [["ccs-main-spec", [["items", obj(s.get("main"))]]],
            ["ccs-ext-spec", [["blocks", obj(s.get("ext"))]]]]
    return out


def section_rows(spark, folder):
    sections = {}

    def put(df, key, col):
        for r in df.collect():
            v = r[col]
            sections.setdefault(r.prodid, {})[key] = (
                [x.asDict(recursive=True) if hasattr(x, "asDict") else x for x in v] if isinstance(v, list) else v
            )

    put(jobs.image_gallery(spark, folder), "images", "images")
    put(jobs.marketing_text(spark, folder), "mkt", "lines")
    put(jobs.box_contents(spark, folder), "box", "lines")
    put(jobs.product_features(spark, folder), "features", "items")
    put(jobs.standard_description(spark, folder), "description", "description")
    put(jobs.main_specifications(spark, folder), "main", "items")
    put(jobs.extended_specifications(spark, folder), "ext", "blocks")
    return sections


@pytest.fixture(scope="module")
def built(spark):
    folder = data_dir("sf0.01")
    return {r.prodid: r.document for r in jobs.build_product_documents(spark, folder).collect()}


def test_documents_match_sections(spark, built):
    folder = data_dir("sf0.01")
    sections = section_rows(spark, folder)
    products = {r.prodid for r in docs.catalog_products(Catalog(spark, folder)).collect()}
    assert set(built) == products
    for prodid in products:
        assert pairs(built[prodid]) == expected_document(sections.get(prodid, {})), prodid


def test_documents_for_ids(spark, built):
    folder = data_dir("sf0.01")
    known = sorted(built)[:5]
    ids = known + [known[0], "NO-SUCH-ID", "", known[1].lower()]
    got = {r.prodid: r.document for r in jobs.product_documents_for_ids(spark, folder, ids).collect()}
    assert set(got) == set(ids)
    for i in known:
        assert pairs(got[i]) == pairs(built[i])
    for i in ["NO-SUCH-ID", "", known[1].lower()]:
        assert pairs(got[i]) == SKELETON
    alone = jobs.product_documents_for_ids(spark, folder, [known[2]]).collect()
    assert [pairs(r.document) for r in alone] == [pairs(built[known[2]])]


def test_document_table_renders_to_documents(spark, built):
    table = jobs.product_document_table(spark, data_dir("sf0.01"))
    rendered = {r.prodid: r.document for r in docs.render_documents(table).collect()}
    assert {k: pairs(v) for k, v in rendered.items()} == {k: pairs(v) for k, v in built.items()}
    row = table.where(F.col("images").isNotNull()).first()
    assert row.standard_image == row.images[0]


def test_legacy_documents_escape_snippet_lines(spark):
    folder = data_dir("odd")
    plain = {r.prodid: r.document for r in jobs.build_product_documents(spark, folder).collect()}
    legacy = {r.prodid: r.document for r in jobs.legacy_escaped_documents(spark, folder).collect()}
    assert set(plain) == set(legacy)
    changed = [p for p in plain if plain[p] != legacy[p]]
    assert changed
    for p in changed:
        lines = dict(pairs(legacy[p]))["ccs-mkt-desc"][0][1] or []
        assert all("<" not in line and ">" not in line for line in lines)


def test_section_coverage_counts(spark, built):
    folder = data_dir("sf0.01")
    coverage = {r.prodid: r for r in jobs.document_section_coverage(spark, folder).collect()}
    selling = {r.prodid: r.lines for r in jobs.key_selling_points(spark, folder).collect()}
    assert set(coverage) == set(built)
    for prodid, doc in built.items():
        d = dict(pairs(doc))
        c = coverage[prodid]
        images = dict(d["ccs-gallery"])["images"] if "ccs-gallery" in d else []
        assert c.images == len(images)
        assert c.marketing_lines == len(dict(d["ccs-mkt-desc"])["lines"] or [])
        assert c.main_items == len(dict(d["ccs-main-spec"])["items"] or [])
        assert c.has_description == ("ccs-standard-desc" in d)
        assert c.box_lines == len(dict(d["ccs-in-the-box"])["lines"] or [])
        assert c.features == len(dict(d["ccs-features"])["items"] or [])
        assert c.ext_blocks == len(dict(d["ccs-ext-spec"])["blocks"] or [])
        assert c.selling_points == len(selling.get(prodid, []))


def test_all_twelve_keys_for_a_complete_product(spark):
    # A made-up product with every section present.
    t = spark.createDataFrame
    catalog = Catalog(
        spark,
        None,
        digital_content=t([(g, 15, f"u{g}") for g in ["R1", "R2", "R3"]] + [("M", 4, None), ("B", 10, None), ("F", 14, None)],
                          "contentguid string, mediatypeid int, url string"),
        content_links=t([("P", g) for g in ["R1", "R2", "R3", "M", "B", "F"]], "prodid string, contentguid string"),
        content_meta=t(
            [("R1", 3, "w400"), ("R1", 4, "h300"), ("R1", 7, "n10"), ("R1", 8, "img"),
             ("R2", 3, "w200"), ("R2", 4, "h150"), ("R2", 7, "n10"), ("R2", 8, "img"),
             ("R3", 3, "w75"), ("R3", 4, "h56"), ("R3", 7, "n10"), ("R3", 8, "img")],
            "contentguid string, metaatrid int, metavalueid string"),
        meta_values=t([("w400", "400"), ("h300", "300"), ("n10", "10"), ("img", "abc"), ("w200", "200"),
                       ("h150", "150"), ("w75", "75"), ("h56", "56")], "metavalueid string, metavaluename string"),
        content_store=t([("M", 4, "<body>Small.<br/>Bright.</body>"),
                         ("B", 10, "<body><ul><li>Lamp</li><li>Cable</li></ul></body>"),
                         ("F", 14, "<body><ul><li><strong>Dimmer</strong>Five levels</li></ul></body>")],
                        "contentguid string, mediatypeid int, content string"),
        std_descriptions=t([("P", "Desk lamp"), ("P", "Zzz")], "prodid string, description string"),
        main_specs=t([("P", "h1", "b1", 1)], "prodid string, hdrid string, bodyid string, displayorder int"),
        main_vocab=t([("h1", "Colour"), ("b1", "Grey")], "id string, text string"),
        ext_specs=t([("P", "s1", "h1", "b1")], "prodid string, sectid string, hdrid string, bodyid string"),
        ext_vocab=t([("s1", "General"), ("h1", "Colour"), ("b1", "Grey")], "id string, text string"),
    )
    with Scratch(spark, "test") as scratch:
        table, _ = jobs.catalog_document_table(catalog, scratch)
        doc = pairs(docs.render_documents(table).first().document)
    assert [k for k, _ in doc] == [
        "ccs-tiled-gallery", "ccs-gallery", "ccs-standard-image", "ccs-mkt-desc", "ccs-in-the-box",
        "ccs-features", "ccs-ksp-features", "ccs-mkt-ksp-features", "ccs-standard-desc",
        "ccs-product-name", "ccs-main-spec", "ccs-ext-spec",
    ]
    d = dict(doc)
    image = [["full", "uR1"], ["w", 400], ["h", 300], ["s200", "uR2"], ["p75", "uR3"]]
    assert d["ccs-gallery"] == [["images", [image]]]
    assert d["ccs-standard-image"] == [["json_array_elements", image]]
    assert d["ccs-mkt-desc"] == [["lines", ["Small.", "Bright."]]]
    assert d["ccs-in-the-box"] == [["lines", ["Lamp", "Cable"]]]
    assert d["ccs-standard-desc"] == "Desk lamp"
    assert d["ccs-ext-spec"] == [["blocks", [[["head", "General"], ["items", [[["name", "Colour"], ["lines", "Grey"]]]]]]]]


def test_documents_do_not_depend_on_partitioning(spark, built):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r.prodid: r.document for r in jobs.build_product_documents(spark, data_dir("sf0.01")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert again == built


def test_document_changes_classifies_by_text(spark):
    t = spark.createDataFrame
    before = t([("A", "{}"), ("B", '{"x":1}'), ("C", '{"y":2}')], "prodid string, document string")
    after = t([("A", "{}"), ("B", '{"x":2}'), ("D", "{}")], "prodid string, document string")
    got = {r.prodid: r.change for r in docs.document_changes(before, after).collect()}
    assert got == {"B": "changed", "C": "removed", "D": "added"}


def test_document_changes_of_a_reload(spark, built):
    changes = {r.prodid: r.change for r in jobs.document_changes(spark, data_dir("sf0.01")).collect()}
    refreshed = {r.prodid: r.document for r in jobs.refresh_changed_documents(spark, data_dir("sf0.01")).collect()}
    assert set(changes.values()) <= {"changed"}
    assert set(changes) == {p for p in built if built[p] != refreshed[p]}
