"""Edge cases on small rows built here: ties, NULLs, repeats, missing and bad input."""

from __future__ import annotations

from sheetsmith import jobs
from sheetsmith.operators import images as img
from sheetsmith.operators import specs
from sheetsmith.plans import content_import as imp
from sheetsmith.session import run_dir
from sheetsmith.sources.catalog import Catalog
from sheetsmith.sources.content_files import import_manifest

ROOT = "file:/srv/connector/digitalcontent"


def _renditions(spark, rows):
    return spark.createDataFrame(
        rows, "prodid string, contentguid string, url string, width int, height int, weight int, imageid string"
    )


def test_thumbnails_drop_tie_and_full_equals_s200(spark):
    r = _renditions(spark, [
        # Image A: only 400 and 75 -> dropped.
        ("P", "a1", "ua400", 400, 300, 1, "A"), ("P", "a2", "ua75", 75, 56, 1, "A"),
        # Image B: two renditions tied at the largest width 600 -> two entries.
        ("P", "b1", "ub600x", 600, 450, 2, "B"), ("P", "b2", "ub600y", 600, 400, 2, "B"),
        ("P", "b3", "ub200", 200, 150, 2, "B"), ("P", "b4", "ub75", 75, 56, 2, "B"),
        # Image C: only 200 and 75 -> the 200 rendition is also the full one.
        ("P", "c1", "uc200", 200, 150, 3, "C"), ("P", "c2", "uc75", 75, 56, 3, "C"),
        # The same image id under another product keeps its own maximum.
        ("Q", "q1", "uq800", 800, 600, 1, "C"), ("Q", "q2", "uq200", 200, 150, 1, "C"),
        ("Q", "q3", "uq75", 75, 56, 1, "C"),
    ])
    thumbs = sorted((t.prodid, t.imageid, t.full, t.s200, t.p75) for t in img.image_thumbnails(r).collect())
    assert thumbs == [
        ("P", "B", "ub600x", "ub200", "ub75"), ("P", "B", "ub600y", "ub200", "ub75"),
        ("P", "C", "uc200", "uc200", "uc75"), ("Q", "C", "uq800", "uq200", "uq75"),
    ]
    maxima = {(m.prodid, m.imageid): m.max_width for m in img.max_width_per_image(r).collect()}
    assert maxima[("P", "C")] == 200 and maxima[("Q", "C")] == 800
    dropped = [(d.prodid, d.imageid, d.has_75, d.has_200) for d in img.dropped_gallery_images(r).collect()]
    assert dropped == [("P", "A", True, False)]
    gallery = img.image_gallery(img.image_thumbnails(r)).where("prodid = 'P'").first().images
    assert [g.full for g in gallery] == ["uc200", "ub600x", "ub600y"]


def test_pivot_drops_missing_and_multiplies_repeated_attributes(spark):
    meta = spark.createDataFrame(
        [("R1", 3, "w"), ("R1", 4, "h"), ("R1", 7, "n"), ("R1", 8, "i"),
         ("R2", 3, "w"), ("R2", 4, "h"), ("R2", 8, "i"),
         ("R3", 3, "w"), ("R3", 3, "w2"), ("R3", 4, "h"), ("R3", 7, "n"), ("R3", 8, "i"),
         ("R4", 3, "bad"), ("R4", 4, "h"), ("R4", 7, "n"), ("R4", 8, "i")],
        "contentguid string, metaatrid int, metavalueid string",
    )
    vocab = spark.createDataFrame(
        [("w", " 400"), ("w2", "200"), ("h", "+300"), ("n", "-1"), ("i", "abc"), ("bad", "75px")],
        "metavalueid string, metavaluename string",
    )
    rows = sorted(tuple(r) for r in img.pivot_image_attributes(meta, vocab).collect())
    assert rows == [("R1", 400, 300, -1, "abc"), ("R3", 200, 300, -1, "abc"), ("R3", 400, 300, -1, "abc")]
    rejects = [tuple(r) for r in img.image_attribute_rejects(meta, vocab).collect()]
    assert rejects == [("R4", 3, "75px")]


def test_main_specs_order_ties_and_nulls_last(spark):
    lines = spark.createDataFrame(
        [("P", None, "Zeta", "z"), ("P", 2, "Beta", "b"), ("P", 1, "Gamma", "g"),
         ("P", 2, "Alpha", "a"), ("P", None, None, "n")],
        "prodid string, displayorder int, name string, lines string",
    )
    for partitions in (1, 4):
        items = specs.main_specifications(lines.repartition(partitions)).first().items
        assert [i.name for i in items] == ["Gamma", "Alpha", "Beta", "Zeta", None]


def test_extended_blocks_group_by_exact_text(spark):
    specs_rows = spark.createDataFrame(
        [("P", "s1", "h", "b"), ("P", "s2", "h", "b"), ("P", "s3", "h", "b"), ("P", "s4", "h", "b")],
        "prodid string, sectid string, hdrid string, bodyid string",
    )
    vocab = spark.createDataFrame(
        [("s1", "General"), ("s2", "General"), ("s3", "general "), ("s4", None), ("h", "Colour"), ("b", "Grey")],
        "id string, text string",
    )
    blocks = specs.extended_specifications(specs.decoded_ext_specs(specs_rows, vocab)).first().blocks
    assert [(b.head, len(b.items)) for b in blocks] == [("General", 2), ("general ", 1), (None, 1)]


def test_standard_description_smallest_null_and_absent(spark):
    rows = spark.createDataFrame(
        [("P", "b text"), ("P", "a text"), ("P", None), ("Q", None), ("Q", None)],
        "prodid string, description string",
    )
    got = {r.prodid: r.description for r in specs.standard_description(rows).collect()}
    assert got == {"P": "a text", "Q": None}


def test_import_rejects_each_bad_file_and_loads_the_rest(spark):
    # Made-up listing and files: one per failure case, plus two valid ones.
    guids = {name: (name * 36)[:36] for name in "ABCDEFGH"}
    listing = [(guids[n], 4, None) for n in "ABCDEFG"] + [(guids["H"], 4, None), (guids["H"], 10, None)]
    listing.append(("X" * 40, 4, None))
    path = lambda g, folder="MARKETING_TEXT": f"{ROOT}/{folder}/{g}.xml"
    files = [
        (path(guids["A"]), None, 14, bytearray(b"<body>ok</body>")),
        (path(guids["B"]), None, 4, bytearray(b"caf\xe9")),
        (path(guids["C"]), None, 8, bytearray(b"<body>cut")),
        (path(guids["D"]), None, 14, bytearray(b"<a/><b/>")),
        (path(guids["E"]), None, 0, bytearray(b"")),
        (path(guids["G"]).lower(), None, 14, bytearray(b"<body>lower</body>")),
        (path(guids["H"]), None, 14, bytearray(b"<body>one</body>")),
        (path(guids["H"], "WHATS_IN_THE_BOX"), None, 14, bytearray(b"<body>two</body>")),
    ]
    catalog = Catalog(
        spark, None,
        digital_content=spark.createDataFrame(listing, "contentguid string, mediatypeid int, url string"),
        content_store=spark.createDataFrame([], "contentguid string, mediatypeid int, content string"),
        content_files=spark.createDataFrame(files, "path string, modification_time timestamp, length bigint, content binary"),
    )
    checked = imp.check_manifest(import_manifest(catalog.digital_content), catalog.content_files)
    rejects = {(r.contentguid, r.mediatypeid): r.reason for r in imp.import_rejects(imp.not_stored(checked, catalog.content_store)).collect()}
    assert rejects == {
        (guids["B"], 4): "encoding", (guids["C"], 4): "malformed", (guids["D"], 4): "malformed",
        (guids["E"], 4): "missing", (guids["F"], 4): "missing", (guids["G"], 4): "missing",
        (guids["H"], 10): "duplicate", ("X" * 40, 4): "key",
    }
    folder = run_dir(spark, "edge-import")
    table = jobs.seed_content_table(catalog, folder)
    loaded = {r.contentguid: r.content for r in jobs.import_content(catalog, table, f"{folder}/q").collect()}
    assert loaded == {guids["A"]: "<body>ok</body>", guids["H"]: "<body>one</body>"}
