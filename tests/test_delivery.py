"""Deliveries, download folders and compaction on small tables made up for the tests."""

from __future__ import annotations

import os

from sheetsmith import jobs
from sheetsmith.plans import content_import as imp
from sheetsmith.plans.delivery import affected_products
from sheetsmith.session import run_dir
from sheetsmith.sources.catalog import SCHEMAS, Catalog
from sheetsmith.sources.content_files import import_manifest, open_files, qualified
from sheetsmith.sources.sinks import bucket_of, export_documents, read_documents, read_table_version, write_table_version

ROWS = {
    "digital_content": [("R1", 15, "u1"), ("T1", 4, None)],
    "content_links": [("A", "R1"), ("B", "T1"), ("C", "T1"), (None, "T1")],
    "content_meta": [("R1", 3, "v200"), ("R1", 8, "i1")],
    "meta_values": [("v200", "200"), ("i1", "IMG")],
    "std_descriptions": [("A", "a"), ("D", None)],
    "main_specs": [("D", "h", "b", 1), ("D", "h", "b", 1)],
    "main_vocab": [("h", "Weight"), ("b", "1 kg")],
    "ext_specs": [("E", "s", "h", "b")],
    "ext_vocab": [("s", "General"), ("h", "Colour"), ("b", None)],
    "content_store": [("T1", 4, "<body>x</body>")],
}


def _catalog(spark, **changes):
    rows = ROWS | changes
    return Catalog(spark, None, **{name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in ROWS})


def test_changes_of_any_table_reach_their_products(spark):
    before = _catalog(spark)

    def affected(**changes):
        return {r.prodid for r in affected_products(before, _catalog(spark, **changes)).collect()}

    assert affected() == set()
    assert affected(meta_values=[("v200", "75"), ("i1", "IMG")]) == {"A"}
    assert affected(content_store=[("T1", 4, "<body>y</body>")]) == {"B", "C"}
    assert affected(main_specs=ROWS["main_specs"][:1]) == {"D"}
    assert affected(ext_vocab=[("s", "General"), ("h", "Colour"), ("b", "red")]) == {"E"}
    assert affected(content_links=ROWS["content_links"][1:]) == {"A"}


def _files(spark, path):
    """The data files below a folder, each with its time and size."""
    return {os.path.join(at, name): (os.stat(os.path.join(at, name)).st_mtime_ns, os.stat(os.path.join(at, name)).st_size)
            for at, _, names in os.walk(path.removeprefix("file:")) for name in names if name.startswith("part-")}


def test_refresh_after_delivery(spark):
    before = _catalog(spark)
    after = _catalog(spark, std_descriptions=[("A", "new"), ("F", "f")], main_specs=[])
    folder = run_dir(spark, "delivery-test")
    places = f"{folder}/documents", f"{folder}/table"
    jobs.build_refreshable_documents(before, *places)
    want = sorted(map(tuple, jobs.build_documents_to(after, f"{folder}/built").collect()))
    written = _files(spark, folder)
    first = jobs.refresh_after_delivery(before, after, *places)
    assert sorted(map(tuple, first.collect())) == want
    # A and F are new or changed and D is gone, for good. No file changes, and only their buckets get new ones.
    touched = {r[0] for r in spark.createDataFrame([("A",), ("D",), ("F",)], "prodid string").select(bucket_of("prodid", jobs.DOCUMENT_BUCKETS)).collect()}
    refreshed = _files(spark, folder)
    assert written.items() <= refreshed.items()
    assert {os.path.basename(os.path.dirname(path)) for path in refreshed.keys() - written.keys()} == {f"bucket={k}" for k in touched}
    assert "D" not in {r.prodid for r in read_table_version(spark, places[1], jobs.DOCUMENT_TABLE_SCHEMA).collect()}
    # A version that a stopped run left incomplete does not count.
    os.makedirs(f"{places[0].removeprefix('file:')}/version=9/bucket=0")
    again = jobs.refresh_after_delivery(after, after, *places)
    assert sorted(map(tuple, again.collect())) == want and _files(spark, folder) == refreshed


def test_import_reads_files_from_the_folders(spark, tmp_path):
    os.makedirs(tmp_path / "MARKETING_TEXT")
    (tmp_path / "MARKETING_TEXT" / "G1.xml").write_bytes(b"<body>x</body>")
    (tmp_path / "MARKETING_TEXT" / "G2.xml.part").write_bytes(b"<body>")
    (tmp_path / "MARKETING_TEXT" / "G3.xml").write_bytes(b"")
    (tmp_path / "MARKETING_TEXT" / "G5.xml").write_bytes(b"<body>not listed</body>")
    names = ["_A", ".A", "a b%20c", "é", "#?&"]
    for name in (*names, "T1"):
        (tmp_path / "MARKETING_TEXT" / f"{name}.xml").write_bytes(b"<body>x</body>")
    (tmp_path / "outside.xml").write_bytes(b"<body>x</body>")
    os.makedirs(tmp_path / "MARKETING_TEXT" / "G4.xml")  # a folder is no file
    catalog = _catalog(spark, digital_content=[(g, 4, None) for g in ("G1", "G2", "G3", "G4", "T1", "../outside", None, *names)])
    folder = run_dir(spark, "folder-test")
    table = jobs.seed_content_table(catalog, folder)
    for _ in range(2):  # a second import adds nothing
        found = jobs.import_download_folder(catalog, str(tmp_path), table, f"{folder}/quarantine")
        assert sorted(r.contentguid for r in found.collect()) == sorted(["G1", "T1", *names])
    rejects = spark.read.parquet(f"{folder}/quarantine/rejects").distinct().collect()
    assert {(r.contentguid, r.reason) for r in rejects} == {
        ("G2", "missing"), ("G3", "missing"), ("G4", "missing"), ("../outside", "missing"), (None, "key")}


def test_files_of_stored_ids_are_not_opened(spark, tmp_path):
    os.makedirs(tmp_path / "MARKETING_TEXT")
    for name in ("A", "B", "T1"):
        (tmp_path / "MARKETING_TEXT" / f"{name}.xml").write_bytes(b"<body>x</body>")
    catalog = _catalog(spark, digital_content=[("A", 4, None), ("T1", 4, None)])
    root = qualified(spark, str(tmp_path))
    manifest = imp.not_stored(import_manifest(catalog.digital_content, root), catalog.content_store)
    assert [(r.path, r.length, bytes(r.content)) for r in open_files(manifest, root).collect()] == [(f"{root}/MARKETING_TEXT/A.xml", 14, b"<body>x</body>")]


def test_compaction_merges_files_and_keeps_rows(spark):
    rows = [(f"G{i}", (4, 10, None)[i % 3], None if i == 5 else f" line\r\n{i} ") for i in range(30)]
    folder = run_dir(spark, "compaction-test")
    small = spark.createDataFrame(rows, SCHEMAS["content_store"]).repartition(6)
    imp.write_content_table(small, f"{folder}/small")
    compacted = imp.compact_content_table(spark, f"{folder}/small", f"{folder}/large")
    assert sorted(map(tuple, compacted.collect()), key=str) == sorted(rows, key=str)
    assert len(compacted.inputFiles()) == 3


def test_versions_are_compressed_and_keep_every_row(spark):
    path = f"{run_dir(spark, 'version-test')}/table"
    table = spark.range(100).selectExpr("cast(id as string) as prodid", "repeat('text ', 2000) as document")
    write_table_version(table, path, 4, [0, 1, 2, 3])
    assert sorted(read_table_version(spark, path, jobs.DOCUMENTS_SCHEMA).collect()) == sorted(table.collect())
    assert sum(size for _, size in _files(spark, path).values()) < 100_000


def test_product_ids_are_read_without_parsing_the_documents(spark):
    path = f"{run_dir(spark, 'lines-test')}/documents"
    # A document cut short on purpose, made up for the test.
    rows = [('a"b', '{"ccs-mkt-desc":{"lines":[')]
    export_documents(spark.createDataFrame(rows, jobs.DOCUMENTS_SCHEMA), path)
    assert [tuple(r) for r in read_documents(spark, path).collect()] == rows
